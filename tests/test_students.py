import numpy as np
import pytest

from tabstat.plans import students as st
from tests.oracle import assert_matches_sql, duck

SQL_CASES = [
    (st.student_sex_counts, st.STUDENT_SEX_COUNTS_SQL),
    (st.student_grade_trend_by_absences, st.STUDENT_GRADE_TREND_BY_ABSENCES_SQL),
    (st.student_sex_guardian_crosstab, st.STUDENT_SEX_GUARDIAN_CROSSTAB_SQL),
    (st.student_three_way_table, st.STUDENT_THREE_WAY_TABLE_SQL),
    (st.student_father_crosstab, st.STUDENT_FATHER_CROSSTAB_SQL),
    (st.student_father_slice, st.STUDENT_FATHER_SLICE_SQL),
    (st.student_sex_recode, st.STUDENT_SEX_RECODE_SQL),
    (st.guardian_bar_segments, st.GUARDIAN_BAR_SEGMENTS_SQL),
    (st.student_grade_summary, st.STUDENT_GRADE_SUMMARY_SQL),
    (st.student_grade_by_group, st.STUDENT_GRADE_BY_GROUP_SQL),
    (st.student_correlation_matrix, st.STUDENT_CORRELATION_MATRIX_SQL),
    (st.g1_histogram_by_sex, st.G1_HISTOGRAM_BY_SEX_SQL),
    (st.g3_histogram_by_internet, st.G3_HISTOGRAM_BY_INTERNET_SQL),
    (st.g1_density_by_sex, st.G1_DENSITY_BY_SEX_SQL),
    (st.grade_box_stats, st.GRADE_BOX_STATS_SQL),
    (st.grade_scatter_cells, st.GRADE_SCATTER_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, d), d, sql, rel=1e-7, abs_tol=1e-9)


def test_three_way_margins_add_up(spark, sf01):
    t = st.student_three_way_table(spark, sf01).toPandas()
    grand = t.loc[t.part == "grand_total", "n"].iloc[0]
    assert t.loc[t.part == "row_total", "n"].sum() == grand
    assert t.loc[t.part == "column_total", "n"].sum() == grand
    assert t.loc[t.part == "cell", "n"].sum() == grand


def test_sex_counts_sum_to_students(spark, sf01):
    n = st.student_sex_counts(spark, sf01).toPandas()["n"].sum()
    assert n == duck(sf01, "SELECT count(DISTINCT student_id) AS n FROM students")["n"][0]


def test_density_integrates_to_one(spark, sf01):
    d = st.g1_density_by_sex(spark, sf01).toPandas()
    for _, g in d.groupby("sex"):
        g = g.sort_values("point")
        assert len(g) == 1000
        area = np.trapezoid(g["density"], g["grid"])
        assert abs(area - 1) < 0.01


def test_histogram_counts_all_values(spark, sf01):
    h = st.g1_histogram_by_sex(spark, sf01).toPandas()
    assert len(h) == 40
    exp = duck(
        sf01,
        f"SELECT count(G1) AS n FROM {st._STUDENTS} WHERE {st._SEX} IN ('F','M')",
    )["n"][0]
    assert h["n"].sum() == exp


def test_approx_box_stats_within_rank_error(spark, sf01):
    out = st.g3_box_stats_approx(spark, sf01).toPandas()
    raw = duck(sf01, f"SELECT internet, G3 FROM {st._STUDENTS} WHERE internet IN ('yes','no') AND G3 IS NOT NULL")
    for _, row in out.iterrows():
        vals = np.sort(raw.loc[raw.internet == row.internet, "G3"].to_numpy())
        n = len(vals)
        assert row.n == n
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            v = row[name]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
        iqr = row.q3 - row.q1
        inside = vals[(vals >= row.q1 - 1.5 * iqr) & (vals <= row.q3 + 1.5 * iqr)]
        assert row.lower_whisker == inside.min() and row.upper_whisker == inside.max()
        assert row.n_outliers == ((vals < inside.min()) | (vals > inside.max())).sum()
