"""Student records: frequency and contingency tables, grouped summaries and
distribution tables of grades.

The ``students`` table has one row per student, but some records are
repeated whole; every report counts a student once.  Category codes are
dirty (``'f'``, ``'M '``), so ``sex`` is trimmed and upper-cased first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.text import code, recode
from tabstat.operators.contingency import contingency, crosstab, frequencies
from tabstat.operators.distributions import (
    box_stats,
    box_stats_approx,
    gaussian_kde,
    histogram,
    scatter_cells,
    stacked_segments,
)
from tabstat.operators.summaries import correlation_matrix, grouping_set_moments, subset_moments
from tabstat.sources.tables import read_table

GUARDIAN_LEVELS = ("father", "mother", "other")
SEX_LABELS = {"F": "Female", "M": "Male"}
CORRELATED_MEASURES = ("age", "absences", "G1", "G2", "G3")

# SQL fragments shared by the statements below: one row per student, and the
# normalised sex code (surrounding white space removed, upper case).
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_STUDENTS = "(SELECT DISTINCT * FROM students)"
_SEX = f"upper(trim(sex, {_WS}))"


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student with ``sex`` normalised.

    Repeated records are exact copies, so any one row of a student_id stands
    for it; ``dropDuplicates`` keeps one per key with a map-side combined
    aggregate.
    """
    df = read_table(spark, data_dir, "students").dropDuplicates(["student_id"])
    return df.withColumn("sex", code("sex"))


# ---------------------------------------------------------------- counts and tables


STUDENT_SEX_COUNTS_SQL = f"""
SELECT {_SEX} AS sex, count(*)::BIGINT AS n FROM {_STUDENTS} GROUP BY 1
"""


def student_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way frequency table of students by sex (null is its own row)."""
    return frequencies(students(spark, data_dir), ["sex"])


STUDENT_SEX_GUARDIAN_CROSSTAB_SQL = f"""
SELECT {_SEX} AS sex,
       count(*) FILTER (WHERE guardian = 'father')::BIGINT AS father,
       count(*) FILTER (WHERE guardian = 'mother')::BIGINT AS mother,
       count(*) FILTER (WHERE guardian = 'other')::BIGINT AS other
FROM {_STUDENTS} WHERE sex IS NOT NULL GROUP BY 1
"""


def student_sex_guardian_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex by guardian, one count column per guardian level; missing combinations are 0."""
    df = students(spark, data_dir).filter(F.col("sex").isNotNull())
    return crosstab(df, "sex", "guardian", GUARDIAN_LEVELS)


STUDENT_THREE_WAY_TABLE_SQL = f"""
SELECT CASE grouping(sex, guardian, address)
         WHEN 0 THEN 'cell' WHEN 3 THEN 'row_total' WHEN 4 THEN 'column_total'
         ELSE 'grand_total' END AS part,
       sex, guardian, address, count(*)::BIGINT AS n
FROM (SELECT {_SEX} AS sex, guardian, address FROM {_STUDENTS}) s
WHERE sex IS NOT NULL AND guardian IS NOT NULL AND address IS NOT NULL
GROUP BY GROUPING SETS ((sex, guardian, address), (sex), (guardian, address), ())
"""


def student_three_way_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex by (guardian, address) with row, column and grand totals, in long form."""
    df = students(spark, data_dir).filter(
        F.col("sex").isNotNull() & F.col("guardian").isNotNull() & F.col("address").isNotNull()
    )
    return contingency(df, ["sex"], ["guardian", "address"])


STUDENT_FATHER_CROSSTAB_SQL = f"""
SELECT CASE grouping(sex, address)
         WHEN 0 THEN 'cell' WHEN 1 THEN 'row_total' WHEN 2 THEN 'column_total'
         ELSE 'grand_total' END AS part,
       sex, address, count(*)::BIGINT AS n
FROM (SELECT {_SEX} AS sex, address FROM {_STUDENTS} WHERE guardian = 'father') s
WHERE sex IS NOT NULL AND address IS NOT NULL
GROUP BY GROUPING SETS ((sex, address), (sex), (address), ())
"""


def student_father_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among students whose guardian is the father: sex by address with totals."""
    df = students(spark, data_dir).filter(
        (F.col("guardian") == F.lit("father")) & F.col("sex").isNotNull() & F.col("address").isNotNull()
    )
    return contingency(df, ["sex"], ["address"])


STUDENT_FATHER_SLICE_SQL = f"""
SELECT sex, address, n FROM ({STUDENT_THREE_WAY_TABLE_SQL}) t
WHERE guardian = 'father' AND part IN ('cell', 'column_total')
"""


def student_father_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-way table sliced at guardian 'father': cells plus per-address totals."""
    t = student_three_way_table(spark, data_dir)
    return t.filter((F.col("guardian") == F.lit("father")) & F.col("part").isin("cell", "column_total")).select(
        "sex", "address", "n"
    )


STUDENT_SEX_RECODE_SQL = f"""
SELECT student_id,
       CASE {_SEX} WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' END AS sex_label
FROM {_STUDENTS}
"""


def student_sex_recode(spark: SparkSession, data_dir: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Relabel the sex codes by value through ``mapping`` (F to Female, M to Male by default)."""
    mapping = mapping or SEX_LABELS
    return students(spark, data_dir).select("student_id", recode("sex", mapping).alias("sex_label"))


GUARDIAN_BAR_SEGMENTS_SQL = f"""
WITH s AS (
  SELECT {_SEX} AS sex, guardian FROM {_STUDENTS}
  WHERE guardian IS NOT NULL AND {_SEX} IN ('F', 'M')
), g AS (SELECT DISTINCT guardian FROM s),
frame AS (SELECT guardian, sx AS sex, pos FROM g, (VALUES ('M', 0), ('F', 1)) v(sx, pos)),
c AS (SELECT guardian, sex, count(*) AS n FROM s GROUP BY 1, 2),
f AS (
  SELECT frame.guardian, frame.sex, frame.pos, coalesce(c.n, 0)::BIGINT AS n
  FROM frame LEFT JOIN c ON frame.guardian = c.guardian AND frame.sex = c.sex
)
SELECT guardian, sex, n,
       coalesce(sum(n) OVER (PARTITION BY guardian ORDER BY pos
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS bottom
FROM f
"""


def guardian_bar_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by guardian and sex with stacked-bar offsets (male below female)."""
    df = students(spark, data_dir).filter(F.col("sex").isin("F", "M") & F.col("guardian").isNotNull())
    counts = frequencies(df, ["guardian", "sex"])
    return stacked_segments(counts, "guardian", "sex", ["M", "F"])


# ---------------------------------------------------------------- summaries


STUDENT_GRADE_SUMMARY_SQL = f"""
WITH s AS (SELECT {_SEX} AS sex, age, G1, G3 FROM {_STUDENTS}),
long AS (
  SELECT 'all' AS subset, v.variable, v.x FROM s,
    LATERAL (VALUES ('age', age::DOUBLE), ('G1', G1::DOUBLE), ('G3', G3::DOUBLE)) v(variable, x)
  UNION ALL
  SELECT 'M', v.variable, v.x FROM s,
    LATERAL (VALUES ('age', age::DOUBLE), ('G1', G1::DOUBLE), ('G3', G3::DOUBLE)) v(variable, x)
  WHERE sex = 'M'
)
SELECT subset, variable, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std
FROM long GROUP BY 1, 2
"""


def student_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of age, G1 and G3 over all students and over male students (one scan)."""
    df = students(spark, data_dir)
    return subset_moments(df, ["age", "G1", "G3"], {"all": None, "M": F.col("sex") == F.lit("M")})


STUDENT_GRADE_BY_GROUP_SQL = f"""
WITH s AS (SELECT {_SEX} AS sex, address, age, absences, G1, G3 FROM {_STUDENTS}),
long AS (
  SELECT 'sex' AS grouping, sex, NULL::VARCHAR AS address, v.variable, v.x FROM s,
    LATERAL (VALUES ('age', age::DOUBLE), ('G1', G1::DOUBLE), ('G3', G3::DOUBLE)) v(variable, x)
  WHERE sex IS NOT NULL
  UNION ALL
  SELECT 'sex_address', sex, address, v.variable, v.x FROM s,
    LATERAL (VALUES ('absences', absences::DOUBLE), ('G1', G1::DOUBLE), ('G3', G3::DOUBLE)) v(variable, x)
  WHERE sex IS NOT NULL AND address IS NOT NULL
)
SELECT grouping, sex, address, variable, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std
FROM long GROUP BY 1, 2, 3, 4
"""


def student_grade_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and sample stds of age, G1, G3 by sex and of absences, G1, G3 by sex and address.

    Both groupings come from one scan with grouping sets.
    """
    df = students(spark, data_dir).filter(F.col("sex").isNotNull())
    return grouping_set_moments(
        df,
        {"sex": (["sex"], ["age", "G1", "G3"]), "sex_address": (["sex", "address"], ["absences", "G1", "G3"])},
    ).select("grouping", "sex", "address", "variable", "n", "mean", "std")


STUDENT_CORRELATION_MATRIX_SQL = f"""
WITH s AS (SELECT age::DOUBLE AS age, absences::DOUBLE AS absences, G1::DOUBLE AS G1,
                  G2::DOUBLE AS G2, G3::DOUBLE AS G3 FROM {_STUDENTS}),
long AS (
  SELECT a.name AS x, b.name AS y, a.v AS xv, b.v AS yv
  FROM (SELECT row_number() OVER () AS rid, * FROM s) t,
       LATERAL (VALUES ('age', t.age), ('absences', t.absences), ('G1', t.G1), ('G2', t.G2), ('G3', t.G3)) a(name, v),
       LATERAL (VALUES ('age', t.age), ('absences', t.absences), ('G1', t.G1), ('G2', t.G2), ('G3', t.G3)) b(name, v)
)
SELECT x, y,
  CASE WHEN regr_sxx(yv, xv) > 0 AND regr_syy(yv, xv) > 0
       THEN CASE WHEN x = y THEN 1.0 ELSE regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) END
  END AS r
FROM long GROUP BY x, y
"""


def student_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation for every ordered pair of age, absences, G1, G2, G3 (pairwise complete)."""
    return correlation_matrix(students(spark, data_dir), CORRELATED_MEASURES)


# ---------------------------------------------------------------- distributions


def _histogram_sql(value: str, group: str, group_expr: str, where: str) -> str:
    return f"""
WITH s AS (SELECT {group_expr} AS {group}, {value}::DOUBLE AS v FROM {_STUDENTS}),
k AS (SELECT * FROM s WHERE {where} AND v IS NOT NULL),
b AS (SELECT 0.0 AS lo, max(v) AS hi FROM k),
g AS (SELECT DISTINCT {group} FROM k),
bins AS (SELECT g.{group}, i::INTEGER AS bin FROM g, range(1, 21) r(i)),
c AS (
  SELECT {group},
         CASE WHEN b.hi <= b.lo THEN 1
              ELSE least(greatest(floor((v - b.lo) * 20.0 / (b.hi - b.lo)) + 1, 1), 20) END AS bin,
         count(*) AS n
  FROM k, b GROUP BY 1, 2
)
SELECT bins.{group}, bins.bin,
       b.lo + (bins.bin - 1) * (b.hi - b.lo) / 20.0 AS lo,
       b.lo + bins.bin * (b.hi - b.lo) / 20.0 AS hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM bins CROSS JOIN b LEFT JOIN c ON bins.{group} = c.{group} AND bins.bin = c.bin
"""


G1_HISTOGRAM_BY_SEX_SQL = _histogram_sql("G1", "sex", _SEX, "sex IN ('F', 'M')")
G3_HISTOGRAM_BY_INTERNET_SQL = _histogram_sql("G3", "internet", "internet", "internet IN ('yes', 'no')")


def g1_histogram_by_sex(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """G1 per sex on shared equal-width bins from 0 to the overall maximum."""
    df = students(spark, data_dir).filter(F.col("sex").isin("F", "M"))
    return histogram(df, "G1", ["sex"], bins=bins, lo=0.0)


def g3_histogram_by_internet(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """G3 per internet access on shared equal-width bins from 0 to the overall maximum."""
    df = students(spark, data_dir).filter(F.col("internet").isin("yes", "no"))
    return histogram(df, "G3", ["internet"], bins=bins, lo=0.0)


G1_DENSITY_BY_SEX_SQL = f"""
WITH s AS (SELECT {_SEX} AS sex, G1::DOUBLE AS x FROM {_STUDENTS}),
k AS (SELECT * FROM s WHERE sex IN ('F', 'M') AND x IS NOT NULL),
st AS (
  SELECT sex, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd FROM k GROUP BY sex
  HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
grid AS (
  SELECT st.sex, p::INTEGER AS point, st.lo - (st.hi - st.lo) / 2 + p * (st.hi - st.lo) * 2 / 999.0 AS grid,
         0.25 * st.sd AS h, st.n
  FROM st, range(0, 1000) r(p)
)
SELECT grid.sex, grid.point, grid.grid,
       sum(exp(-0.5 * pow((grid.grid - k.x) / grid.h, 2))) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN k ON grid.sex = k.sex
GROUP BY grid.sex, grid.point, grid.grid, grid.n, grid.h
"""


def g1_density_by_sex(spark: SparkSession, data_dir: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of G1 per sex, bandwidth a quarter of the group's sample std."""
    df = students(spark, data_dir).filter(F.col("sex").isin("F", "M"))
    return gaussian_kde(df, "G1", ["sex"], bw_factor=0.25, points=points)


def _box_sql(variable: str, group_expr: str, where: str) -> str:
    return f"""
SELECT '{variable}' AS variable, g AS group_value, count(*)::BIGINT AS n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       NULL AS n_outliers
FROM (
  SELECT g, x,
         quantile_cont(x, 0.25) OVER (PARTITION BY g) AS q1,
         quantile_cont(x, 0.5) OVER (PARTITION BY g) AS median,
         quantile_cont(x, 0.75) OVER (PARTITION BY g) AS q3
  FROM (SELECT {group_expr} AS g, {variable}::DOUBLE AS x FROM {_STUDENTS}) s
  WHERE {where} AND x IS NOT NULL
) t GROUP BY g, q1, median, q3
"""


GRADE_BOX_STATS_SQL = f"""
WITH b AS (
  {_box_sql("G1", _SEX, "g IN ('F', 'M')")}
  UNION ALL
  {_box_sql("G3", "internet", "g IS NOT NULL")}
),
raw AS (
  SELECT 'G1' AS variable, {_SEX} AS g, G1::DOUBLE AS x FROM {_STUDENTS}
  UNION ALL SELECT 'G3', internet, G3::DOUBLE FROM {_STUDENTS}
)
SELECT b.variable, b.group_value, b.n, b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker,
       (SELECT count(*) FROM raw WHERE raw.variable = b.variable AND raw.g = b.group_value
          AND raw.x IS NOT NULL AND (raw.x < b.lower_whisker OR raw.x > b.upper_whisker))::BIGINT AS n_outliers
FROM b
"""


def grade_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of G1 by sex (F, M) and of G3 by internet access."""
    df = students(spark, data_dir)
    g1 = box_stats(df.filter(F.col("sex").isin("F", "M")), "G1", ["sex"])
    g3 = box_stats(df.filter(F.col("internet").isNotNull()), "G3", ["internet"])
    cols = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]
    return g1.select(F.lit("G1").alias("variable"), F.col("sex").alias("group_value"), *cols).unionByName(
        g3.select(F.lit("G3").alias("variable"), F.col("internet").alias("group_value"), *cols)
    )


def g3_box_stats_approx(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Box-plot statistics of G3 by internet access with sketch-based quartiles (for large tables)."""
    df = students(spark, data_dir).filter(F.col("internet").isin("yes", "no"))
    out = box_stats_approx(df, "G3", ["internet"], rank_error)
    return out.select(
        "internet", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


GRADE_SCATTER_CELLS_SQL = f"""
WITH s AS (SELECT {_SEX} AS sex, G1, absences, G3 FROM {_STUDENTS} WHERE {_SEX} IN ('F', 'M'))
SELECT 'G1' AS x_variable, sex, G1 AS x, G3 AS y, count(*)::BIGINT AS n
FROM s WHERE G1 IS NOT NULL AND G3 IS NOT NULL GROUP BY sex, G1, G3
UNION ALL
SELECT 'absences', sex, absences, G3, count(*)::BIGINT
FROM s WHERE absences IS NOT NULL AND G3 IS NOT NULL GROUP BY sex, absences, G3
"""


def grade_scatter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint counts of (G1, G3) and (absences, G3) per sex, from one scan."""
    df = students(spark, data_dir).filter(F.col("sex").isin("F", "M"))
    return scatter_cells(df, {"G1": ("G1", "G3"), "absences": ("absences", "G3")}, ["sex"]).select(
        "x_variable", "sex", F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "n"
    )


STUDENT_GRADE_TREND_BY_ABSENCES_SQL = f"""
SELECT (5 * floor(absences / 5))::INTEGER AS band_start, (5 * floor(absences / 5) + 4)::INTEGER AS band_end,
       count(*)::BIGINT AS students, avg(G3) AS mean_g3
FROM {_STUDENTS} s WHERE absences IS NOT NULL GROUP BY 1, 2
"""


def student_grade_trend_by_absences(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Number of students and mean final grade in each band of absences, `width` days wide."""
    start = (F.floor(F.col("absences") / width) * width).cast("int")
    return (
        students(spark, data_dir)
        .filter("absences IS NOT NULL")
        .groupBy(start.alias("band_start"))
        .agg(F.count("*").alias("students"), F.avg("G3").alias("mean_g3"))
        .select("band_start", (F.col("band_start") + width - 1).alias("band_end"), "students", "mean_g3")
    )
