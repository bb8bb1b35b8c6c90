import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.plans import wine as wn
from tests.oracle import assert_matches_sql, duck

SQL_CASES = [
    (wn.wine_stack_tagged, wn.WINE_STACK_TAGGED_SQL),
    (wn.wine_stratified_split, wn.WINE_STRATIFIED_SPLIT_SQL),
    (wn.wine_type_ordinal_codes, wn.WINE_TYPE_ORDINAL_CODES_SQL),
    (wn.wine_type_shares, wn.WINE_TYPE_SHARES_SQL),
    (wn.wine_column_moments, wn.WINE_COLUMN_MOMENTS_SQL),
    (wn.wine_fold_assignment, wn.WINE_FOLD_ASSIGNMENT_SQL),
    (wn.wine_standardize, wn.WINE_STANDARDIZE_SQL),
    (wn.wine_chosen_terms, wn.WINE_CHOSEN_TERMS_SQL),
    (wn.wine_interaction_terms, wn.WINE_INTERACTION_TERMS_SQL),
    (wn.wine_polynomial_terms, wn.WINE_POLYNOMIAL_TERMS_SQL),
    (wn.wine_squared_terms, wn.WINE_SQUARED_TERMS_SQL),
    (wn.alcohol_line_fit, wn.ALCOHOL_LINE_FIT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, d), d, sql, rel=1e-7, abs_tol=1e-9)


def test_stratified_folds_match_sql(spark, sf01):
    out = wn.wine_fold_assignment(spark, sf01, mode="stratified")
    assert_matches_sql(out, sf01, wn.WINE_STRATIFIED_FOLD_ASSIGNMENT_SQL)


def test_split_quota_and_partition_invariance(spark, sf01):
    a = wn.with_split(spark, sf01).select("row_id", "split")
    pdf = a.toPandas().set_index("row_id").sort_index()
    b = wn.with_split(spark, sf01).repartition(7).select("row_id", "split").toPandas().set_index("row_id").sort_index()
    assert (pdf["split"] == b["split"]).all()
    s = wn.with_split(spark, sf01).groupBy("type", "split").count().toPandas()
    for t, g in s.groupby("type"):
        m = g["count"].sum()
        assert g.loc[g.split == "test", "count"].iloc[0] == int(np.floor(0.2 * m + 0.5))


def test_small_bucket_rank_matches_single_bucket(spark, sf01):
    from tabstat.operators.sampling import keyed_rank

    w = wn.wine(spark, sf01)
    one = keyed_rank(w, "row_id", ["type"], buckets=1).select("row_id", "_rank").toPandas()
    many = keyed_rank(w, "row_id", ["type"], buckets=97).select("row_id", "_rank").toPandas()
    m = one.merge(many, on="row_id")
    assert (m["_rank_x"] == m["_rank_y"]).all()


def test_standardized_training_mean_zero(spark, sf01):
    z = wn.wine_standardize(spark, sf01, ddof=1).filter(F.col("split") == "train")
    means = z.agg(*[F.avg(c).alias(c) for c in wn.SCALED]).first()
    for c in wn.SCALED:
        assert abs(means[c]) < 1e-9


def test_bootstrap_distribution(spark, sf01):
    b, se = wn.slope_standard_error(spark, sf01)
    B = 2000
    s = wn.alcohol_slope_bootstrap(spark, sf01, replicates=B).toPandas()
    assert len(s) == B and sorted(s.replicate) == list(range(1, B + 1))
    assert abs(s.slope.mean() - b) <= 4 * se / np.sqrt(B)
    assert abs(s.slope.std() - se) <= 0.1 * se
    again = wn.alcohol_slope_bootstrap(spark, sf01, replicates=B).toPandas()
    assert np.allclose(np.sort(s.slope), np.sort(again.slope))


def test_tail_probability_and_histogram(spark, sf01):
    from math import erf, sqrt

    b, se = wn.slope_standard_error(spark, sf01)
    B = 2000
    t = wn.slope_tail_probability(spark, sf01, sided="Above", replicates=B).first()
    p = 0.5 * (1 - erf((t.value - b) / se / sqrt(2)))
    assert t.sided == "above" and t.replicates == B
    assert abs(t.prob - p) <= 4 * np.sqrt(p * (1 - p) / B) + 1 / B
    with pytest.raises(ValueError):
        wn.tail_probability(spark.range(3).withColumn("slope", F.lit(1.0)), "slope", 0.0, "sideways")
    h = wn.slope_histogram(spark, sf01, replicates=B).toPandas()
    assert len(h) == 40 and h.n.sum() == B


def test_tail_probability_empty(spark):
    empty = spark.createDataFrame([], "slope double")
    assert wn.tail_probability(empty, "slope", 1.0, "below").first().prob is None
