"""Splits and cross-validation folds that depend only on (seed, row key).

Draws come from keyed hashes (see ``tabstat.functions.random``), so a row's
split or fold never changes with partitioning, file order or task retries.

Exact stratified quotas need each row's rank within its stratum in hash
order.  A plain window over a stratum would sort the whole stratum in one
task -- and one class may hold a large share of all rows.  ``keyed_rank``
instead cuts the uniform hash range into fixed buckets, counts the rows of
each stratum's buckets once, and ranks rows only within their bucket, adding
the counts of the buckets before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstat.functions.random import keyed_uniform


def bernoulli_split(
    df: DataFrame, key: str, test: float = 0.2, seed: int = 7, tag: str = "split", name: str = "split"
) -> DataFrame:
    """Each row goes to 'test' independently with probability ``test``, else 'train'."""
    u = keyed_uniform(seed, tag, key)
    return df.withColumn(name, F.when(u < F.lit(test), F.lit("test")).otherwise(F.lit("train")))


def keyed_rank(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = (),
    seed: int = 7,
    tag: str = "rank",
    name: str = "_rank",
    buckets: int = 1 << 16,
) -> DataFrame:
    """0-based rank of each row within its stratum, ordered by (keyed uniform, key).

    Adds ``name`` and ``_m`` (the stratum's size).  Rows whose stratum is null form a
    stratum of their own.  Windows over rows only ever sort one hash bucket of a stratum;
    the running totals are over at most ``buckets`` counts for each stratum.
    """
    # A struct is never null itself, so null strata meet in the join like any other.
    stratum = F.struct(*[F.col(c) for c in strata]) if strata else F.struct(F.lit(0))
    placed = df.withColumn("_u", keyed_uniform(seed, tag, key)).withColumns(
        {"_stratum": stratum, "_bucket": F.floor(F.col("_u") * buckets).cast("long")}
    )
    whole = Window.partitionBy("_stratum")
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_stratum",
        "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(whole).alias("_m"),
    )
    within = F.row_number().over(Window.partitionBy("_stratum", "_bucket").orderBy("_u", key)) - F.lit(1)
    ranked = placed.withColumn("_within", within).join(starts, ["_stratum", "_bucket"])
    return ranked.withColumn(name, F.col("_start") + F.col("_within")).drop("_u", "_stratum", "_bucket", "_start", "_within")


def stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    test: float = 0.2,
    seed: int = 7,
    tag: str = "split",
    name: str = "split",
) -> DataFrame:
    """Exactly round(test * m) rows of each stratum (m rows, half rounded up) go to 'test'.

    The test rows are those first in keyed-hash order, so the choice is
    pseudo-random given the seed yet fixed for a given row key.
    """
    r = keyed_rank(df, key, strata, seed, tag)
    quota = F.floor(F.lit(test) * F.col("_m") + F.lit(0.5))
    return r.withColumn(name, F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_rank", "_m"
    )


def assign_folds(
    df: DataFrame,
    key: str,
    k: int = 5,
    seed: int = 7,
    strata: Sequence[str] = (),
    tag: str = "fold",
    name: str = "fold",
) -> DataFrame:
    """Cross-validation folds 0..k-1: rank in keyed-hash order, modulo k.

    Fold sizes differ by at most one overall (no strata) or within each
    stratum (with strata).  The tag keeps folds independent of the split.
    """
    r = keyed_rank(df, key, strata, seed, tag)
    return r.withColumn(name, (F.col("_rank") % F.lit(k)).cast("int")).drop("_rank", "_m")
