"""Distribution tables: the small tables a histogram, density curve, box plot,
scatter plot or stacked bar chart would draw, computed on Spark.

All of them first reduce the rows to counts of distinct (group, value)
pairs -- a map-side combined aggregate -- and work on those counts, so the
cost after the first pass depends on the number of distinct values, not on
the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.functions.numeric import nan_to_null


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts of each distinct non-null value per group: columns (*by, x, c)."""
    x = nan_to_null(F.col(value).cast("double"))
    return (
        df.select(*by, x.alias("x"))
        .filter(F.col("x").isNotNull())
        .groupBy(*by, "x")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based bin of ``x`` on ``bins`` equal-width bins over [lo, hi].

    Bins are left-closed; the maximum goes into the last bin.  When hi == lo
    every value lands in bin 1.
    """
    if hi <= lo:
        return F.lit(1)
    raw = F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)) + F.lit(1)
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int")


def _bin_frame(groups: DataFrame, lo: float, hi: float, bins: int) -> DataFrame:
    width = (hi - lo) / bins if hi > lo else 0.0
    b = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    return groups.select("*", b).select(
        "*",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
    )


def histogram(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    bins: int = 20,
    lo: float | None = 0.0,
    hi: float | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Counts on shared equal-width bins: one row per group and bin, empty bins as 0.

    ``lo``/``hi`` default to 0 and the overall maximum; pass ``lo=None`` to
    start at the overall minimum.  The bounds are one scalar aggregate; the
    counts come from the (group, value) counts, so the pass over the rows
    is a single map-side combined aggregate.  ``groups`` lists the groups
    that must appear (default: the groups present).
    """
    counts = value_counts(df, value, by)
    if lo is None or hi is None:
        b = counts.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
        lo = b["lo"] if lo is None else lo
        hi = b["hi"] if hi is None else hi
    if lo is None or hi is None:
        lo = hi = 0.0
    lo, hi = float(lo), float(hi)
    binned = (
        counts.withColumn("bin", equal_width_bin(F.col("x"), lo, hi, bins))
        .groupBy(*by, "bin")
        .agg(F.sum("c").cast("bigint").alias("n"))
    )
    if groups is None:
        groups = counts.select(*by).distinct() if by else counts.sparkSession.range(1).select()
    frame = _bin_frame(groups, lo, hi, bins)
    return frame.join(binned, [*by, "bin"], "left").select(
        *by, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def gaussian_kde(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    bw_factor: float = 0.25,
    points: int = 1000,
) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = ``bw_factor`` * the group's sample std; the grid runs from
    min - range/2 to max + range/2 with ``points`` points.  Groups with fewer
    than two values or zero spread give no rows.

    Each distinct (group, value) with its count emits its kernel contribution
    to every grid point of its group; contributions are summed per (group,
    point).  Work is distinct values x grid points, spread over all tasks;
    the per-group parameters are one row per group.
    """
    keys = list(by) or ["_g"]
    base = df if by else df.withColumn("_g", F.lit(0))
    counts = value_counts(base, value, keys)
    first = counts.groupBy(*keys).agg(
        F.sum("c").alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        (F.sum(F.col("c") * F.col("x")) / F.sum("c")).alias("mu"),
    )
    spread = (
        counts.join(first.select(*keys, "mu"), keys)
        .groupBy(*keys)
        .agg(F.sum(F.col("c") * (F.col("x") - F.col("mu")) * (F.col("x") - F.col("mu"))).alias("ss"))
    )
    stats = (
        first.join(spread, keys)
        .filter(F.col("n") >= 2)
        .withColumn("s", F.sqrt(F.col("ss") / (F.col("n") - F.lit(1))))
        .filter(F.col("s") > 0)
        .select(
            *keys,
            "n",
            (F.lit(bw_factor) * F.col("s")).alias("h"),
            (F.col("lo") - (F.col("hi") - F.col("lo")) / 2).alias("g0"),
            ((F.col("hi") - F.col("lo")) * 2 / F.lit(points - 1)).alias("step"),
        )
    )
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    grid = F.col("g0") + F.col("point") * F.col("step")
    contrib = (
        counts.join(stats, keys)
        .select(*keys, "x", "c", "n", "h", "g0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .select(
            *keys,
            "point",
            grid.alias("grid"),
            (
                F.col("c") * F.exp(F.lit(-0.5) * F.pow((grid - F.col("x")) / F.col("h"), 2))
                * F.lit(norm) / (F.col("h") * F.col("n"))
            ).alias("k"),
        )
    )
    out = contrib.groupBy(*keys, "point", "grid").agg(F.sum("k").alias("density"))
    return out.select(*by, F.col("point").cast("int").alias("point"), "grid", "density")


def box_stats_from_counts(counts: DataFrame, by: Sequence[str], quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from (group, value, count) rows and per-group quartiles.

    Whiskers are the most extreme values within 1.5 IQR of the box; values
    beyond them are outliers.
    """
    q = quartiles.withColumn("_iqr", F.col("q3") - F.col("q1"))
    j = counts.join(q, list(by))
    low_fence = F.col("q1") - F.lit(1.5) * F.col("_iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("_iqr")
    w = j.groupBy(*by).agg(
        F.min(F.when(F.col("x") >= low_fence, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= high_fence, F.col("x"))).alias("upper_whisker"),
    )
    j2 = j.join(w, list(by))
    out = j2.groupBy(*by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker").agg(
        F.sum(
            F.when((F.col("x") < F.col("lower_whisker")) | (F.col("x") > F.col("upper_whisker")), F.col("c")).otherwise(0)
        )
        .cast("bigint")
        .alias("n_outliers")
    )
    return out


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics per group with exact, linearly interpolated quartiles.

    Quartiles come from ``percentile`` weighted by the distinct-value counts,
    so the aggregate holds one entry per distinct value, not per row.
    """
    counts = value_counts(df, value, by)
    quart = counts.groupBy(*by).agg(
        F.sum("c").cast("bigint").alias("n"),
        F.percentile(F.col("x"), [0.25, 0.5, 0.75], F.col("c")).alias("_q"),
    )
    quart = quart.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(["q1", "median", "q3"])])
    return box_stats_from_counts(counts, by, quart)


def box_stats_approx(df: DataFrame, value: str, by: Sequence[str], rank_error: float = 0.01) -> DataFrame:
    """Box-plot statistics with quartiles from a mergeable quantile sketch.

    Each quartile is an actual value whose rank is within ``rank_error`` * n
    of the exact rank; the sketch is combined map-side, so memory does not
    grow with the number of distinct values.
    """
    accuracy = int(max(100, round(10.0 / rank_error)))
    x = nan_to_null(F.col(value).cast("double"))
    rows = df.select(*by, x.alias("x")).filter(F.col("x").isNotNull())
    quart = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    quart = quart.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(["q1", "median", "q3"])])
    counts = rows.groupBy(*by, "x").agg(F.count(F.lit(1)).alias("c"))
    return box_stats_from_counts(counts, by, quart)


def stacked_segments(
    counts: DataFrame, bar: str, series: str, order: Sequence[str], name: str = "n", bottom: str = "bottom"
) -> DataFrame:
    """Stacked-bar offsets: every (bar, series) pair, with ``bottom`` = the sum of
    the segments stacked below it at that bar (series stacked in ``order``).

    ``counts`` holds (bar, series, n); missing pairs become n = 0.
    """
    levels = F.array(*[F.struct(F.lit(s).alias(series), F.lit(i).alias("_pos")) for i, s in enumerate(order)])
    frame = counts.select(bar).distinct().select(bar, F.inline(levels))
    full = frame.join(counts, [bar, series], "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    w = Window.partitionBy(bar).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return full.select(bar, series, name, F.coalesce(F.sum(name).over(w), F.lit(0)).cast("bigint").alias(bottom))


def scatter_cells(df: DataFrame, pairs: dict[str, tuple[str, str]], by: Sequence[str], label: str = "x_variable") -> DataFrame:
    """Joint counts of (x, y) values per group for several variable pairs, in one scan.

    ``pairs`` maps a label to (x column, y column).  Each row is expanded into
    one (label, x, y) entry per pair, and the entries are counted.
    """
    entries = F.array(
        *[F.struct(F.lit(k).alias(label), F.col(xc).alias("x"), F.col(yc).alias("y")) for k, (xc, yc) in pairs.items()]
    )
    e = df.select(*by, F.inline(entries)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return e.groupBy(label, *by, "x", "y").agg(F.count(F.lit(1)).alias("n"))
