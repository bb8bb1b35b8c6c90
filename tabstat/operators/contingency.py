"""Frequency and contingency tables in long form (and one wide two-way form)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequencies(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """Counts per combination of ``cols``; null is a level of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence[str]) -> DataFrame:
    """Wide two-way table: one row per ``row`` value, one count column per level of ``col``.

    The levels are given, so Spark needs no extra pass to discover them, and
    the width of the result is bounded by the caller.  Missing combinations
    are 0, never null.
    """
    wide = df.groupBy(row).pivot(col, list(levels)).agg(F.count(F.lit(1)))
    return wide.select(row, *[F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("bigint").alias(lv) for lv in levels])


def contingency(
    df: DataFrame, rows: Sequence[str], cols: Sequence[str], name: str = "n", part: str = "part"
) -> DataFrame:
    """Contingency table with margins, in long form, from one scan.

    Grouping sets (rows + cols), (rows), (cols) and () give the cells, the row
    totals, the column totals and the grand total.  ``part`` names which is
    which; the dimensions a margin sums over are null in its rows.  Rows with
    null keys should be removed by the caller first (so null in the output
    always means "summed over").  Margins are plain sums of cells, so a real
    level spelled 'All' is only a level.
    """
    rows, cols = list(rows), list(cols)
    dims = rows + cols
    sets = [[F.col(c) for c in dims], [F.col(c) for c in rows], [F.col(c) for c in cols], []]
    gid = F.grouping_id(*[F.col(c) for c in dims])
    row_bits = sum(1 << (len(dims) - 1 - i) for i in range(len(rows)))
    col_bits = sum(1 << (len(dims) - 1 - i) for i in range(len(rows), len(dims)))
    out = df.groupingSets(sets, *dims).agg(F.count(F.lit(1)).alias(name), gid.alias("_gid"))
    label = (
        F.when(F.col("_gid") == 0, F.lit("cell"))
        .when(F.col("_gid") == col_bits, F.lit("row_total"))
        .when(F.col("_gid") == row_bits, F.lit("column_total"))
        .otherwise(F.lit("grand_total"))
    )
    return out.select(label.alias(part), *dims, name)


def proportions(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Share of each level of ``col`` overall or within each ``by`` group (shares sum to 1 per group).

    Counts are one aggregate; the group totals are a window over the small
    table of counts.
    """
    counts = frequencies(df, [*by, col])
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return counts.withColumn(name, F.col("n") / total)
