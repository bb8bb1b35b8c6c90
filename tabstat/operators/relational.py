"""Join-based reports: member lists, member totals and ratio leaderboards.

Fact tables here can be heavily skewed (one key may hold a large share of
the rows).  Every report therefore aggregates the fact rows by key first --
Spark combines partial sums inside each map task, so a hot key leaves each
task as a single row -- and joins the per-key aggregates afterwards, which
are one row per key and cannot explode or skew a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.functions.numeric import safe_ratio
from tabstat.operators.ordering import global_row_number


def members(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Distinct keys of the rows satisfying ``condition``."""
    return df.filter(condition).select(key).distinct()


def semi_join(fact: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``fact`` whose key appears in ``keys``; duplicates in ``keys`` do not multiply rows.

    No join strategy is forced: adaptive execution broadcasts ``keys`` when its
    measured size is small and uses a skew-aware sort-merge join otherwise.
    """
    return fact.join(keys, key, "left_semi")


def sums(cols: Sequence[str], prefix: str = "") -> list[Column]:
    """``sum`` of each column as bigint, aliased ``prefix + col``; all-null gives null."""
    return [F.sum(F.col(c)).cast("bigint").alias(prefix + c) for c in cols]


def key_totals(
    fact: DataFrame,
    key: str,
    cols: Sequence[str],
    count_name: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Per-key sums of ``cols`` (and optionally a row count).

    With ``distinct=True`` identical (key, cols) tuples are merged first, which
    is what a ``SELECT DISTINCT`` before summing does.
    """
    rows = fact.select(key, *cols)
    if distinct:
        rows = rows.distinct()
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.extend(sums(cols))
    return rows.groupBy(key).agg(*aggs)


def member_totals(
    fact: DataFrame,
    member_keys: DataFrame,
    key: str,
    cols: Sequence[str],
    count_name: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Totals of ``cols`` per key, restricted to keys in ``member_keys``.

    The rows are summed first, so a key that holds many of them enters the
    semi-join as one row; a key repeated in ``member_keys`` multiplies nothing.
    """
    return semi_join(key_totals(fact, key, cols, count_name, distinct), member_keys, key)


def ratio_leaderboard(
    totals: DataFrame,
    key: str,
    wins: str,
    losses: str,
    ratio_name: str,
    rank_name: str = "rank",
) -> DataFrame:
    """Rank keys by wins / (wins + losses), descending with nulls last, then by key.

    The ratio is null when wins + losses is 0.  Ranks are a global 1-based
    position computed without a single-task window.
    """
    scored = totals.withColumn(
        ratio_name, safe_ratio(F.col(wins), F.col(wins) + F.col(losses))
    )
    return global_row_number(
        scored, [F.col(ratio_name).desc_nulls_last(), F.col(key).asc()], rank_name
    )
