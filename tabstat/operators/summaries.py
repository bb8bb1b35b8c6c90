"""Grouped summaries: counts, means, standard deviations and correlations in long form.

Every summary here is one aggregate over the input (one scan, partial
aggregation in the map tasks); the long form is produced afterwards by
unpivoting the small aggregated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.functions.numeric import nan_to_null


def _moment_aggs(variables: Sequence[str], where: Column | None, tag: str, ddof_pop: bool) -> list[Column]:
    out = []
    for i, v in enumerate(variables):
        x = nan_to_null(F.col(v).cast("double"))
        if where is not None:
            x = F.when(where, x)
        out += [
            F.count(x).alias(f"{tag}n{i}"),
            F.avg(x).alias(f"{tag}m{i}"),
            F.stddev_samp(x).alias(f"{tag}s{i}"),
        ]
        if ddof_pop:
            out.append(F.stddev_pop(x).alias(f"{tag}p{i}"))
    return out


def _unpivot(variables: Sequence[str], tag: str, var_name: str, with_pop: bool) -> Column:
    entries = []
    for i, v in enumerate(variables):
        fields = [
            F.lit(v).alias(var_name),
            F.col(f"{tag}n{i}").alias("n"),
            F.col(f"{tag}m{i}").alias("mean"),
        ]
        if with_pop:
            fields.append(F.col(f"{tag}p{i}").alias("std_pop"))
            fields.append(F.col(f"{tag}s{i}").alias("std_samp"))
        else:
            fields.append(F.col(f"{tag}s{i}").alias("std"))
        entries.append(F.struct(*fields))
    return F.inline(F.array(*entries))


def moments(
    df: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = (),
    var_name: str = "variable",
    population: bool = False,
) -> DataFrame:
    """Per group and variable: non-null count, mean and sample std (and population std).

    NaN counts as missing.  The sample std is null when fewer than two
    values exist; the mean is null when none do.
    """
    agg = df.groupBy(*by).agg(*_moment_aggs(variables, None, "", population))
    return agg.select(*by, _unpivot(variables, "", var_name, population))


def subset_moments(
    df: DataFrame, variables: Sequence[str], subsets: dict[str, Column | None], subset_name: str = "subset"
) -> DataFrame:
    """Moments of ``variables`` over several row subsets, all from a single scan.

    ``subsets`` maps a label to a row condition (None = every row); each
    subset's statistics are conditional aggregates of the same pass.
    """
    aggs, parts = [], []
    for j, (label, cond) in enumerate(subsets.items()):
        tag = f"s{j}_"
        aggs += _moment_aggs(variables, cond, tag, False)
        parts.append((label, tag))
    agg = df.agg(*aggs)
    frames = [
        agg.select(F.lit(label).alias(subset_name), _unpivot(variables, tag, "variable", False))
        for label, tag in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def grouping_set_moments(
    df: DataFrame,
    groupings: dict[str, tuple[Sequence[str], Sequence[str]]],
    grouping_name: str = "grouping",
    var_name: str = "variable",
) -> DataFrame:
    """Moments for several groupings of the same rows in one scan (grouping sets).

    ``groupings`` maps a label to (key columns, variables).  Each output row
    carries every key column of every grouping; keys a grouping does not use
    are null.  Groups whose own keys contain a null are left out.
    """
    all_keys: list[str] = []
    all_vars: list[str] = []
    for keys, variables in groupings.values():
        all_keys += [k for k in keys if k not in all_keys]
        all_vars += [v for v in variables if v not in all_vars]
    sets = [[F.col(k) for k in keys] for keys, _ in groupings.values()]
    gid = F.grouping_id(*[F.col(k) for k in all_keys])
    agg = df.groupingSets(sets, *all_keys).agg(*_moment_aggs(all_vars, None, "", False), gid.alias("_gid"))
    frames = []
    for label, (keys, variables) in groupings.items():
        bits = sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in keys)
        rows = agg.filter(F.col("_gid") == bits)
        for k in keys:
            rows = rows.filter(F.col(k).isNotNull())
        idx = [all_vars.index(v) for v in variables]
        entries = F.array(
            *[
                F.struct(
                    F.lit(all_vars[i]).alias(var_name),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("std"),
                )
                for i in idx
            ]
        )
        frames.append(rows.select(F.lit(label).alias(grouping_name), *all_keys, F.inline(entries)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols`` (x = y included).

    Pairwise complete: each pair uses the rows where both values are present.
    r = Sxy / sqrt(Sxx * Syy), null when fewer than two such rows exist or a
    column is constant on them; r(x, x) is exactly 1 where defined.  One
    aggregate computes all pairs; the lower triangle mirrors the upper.
    """
    cols = list(cols)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = nan_to_null(F.col(a).cast("double")), nan_to_null(F.col(b).cast("double"))
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(r.alias(f"r_{i}_{j}"))
            pairs.append((i, j))
    agg = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        entries.append(F.struct(F.lit(cols[i]).alias("x"), F.lit(cols[j]).alias("y"), F.col(f"r_{i}_{j}").alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("x"), F.lit(cols[i]).alias("y"), F.col(f"r_{i}_{j}").alias("r")))
    return agg.select(F.inline(F.array(*entries)))


def reduce_columns(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column], name: str = "value") -> DataFrame:
    """Apply one reducer (a function building an aggregate Column) to each column, in one pass.

    Result: one row per column with ``column_name`` and the reduced value.
    """
    agg = df.agg(*[fn(F.col(f"`{c}`")).alias(f"v{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias(name)) for i, c in enumerate(cols)])
    return agg.select(F.inline(entries))
