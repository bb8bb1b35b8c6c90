"""Mushroom field survey: category profiles, split, codes and feature selection.

Every column is a one-letter category; ``class`` (e edible, p poisonous)
is the label.  ``?`` marks a missing ``stalk_root`` and is kept as a level.
Rows are numbered by file position (``row_id``); the train/test split is a
keyed draw per row, so reruns and repartitioning give the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.operators.sampling import bernoulli_split
from tabstat.plans.ingest import MUSHROOM_COLUMNS, constant_columns
from tabstat.sources.tables import read_table, with_file_position

LABEL = "class"
LABEL_ORDER = ("e", "p")
MISSING_TOKEN = "?"
SEED = 7
TEST_SHARE = 0.2


def mushrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey with ``row_id`` = 0-based position in file order."""
    return with_file_position(read_table(spark, data_dir, "mushrooms"), "row_id")


def with_split(spark: SparkSession, data_dir: str, test: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    return bernoulli_split(mushrooms(spark, data_dir), "row_id", test=test, seed=seed)


def feature_columns(df: DataFrame, constant: set[str] | None = None) -> list[str]:
    """Every column but the label, row id and split, minus the constant ones."""
    constant = constant or set()
    return [c for c in df.columns if c not in (LABEL, "row_id", "split") and c not in constant]


def constant_names(spark: SparkSession, data_dir: str) -> set[str]:
    """Names of the columns holding one value only (a one-row aggregate, collected)."""
    df = read_table(spark, data_dir, "mushrooms")
    return {r["column_name"] for r in constant_columns(df).select("column_name").collect()}


# ---------------------------------------------------------------- profiles


MUSHROOM_CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({c}) AS value, count(*)::BIGINT AS rows FROM mushrooms "
    f"HAVING count({c}) > 0 AND min({c}) = max({c})"
    for c in MUSHROOM_COLUMNS
)


def mushroom_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose non-null values are all one value: name, value, row count."""
    return constant_columns(read_table(spark, data_dir, "mushrooms"))


MUSHROOM_MISSING_TOKEN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '?')::BIGINT AS n_token, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, count(*)::BIGINT AS rows FROM mushrooms"
    for c in MUSHROOM_COLUMNS
)


def token_counts(df: DataFrame, cols: Sequence[str], token: str) -> DataFrame:
    """Per column: rows equal to ``token`` exactly, null values and the row count (one pass)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            e
            for i, c in enumerate(cols)
            for e in (
                F.count_if(F.col(c) == F.lit(token)).alias(f"t{i}"),
                F.count_if(F.col(c).isNull()).alias(f"z{i}"),
            )
        ],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"t{i}").alias("n_token"), F.col(f"z{i}").alias("n_null"))
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(entries), F.col("_rows").alias("rows"))


def mushroom_missing_token_counts(spark: SparkSession, data_dir: str, token: str = MISSING_TOKEN) -> DataFrame:
    """How often the missing-value token occurs in each of the 23 columns (kept as a level)."""
    df = read_table(spark, data_dir, "mushrooms")
    return token_counts(df, df.columns, token)


MUSHROOM_LEVEL_BY_CLASS_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS level, class, count(*)::BIGINT AS n FROM mushrooms GROUP BY {c}, class"
    for c in MUSHROOM_COLUMNS
    if c != LABEL
)


def level_by_class_counts(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Long-form counts of (column, level, label) from one pass over the rows."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])
    return (
        df.select(F.inline(entries), F.col(label))
        .groupBy("column_name", "level", label)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def mushroom_level_by_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of mushrooms by class for each level of every feature, in long form."""
    df = read_table(spark, data_dir, "mushrooms")
    return level_by_class_counts(df, [c for c in df.columns if c != LABEL], LABEL)


# ---------------------------------------------------------------- split and codes


def _u_sql(tag: str) -> str:
    return f"(('0x' || substr(md5(concat_ws(':', '{SEED}', '{tag}', row_id::VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0"


_SPLIT = f"""(
  SELECT *, CASE WHEN {_u_sql('split')} < {TEST_SHARE} THEN 'test' ELSE 'train' END AS split
  FROM (SELECT *, (row_number() OVER () - 1)::BIGINT AS row_id FROM mushrooms) m
)"""

MUSHROOM_TRAIN_TEST_SPLIT_SQL = f"SELECT row_id, split FROM {_SPLIT} s"


def mushroom_train_test_split(spark: SparkSession, data_dir: str, test: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """About 80% training and 20% test rows; each row's side depends only on seed and row_id."""
    return with_split(spark, data_dir, test, seed).select("row_id", "split")


MUSHROOM_LABEL_CODES_SQL = """
SELECT class, CASE class WHEN 'e' THEN 0.0 WHEN 'p' THEN 1.0 END AS label, count(*)::BIGINT AS n
FROM mushrooms GROUP BY class
"""


def label_code(col: str = LABEL, order: Sequence[str] = LABEL_ORDER) -> Column:
    """The label's position in the caller's fixed level order, as a double; unknown labels raise."""
    expr = F.when(F.lit(False), F.lit(None))
    for i, lv in enumerate(order):
        expr = expr.when(F.col(col) == F.lit(lv), F.lit(float(i)))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit(f"unknown {col} value: "), F.coalesce(F.col(col), F.lit("null"))))
    ).cast("double")


def mushroom_label_codes(spark: SparkSession, data_dir: str, order: Sequence[str] = LABEL_ORDER) -> DataFrame:
    """Codes of the class in a fixed order (e 0, p 1) with counts; any other class is an error."""
    counts = read_table(spark, data_dir, "mushrooms").groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(LABEL, label_code(LABEL, order).alias("label"), "n")


def frequency_codes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, levels coded 0, 1, ... by descending training count (ties by level),
    plus one row with level null whose code (the number of seen levels) stands for any
    unseen level.  Columns: column_name, level, code, train_count.

    One pass expands training rows into (column, level) entries and counts
    them map-side; the per-column level lists are small.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])
    counts = (
        train.select(F.inline(entries))
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("train_count"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("train_count").desc(), F.col("level").asc())
    seen = counts.select("column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("code"), "train_count")
    unseen = counts.groupBy("column_name").agg(
        F.lit(None).cast("string").alias("level"),
        F.count(F.lit(1)).cast("int").alias("code"),
        F.lit(0).cast("bigint").alias("train_count"),
    )
    return seen.unionByName(unseen)


def _frequency_codes_sql() -> str:
    feats = [c for c in MUSHROOM_COLUMNS if c not in (LABEL, "veil_type")]
    parts = "\n    UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM t" for c in feats)
    return f"""
WITH t AS (SELECT * FROM {_SPLIT} s WHERE split = 'train'),
e AS ({parts}),
c AS (SELECT column_name, level, count(*) AS train_count FROM e WHERE level IS NOT NULL GROUP BY 1, 2)
SELECT column_name, level,
       (row_number() OVER (PARTITION BY column_name ORDER BY train_count DESC, level) - 1)::INTEGER AS code,
       train_count::BIGINT AS train_count
FROM c
UNION ALL
SELECT column_name, NULL, count(*)::INTEGER, 0::BIGINT FROM c GROUP BY column_name
"""


# This statement drops the one column the survey holds constant (veil_type).
MUSHROOM_FREQUENCY_CODES_SQL = _frequency_codes_sql()


def mushroom_frequency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency codes of every non-constant feature, fitted on the training rows."""
    s = with_split(spark, data_dir)
    cols = feature_columns(s, constant_names(spark, data_dir))
    return frequency_codes(s.filter(F.col("split") == F.lit("train")), cols)
