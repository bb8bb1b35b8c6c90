"""Reading named tables from a folder, registering them for SQL and profiling columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``.

    The scan is lazy: later ``select`` and ``filter`` calls prune columns and
    push predicates into the Parquet reader.
    """
    return spark.read.parquet(table_path(data_dir, name))


def with_file_position(df: DataFrame, name: str = "row_id", offset: int = 0) -> DataFrame:
    """Add the 0-based position of each row in file order.

    Position = (rows in the files that sort before this one) + the row's
    index inside its own file.  Only the per-file row counts (one row per
    file) are combined with a window; rows are never funnelled through a
    single task, so this scales to any number of rows.  ``df`` must be a
    direct Parquet scan (the position comes from the ``_metadata`` column).
    """
    meta = df.select(
        "*",
        F.col("_metadata.file_path").alias("_pos_file"),
        F.col("_metadata.row_index").alias("_pos_index"),
    )
    per_file = meta.groupBy("_pos_file").agg(F.count(F.lit(1)).alias("_pos_rows"))
    starts = per_file.select(
        "_pos_file",
        (
            F.coalesce(
                F.sum("_pos_rows").over(
                    Window.orderBy("_pos_file").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
            + F.lit(offset)
        ).alias("_pos_start"),
    )
    # One row per input file: the file list is the bounded side of this join.
    return (
        meta.join(F.broadcast(starts), "_pos_file")
        .withColumn(name, (F.col("_pos_start") + F.col("_pos_index")).cast("bigint"))
        .drop("_pos_file", "_pos_index", "_pos_start")
    )


def register_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Make each table queryable by name in SQL (one temp view per table)."""
    frames = {}
    for name in names:
        df = read_table(spark, data_dir, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def table_row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per registered table: its name and row count.

    Each count is answered from Parquet metadata where possible; the counts
    are combined into one small table with ``unionByName``.
    """
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_tables(spark: SparkSession) -> DataFrame:
    """Names of the tables and views visible to SQL, as ``SHOW TABLES`` gives them."""
    return spark.sql("SHOW TABLES").select("tableName")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type name and non-null count.

    All counts come from a single aggregate over the table (one scan), then
    the one-row result is unpivoted into long form.  NaN is a value here, not
    a null.
    """
    fields = df.schema.fields
    aggs = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), "rows").select(
        "column_name", "position", "data_type", "non_null", "rows"
    )


def query(spark: SparkSession, statement: str, args: dict | None = None) -> DataFrame:
    """Run a SQL statement over registered tables, with named parameters (``:name``) bound safely."""
    return spark.sql(statement, args=args or {})
