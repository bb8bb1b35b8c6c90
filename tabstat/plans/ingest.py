"""Ingest jobs: read delimited files, validate and clean them, and write typed tables.

Each job reads text from ``source`` and writes Parquet below ``output``
(writes fail rather than replace anything already there), then returns the
written table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.text import code
from tabstat.sources.delimited import read_delimited

STUDENT_SCHEMA = (
    "student_id bigint, school string, sex string, age int, address string, guardian string, "
    "internet string, absences int, G1 int, G2 int, G3 int"
)
STUDENT_COLUMNS = ("student_id", "school", "sex", "age", "address", "guardian", "internet", "absences", "G1", "G2", "G3")

MUSHROOM_COLUMNS = (
    "class", "cap_shape", "cap_surface", "cap_color", "bruises", "odor", "gill_attachment",
    "gill_spacing", "gill_size", "gill_color", "stalk_shape", "stalk_root",
    "stalk_surface_above_ring", "stalk_surface_below_ring", "stalk_color_above_ring",
    "stalk_color_below_ring", "veil_type", "veil_color", "ring_number", "ring_type",
    "spore_print_color", "population", "habitat",
)

WINE_SCHEMA = (
    "fixed_acidity double, volatile_acidity double, citric_acid double, residual_sugar double, "
    "chlorides double, free_sulfur_dioxide double, total_sulfur_dioxide double, density double, "
    "pH double, sulphates double, alcohol double, quality int"
)


def _file_order(df: DataFrame) -> DataFrame:
    """Tag rows with (file, position) so "first in the file" can be decided after a shuffle.

    Within one file, scan partitions follow byte offsets, so the
    monotonically increasing id taken right after the scan follows the file's
    line order.  Files are ordered by path.
    """
    return df.select(
        "*",
        F.struct(F.col("_metadata.file_path").alias("f"), F.monotonically_increasing_id().alias("i")).alias("_order"),
    )


def student_checks(df: DataFrame) -> Column:
    """The first failed validation of a student row, or null when the row is valid."""
    def bad_range(c: str, lo: int, hi: int) -> Column:
        return F.col(c).isNull() | ~F.col(c).between(lo, hi)

    return (
        F.when(~F.coalesce(code("sex").isin("F", "M"), F.lit(False)), F.lit("sex not F or M"))
        .when(bad_range("age", 15, 22), F.lit("age outside 15-22"))
        .when(bad_range("G1", 0, 20), F.lit("G1 outside 0-20"))
        .when(bad_range("G2", 0, 20), F.lit("G2 outside 0-20"))
        .when(bad_range("G3", 0, 20), F.lit("G3 outside 0-20"))
    )


def ingest_students(
    spark: SparkSession, source: str, output: str, sep: str = ";", null_value: str = ""
) -> DataFrame:
    """Read student records, validate them, quarantine failures, deduplicate, write.

    Valid rows have sex F or M after trimming and upper-casing, age 15-22 and
    grades 0-20, and no text in a number's place; nulls in address or absences
    are allowed.  One row per
    student_id is kept -- the first in file order -- with sex normalised.
    Invalid rows go once each to ``output/quarantine`` with their reason.
    The clean table is ``output/students``.
    """
    raw = read_delimited(spark, source, sep=sep, header=True, schema=STUDENT_SCHEMA, null_value=null_value, unreadable="_line")
    unread = F.when(F.col("_line").isNotNull(), F.lit("field of the wrong type"))
    checked = _file_order(raw).withColumn("reason", F.coalesce(student_checks(raw), unread))
    checked = checked.persist()
    try:
        quarantine = checked.filter(F.col("reason").isNotNull()).select(*STUDENT_COLUMNS, "reason").distinct()
        quarantine.write.parquet(f"{output}/quarantine")
        valid = checked.filter(F.col("reason").isNull()).withColumn("sex", code("sex"))
        others = [c for c in STUDENT_COLUMNS if c != "student_id"]
        first = valid.groupBy("student_id").agg(
            F.min_by(F.struct(*[F.col(c) for c in others]), F.col("_order")).alias("_row")
        )
        first.select("student_id", *[F.col(f"_row.{c}").alias(c) for c in others]).write.parquet(f"{output}/students")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{output}/students")


def constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns whose non-null values are all equal (and which have at least one).

    One aggregate computes min, max and non-null count of every column, so
    the table is scanned once.  Result: column_name, value, rows.
    """
    cols = list(cols or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            e
            for i, c in enumerate(cols)
            for e in (
                F.min(F.col(f"`{c}`")).cast("string").alias(f"lo{i}"),
                F.max(F.col(f"`{c}`")).cast("string").alias(f"hi{i}"),
                F.count(F.col(f"`{c}`")).alias(f"n{i}"),
            )
        ],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"lo{i}").alias("value"),
                ((F.col(f"n{i}") > 0) & (F.col(f"lo{i}") == F.col(f"hi{i}"))).alias("constant"),
            )
            for i, c in enumerate(cols)
        ]
    )
    out = agg.select(F.inline(entries), F.col("_rows").alias("rows"))
    return out.filter("constant").select("column_name", "value", "rows")


def ingest_mushrooms(
    spark: SparkSession, source: str, output: str, names: Sequence[str] = MUSHROOM_COLUMNS, sep: str = ","
) -> DataFrame:
    """Read the headerless mushroom survey, drop constant columns, write the survey table.

    Columns take ``names`` in order.  The dropped constant columns are
    reported in ``output/dropped_columns``; the survey table is
    ``output/mushrooms`` with the remaining columns in input order.  The
    token '?' is an ordinary level.
    """
    raw = read_delimited(spark, source, sep=sep, header=False, names=names)
    dropped = constant_columns(raw, names).persist()
    try:
        dropped.write.parquet(f"{output}/dropped_columns")
        gone = {r["column_name"] for r in dropped.select("column_name").collect()}
    finally:
        dropped.unpersist()
    raw.select(*[c for c in names if c not in gone]).write.parquet(f"{output}/mushrooms")
    return spark.read.parquet(f"{output}/mushrooms")


def ingest_wine(
    spark: SparkSession, red_source: str, white_source: str, output: str, sep: str = ";", null_value: str = ""
) -> DataFrame:
    """Read the red and white wine files and write one stacked table with a ``type`` column.

    Every row of either file is kept (repeats included); ``type`` names the
    file of origin.
    """
    red = read_delimited(spark, red_source, sep=sep, header=True, schema=WINE_SCHEMA, null_value=null_value)
    white = read_delimited(spark, white_source, sep=sep, header=True, schema=WINE_SCHEMA, null_value=null_value)
    stacked = stack_tagged({"red": red, "white": white}, "type")
    stacked.write.parquet(f"{output}/wine")
    return spark.read.parquet(f"{output}/wine")


def stack_tagged(frames: dict[str, DataFrame], tag: str) -> DataFrame:
    """Union frames with the same columns, tagging each row with its frame's name."""
    parts = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
