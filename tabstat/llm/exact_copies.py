"""Exact duplicates: texts equal but for white space, found by a 128-bit hash and compared byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.sources import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: which document stays of its group of equal texts.

    Texts are equal when they are the same after removing ASCII white space; a null
    is an empty text.  Of a group, the document with the most characters stays, then
    the one with the smallest doc_id (a null id comes last).  Rows repeated whole
    share one doc_id and so are all marked kept if that id stays.  An empty table
    gives no rows.

    Texts are grouped by a 128-bit hash *and* their bytes, so texts whose hashes
    collide stay apart.  Each task first folds its own copies into one row: a text
    that fills a third of the table costs one row per task.  Documents then find
    their group by two hashes, without moving their text again.
    """
    body = without_white_space(F.col("text"))
    rows = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), body.alias("body"))
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = (
        rows.groupBy(F.md5(F.col("body").cast("binary")).alias("hash"), "body")
        .agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
        .select("hash", _sha256("body"), "group_size", F.col("best.doc_id").alias("keep_id"))
    )
    members = rows.select("doc_id", F.md5(F.col("body").cast("binary")).alias("hash"), _sha256("body"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"
    )


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256).alias("text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row left of each group of equal texts, chosen as in `exact_copies`.

    A row repeated whole is left once.
    """
    key = F.sha2(without_white_space(F.col("text")).cast("binary"), 256)
    stay = exact_copies(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    rows = docs.withColumn("_sha256", key)
    same = rows["doc_id"].eqNullSafe(stay["_id"]) & (rows["_sha256"] == stay["_sha"])
    return rows.join(stay, same, "left_semi").dropDuplicates(["doc_id", "_sha256"]).drop("_sha256")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of the documents table."""
    return exact_copies(read_table(spark, data_dir, "documents"))


EXACT_COPY_GROUPS_SQL = """
WITH t AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           translate(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '') AS body
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       first_value(doc_id) OVER w = doc_id AS kept,
       sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body ORDER BY n DESC, doc_id)
"""
