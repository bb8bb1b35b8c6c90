"""From raw documents to packed training sequences, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm import exact_copies, mixing, packing, quality_rules, similar_texts
from tabstat.llm.storage import stored
from tabstat.sources import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality_rules.apply_quality_rules(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one of each group of documents linked by an overlap of 80 % of their five-word runs."""
    return similar_texts.drop_similar(docs, length=5, percent=80)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the languages' shares of all words match their targets."""
    return mixing.take_mixed(docs, docs.select(F.col("lang").alias("domain"), "text"), mixing.LANGUAGE_SHARES)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into full sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its documents for the next one."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
