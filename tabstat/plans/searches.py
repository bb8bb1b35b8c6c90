"""Remembering small tuning results, within a Spark application and in a stored table.

Grid searches return small tables (one row per grid point) or coefficient
vectors.  Jobs that share a search look it up here instead of repeating it in
the same application, for as long as the wine tables' files stay the same.
What a search chose can also be kept as rows of a table, which later sessions
read for the same files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.session import path_exists
from tabstat.sources.tables import table_path

TABLES = ("wine_red", "wine_white")
_RESULTS: dict[tuple, tuple] = {}


def _files(spark: SparkSession, data_dir: str) -> tuple:
    """A fingerprint of the tables' files: their number, names, sizes and times.  No file is opened."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, name) for name in TABLES])
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())


def remember(spark: SparkSession, data_dir: str, name: str, compute: Callable[[], Any]) -> Any:
    key, files = (spark.sparkContext.applicationId, data_dir, name), _files(spark, data_dir)
    if key not in _RESULTS or _RESULTS[key][0] != files:
        _RESULTS[key] = files, compute()
    return _RESULTS[key][1]


CHOICES = "model string, metric string, best_params string, best_score double, grid_points int"


def stored_choices(
    spark: SparkSession, data_dir: str, store: str, searches: dict[str, Callable[[], Iterable[tuple]]]
) -> DataFrame:
    """What each search chose, from the table at ``store``; searches missing there are run and added.

    ``searches`` maps a search to what runs it and returns its rows (columns ``CHOICES``).  Rows count for
    the wine tables' files they were found on; when the files change, the searches run again.
    """
    files = ":".join(str(v) for v in _files(spark, data_dir))
    schema = f"files string, search string, {CHOICES}"
    known: set[str] = set()
    if path_exists(spark, store):
        known = {r[0] for r in spark.read.schema(schema).parquet(store).filter(F.col("files") == files).select("search").distinct().collect()}
    for name, run in searches.items():
        if name not in known:
            rows = [(files, name, *row) for row in run()]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(store)
    found = spark.read.schema(schema).parquet(store).filter((F.col("files") == files) & F.col("search").isin(list(searches)))
    return found.dropDuplicates(["model"]).drop("files", "search")
