"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabstat.session import new_work_dir, remove_own_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once below the shared checkpoint folder and read back.

    Several later steps can then read it without repeating the work before it, and
    a lost executor costs only the tasks that it was running.  Spark deletes the shuffle
    files of finished steps once their plans are garbage, so that is collected here.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_path = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that `stored` wrote, once all that was read from it is itself stored."""
    remove_own_folder(table.sparkSession, table.stored_path)
