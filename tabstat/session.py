"""Session helpers: shared storage for checkpoints and written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or write intermediate
    tables put them below this folder, so that every executor (and a
    restarted driver) can reach them.  Where the setting is missing, the
    warehouse folder is used, which a cluster shares as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    path = path or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` writes below the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_filesystem(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def makedirs(path: str) -> None:
    if is_local_filesystem(path):
        os.makedirs(local_path(path), exist_ok=True)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (any Hadoop file system)."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def rename_own_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder this job has just written its final name, in one step; the name must be free."""
    fs, hpath = _file_system(spark, path)
    if not fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise FileExistsError(target)
