"""Shared cluster storage for checkpoints and working folders that survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum row count for broadcasting a lookup table: tens of megabytes, assuming a few numeric columns.
BROADCAST_ROW_LIMIT = 500_000


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Local mode defaults to a temp folder deleted on exit."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="holdfast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that downstream steps do not recompute it."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def temporary_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a copy of ``frame`` backed by a temporary Parquet folder, which is deleted when the context exits."""
    spark = frame.sparkSession
    folder = unique_folder_path(spark, purpose)
    frame.write.parquet(folder)
    try:
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(
    frame: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it has at most ``row_limit`` rows.

    Larger inputs get a sort-merge join hint. Adaptive query execution can then split skewed partitions, which it would
    not do if this side were still an unmaterialized aggregation.
    """
    materialized = materialize(frame)
    return (
        F.broadcast(materialized)
        if materialized.count() <= row_limit
        else materialized.hint("merge")
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in matches or ())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    return bool(list_paths(spark, path))
