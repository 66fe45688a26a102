"""Intermediate tables in the cluster's shared storage, which truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.storage import BROADCAST_ROW_LIMIT, unique_folder_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action so that disk usage does not accumulate in iterative jobs."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write_and_read(frame: DataFrame, folder: str) -> DataFrame:
    with releasing_shuffles(frame.sparkSession):
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize_table(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as Parquet, so it is computed once and downstream reads benefit from column pruning.

    Joining a materialized table, rather than an aggregation, also lets adaptive query execution handle join key skew.
    """
    return _write_and_read(frame, unique_folder_path(frame.sparkSession, purpose))


def materialize_lookup(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize the narrow side of a join, and broadcast it only if its row count is within the limit."""
    lookup_df = materialize_table(frame, purpose)
    return (
        F.broadcast(lookup_df)
        if lookup_df.count() <= BROADCAST_ROW_LIMIT
        else lookup_df
    )


@contextmanager
def stored_briefly(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` in a temporary folder that is deleted when the ``with`` block exits."""
    spark = frame.sparkSession
    folder = unique_folder_path(spark, purpose)
    try:
        yield _write_and_read(frame, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
