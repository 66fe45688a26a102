"""Run streaming queries until all available input has been processed."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.sources.outputs import OutputFolder
from holdfast.sources.versions import UpsertTable

# Late data is always accepted, so there are no watermarks and state is never evicted. RocksDB keeps it off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for state store settings unset in the session. Queries copy them at startup."""
    settings = dict(STATE_STORE_SETTINGS)
    if spark.sparkContext.master.startswith(
        "local"
    ):  # One state store per core; state partitions are never coalesced
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def run_available_now(
    output: OutputFolder, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named queries concurrently on all available input, resuming each from its checkpoint."""
    queries = []
    try:
        with _apply_state_store_defaults(output.spark):
            for name, writer in writers.items():
                checkpoint_dir = output.path(f"progress/{name}")
                queries.append(
                    writer.option("checkpointLocation", checkpoint_dir)
                    .trigger(availableNow=True)
                    .start()
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def build_append_writer(
    output: OutputFolder, name: str, stream: DataFrame
) -> DataStreamWriter:
    """Return a writer that appends each row exactly once to a Parquet table."""
    return stream.writeStream.format("parquet").option("path", output.path(name))


def append_to_table(output: OutputFolder, name: str, stream: DataFrame) -> DataFrame:
    """Append the stream's available rows to a table and return the full table."""
    run_available_now(output, {name: build_append_writer(output, name, stream)})
    return output.spark.read.schema(stream.schema).parquet(output.path(name))


def upsert_into_table(
    output: OutputFolder,
    name: str,
    aggregates: DataFrame,
    keys: Sequence[str],
    alongside: Mapping[str, DataStreamWriter] | None = None,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table and return the full table."""
    schema = ", ".join(f"{column} {dtype}" for column, dtype in aggregates.dtypes)
    table = UpsertTable(output, name, schema, keys)
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_available_now(output, {name: writer, **(alongside or {})})
    return table.read()
