"""Versioned Parquet tables that are updated incrementally rather than rewritten in place."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import list_paths
from holdfast.sources.tables import create_local_table


class VersionedDataset:
    """Numbered versions with a shared schema. Each is visible only once complete; writing it again overwrites it."""

    def __init__(self, output: OutputFolder, name: str, schema: str) -> None:
        self.output = output
        self.name = name
        self.schema = schema

    def numbers(self) -> list[int]:
        markers = list_paths(
            self.output.spark, self.output.path(f"{self.name}/version=*/_SUCCESS")
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def write(self, version: int, df: DataFrame) -> DataFrame:
        return self.output.write_table(f"{self.name}/version={version}", df)

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        spark = self.output.spark
        folder = self.output.path(self.name)
        schema = f"{self.schema}, version bigint"
        if not versions:
            return create_local_table(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", folder)
            .parquet(*(f"{folder}/version={v}" for v in versions))
        )


class BucketedLog:
    """An append-only table partitioned by bucket and batch, so reads list and scan only the requested buckets."""

    def __init__(self, output: OutputFolder, name: str, schema: str) -> None:
        self.spark = output.spark
        self.folder = output.path(name)
        self.schema = schema

    def append(self, df: DataFrame, bucket: Column, batch_id: int) -> None:
        """Append a batch, rebalanced by bucket to avoid small files. Replaying a batch overwrites its partitions."""
        bucketed = df.withColumns({"bucket": bucket, "batch": F.lit(batch_id)}).hint(
            "rebalance", "bucket"
        )
        writer = bucketed.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("bucket", "batch").parquet(self.folder)

    def read(self, buckets: Iterable[int], before_batch: int) -> DataFrame:
        """Read the rows written to the given buckets by batches earlier than ``before_batch``."""
        partitions = {f"bucket={bucket}" for bucket in buckets}
        folders = [
            path
            for path in list_paths(self.spark, f"{self.folder}/bucket=*")
            if path.split("/")[-1] in partitions
        ]
        if not folders:
            return create_local_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, bucket bigint, batch bigint"
        ).option("basePath", self.folder)
        return (
            reader.parquet(*folders)
            .filter(F.col("batch") < before_batch)
            .drop("bucket", "batch")
        )


class UpsertTable:
    """A merge-on-read table with one row per key. Batch writes are idempotent and contain only the changed rows.

    A full snapshot is written every ``snapshot_every`` batches to limit the number of deltas that a read has to merge.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ) -> None:
        self.changes = VersionedDataset(output, f"{name}/changes", schema)
        self.snapshots = VersionedDataset(output, f"{name}/snapshots", schema)
        self.keys = keys
        self.snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must contain at most one row per key."""
        self.changes.write(batch_id, df)
        if (
            batch_id + 1
        ) % self.snapshot_every == 0 and batch_id not in self.snapshots.numbers():
            self.snapshots.write(batch_id, self.read())

    def read(self) -> DataFrame:
        latest_snapshot = self.snapshots.numbers()[-1:]
        delta_versions = [
            version
            for version in self.changes.numbers()
            if version > max(latest_snapshot, default=-1)
        ]
        df = self.snapshots.read(latest_snapshot).unionByName(
            self.changes.read(delta_versions)
        )
        if len(latest_snapshot + delta_versions) == 1:
            return df.drop("version")
        latest_row = F.max_by(F.struct(*df.drop("version").columns), "version")
        return df.groupBy(*self.keys).agg(latest_row.alias("newest")).select("newest.*")
