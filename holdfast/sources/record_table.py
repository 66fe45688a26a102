"""Persistent table of deduplicated records, updated by merging deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.schema import RECORD, RECORD_TYPES, to_ddl
from holdfast.sources import deliveries
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.tables import create_local_table
from holdfast.sources.versions import VersionedDataset


def _sum_record_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*RECORD).agg(
        *(F.sum(name).alias(name) for name in ("n_stored", "n_delivered"))
    )


class RecordTable:
    """Distinct records with their stored and delivered row counts, persisted as a snapshot plus subsequent deltas.

    A merge writes its count deltas and then the list of ingested files, which acts as the commit marker. The table is
    compacted every ``snapshot_every`` merges to limit the number of deltas that a read has to aggregate.
    """

    def __init__(self, output: OutputFolder, snapshot_every: int = 20) -> None:
        schema = f"{to_ddl(RECORD_TYPES)}, n_stored bigint, n_delivered bigint"
        self.output = output
        self.snapshot_every = snapshot_every
        self.changes = VersionedDataset(output, "records/changes", schema)
        self.snapshots = VersionedDataset(output, "records/snapshots", schema)
        self.merged_files = VersionedDataset(output, "merged_files", "file_id bigint")

    def is_new(self) -> bool:
        return not self.merged_files.numbers()

    def _commit(self, df: DataFrame, file_ids: DataFrame) -> None:
        version = len(self.merged_files.numbers())
        self.changes.write(version, _sum_record_counts(df))
        self.merged_files.write(version, file_ids)
        if version and version % self.snapshot_every == 0:
            self.snapshots.write(version, self.read().drop("merge_action"))

    def start(self, export_rows: DataFrame) -> None:
        """Initialize a new table from existing export rows."""
        empty_file_ids = create_local_table(
            self.output.spark, [], self.merged_files.schema
        )
        self._commit(
            export_rows.selectExpr(*RECORD, "1 AS n_stored", "0 AS n_delivered"),
            empty_file_ids,
        )

    def merge(self, lines: DataFrame) -> None:
        """Ingest files that have not been merged yet. Validation errors are written under ``deliveries``."""
        versions = self.merged_files.numbers()
        new_lines = lines.join(self.merged_files.read(versions), "file_id", "left_anti")
        if not new_lines.isEmpty():
            delivery_output = self.output.subfolder(f"deliveries/{len(versions)}")
            delivered = deliveries.validate_and_quarantine(
                new_lines, delivery_output
            ).selectExpr(*RECORD, "0 AS n_stored", "1 AS n_delivered")
            self._commit(
                delivered, delivery_output.read_table("header_check").select("file_id")
            )

    def read(self) -> DataFrame:
        """Return one row per record, with its ``merge_action``."""
        latest_snapshot = self.snapshots.numbers()[-1:]
        delta_versions = [
            version
            for version in self.merged_files.numbers()
            if version > max(latest_snapshot, default=-1)
        ]
        action_sql = "CASE WHEN n_stored = 0 THEN 'inserted' WHEN n_delivered = 0 THEN 'untouched' ELSE 'matched' END"
        records = _sum_record_counts(
            self.snapshots.read(latest_snapshot).unionByName(
                self.changes.read(delta_versions)
            )
        )
        return records.withColumn("merge_action", F.expr(action_sql))
