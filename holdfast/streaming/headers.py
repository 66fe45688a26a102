"""Match the lines of a delivered file with its header across micro-batches."""

from pyspark.sql import DataFrame

from holdfast.schema import TABLES, to_ddl
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import broadcast_if_small
from holdfast.sources.versions import UpsertTable, VersionedDataset


class HeaderStateStore:
    """Stores each file's header and buffers lines whose header has not arrived yet."""

    def __init__(self, output: OutputFolder) -> None:
        schema = to_ddl(TABLES["export_lines"])
        self.headers = UpsertTable(output, "headers", schema, ["file_id"])
        self.pending = VersionedDataset(output, "pending", schema)

    def complete(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the new and buffered lines whose header has arrived, plus those headers. Idempotent per batch."""
        self.headers.upsert(batch.filter("line_no = 1"), batch_id)
        lines = batch.unionByName(
            self.pending.read([batch_id - 1] if batch_id else []).drop("version")
        )
        headers = broadcast_if_small(
            self.headers.read().join(
                lines.select("file_id").distinct(), "file_id", "left_semi"
            )
        )
        self.pending.write(batch_id, lines.join(headers, "file_id", "left_anti"))
        return (
            lines.filter("line_no != 1")
            .join(headers, "file_id", "left_semi")
            .unionByName(headers)
        )
