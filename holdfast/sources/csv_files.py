"""Read CSV files from disk or object storage as numbered lines for ``deliveries`` to process."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.sources.storage import exists, broadcast_if_small, materialize


class Delivery(NamedTuple):
    """A batch of CSV ``files`` (file_id, path) and their ``lines`` (file_id, line_no, line)."""

    files: DataFrame
    lines: DataFrame


def _require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"no CSV export found at {path}")


def _add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line with its source file path and the start offset of its file block."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _number_lines(raw_lines_df: DataFrame) -> DataFrame:
    """Number the lines of each file from 1. The input must still be in read order.

    Lines within a block are contiguous, so a cumulative sum of the blocks' line counts avoids sorting the lines.
    """
    block_keys = ["path", "block"]
    lines_df = materialize(
        raw_lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    blocks_df = lines_df.groupBy(block_keys).agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("path").orderBy("block")
    )
    offsets_df = blocks_df.select(
        *block_keys, (cumulative_line_count - F.col("last")).alias("offset")
    )
    return lines_df.join(broadcast_if_small(offsets_df), block_keys).selectExpr(
        "path", "int(position + offset) AS line_no", "line"
    )


def assign_file_ids(raw_lines_df: DataFrame) -> Delivery:
    """Number the lines, and assign each file an ID made of a 40-bit content hash and a 24-bit file name hash.

    A reused file name with different content counts as a new delivery; the same file in another folder does not. IDs
    sort by content hash, so row order, and any split derived from it, is independent of folder and file names.
    """
    lines_df = _number_lines(raw_lines_df)
    content_hash = "bit_xor(xxhash64(line_no, line))"
    name_hash = "xxhash64(substring_index(path, '/', -1))"
    ids_df = lines_df.groupBy("path").agg(
        F.expr(
            f"shiftleft({content_hash}, 24) | shiftrightunsigned({name_hash}, 40) AS file_id"
        )
    )
    files_df = broadcast_if_small(
        ids_df.groupBy("file_id").agg(F.min("path").alias("path"))
    )
    return Delivery(
        files_df, lines_df.join(files_df, "path").select("file_id", "line_no", "line")
    )


def read_csv_files(spark: SparkSession, path: str) -> Delivery:
    """Read a file, a folder or a glob pattern. Large files are read in parallel."""
    _require_path(spark, path)
    return assign_file_ids(_add_file_metadata(spark.read.text(path, lineSep="\n")))


def read_csv_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files as they land in a folder. Each micro-batch holds whole files; pass it to ``assign_file_ids``."""
    _require_path(spark, folder)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _add_file_metadata(
        spark.readStream.options(**options).text(folder, lineSep="\n")
    )
