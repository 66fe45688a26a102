"""Input loaders shared by several jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import SplitSettings
from holdfast.learning.dataset import ModelData, prepare_model_data, prepare_split
from holdfast.operators import records, splits
from holdfast.operators.running import add_row_numbers
from holdfast.schema import ROW_ID, TRAIN_VAL, SchemaError
from holdfast.sources import deliveries
from holdfast.sources.deliveries import CsvLayout
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import broadcast_if_small, materialize
from holdfast.sources.tables import read_table

logger = logging.getLogger(__name__)

EXPORT_FILES = "export_files.parquet"


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled subscriber export."""
    return read_table(spark, data_dir, "subscribers")


def ingest_deliveries(
    lines: DataFrame, output: OutputFolder, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Run ``deliveries.validate_and_quarantine``, warning for each invalid header and raising if all are invalid.

    If the output folder contains ``export_files``, which maps ``file_id`` to ``path``, messages identify files by path.
    """
    accepted = deliveries.validate_and_quarantine(lines, output, layout)
    headers = output.read_table("header_check")
    error = None
    if output.has(EXPORT_FILES):
        headers = headers.join(output.read_table(EXPORT_FILES), "file_id").drop(
            "file_id"
        )
    for row in (
        headers.withColumnRenamed("file_id", "path")
        .filter("NOT is_valid")
        .toLocalIterator()
    ):
        error = (
            f"file {row.path}: missing {row.missing_columns}, extra {row.extra_columns}"
        )
        logger.warning(
            "Set aside for its header: %s, repeated %s", error, row.repeated_columns
        )
    if error and headers.filter("is_valid").isEmpty():
        raise SchemaError(
            f"no delivered file has the expected columns (see {output.path('header_check')}); {error}"
        )
    return accepted


def as_subscribers(accepted: DataFrame) -> DataFrame:
    """Convert accepted CSV lines to the ``subscribers`` schema.

    ``row_idx`` increases monotonically by file and line. It is not consecutive, so only the file IDs need sorting.
    """
    files = add_row_numbers(
        accepted.select("file_id").distinct(), [], ["file_id"], "file_no"
    )
    numbered = accepted.join(broadcast_if_small(files), "file_id")
    value_columns = accepted.drop("file_id", "line_no").columns
    return numbered.selectExpr(
        f"shiftleft(file_no - 1, 32) + line_no AS {ROW_ID}", *value_columns
    )


def labelled_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated subscriber records that have a valid label."""
    return records.labelled_base(read_subscribers(spark, data_dir))


def restored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled base rows assigned to exactly one set in the saved split, with their ``split_set``."""
    return splits.restore_split(
        labelled_base(spark, data_dir), read_table(spark, data_dir, "saved_split")
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set of the saved split."""
    return splits.filter_split_set(restored_split(spark, data_dir), TRAIN_VAL)


def base_data(
    spark: SparkSession, data_dir: str, settings: SplitSettings, *, folded: bool
) -> ModelData:
    """Prepare the full labelled base for model fitting."""
    return prepare_model_data(
        materialize(labelled_base(spark, data_dir)), None, settings, folded=folded
    )


def training_data(
    spark: SparkSession, data_dir: str, settings: SplitSettings, *, folded: bool
) -> ModelData:
    """Prepare the training set of the saved split for model fitting, without loading the test set."""
    return prepare_model_data(
        materialize(training_rows(spark, data_dir)), None, settings, folded=folded
    )


def split_data(
    spark: SparkSession, data_dir: str, settings: SplitSettings, *, folded: bool
) -> ModelData:
    """Prepare the saved split for fitting on the training set and scoring the test set."""
    return prepare_split(
        materialize(restored_split(spark, data_dir)), settings, folded=folded
    )
