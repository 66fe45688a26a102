"""Ingestion jobs for CSV deliveries of the subscriber export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import total
from holdfast.plans import inputs
from holdfast.schema import LABEL, NEVER_PREDICTORS, RECORD, column_roles
from holdfast.sources import deliveries
from holdfast.sources.csv_files import read_csv_files
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.record_table import RecordTable
from holdfast.sources.tables import read_table

N_TOP_MISSING = 5


def stage_csv_files(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> str:
    """Stage CSV files as the ``export_lines`` and ``subscribers`` tables and return the staging directory.

    Also writes ``header_check``, ``quarantine``, and ``export_files``, which maps each ``file_id`` to its path.
    """
    output = OutputFolder(spark, output_dir, "staged-export")
    delivery = read_csv_files(spark, csv_path)
    output.write_table(inputs.EXPORT_FILES, delivery.files)
    lines = output.write_table("export_lines.parquet", delivery.lines)
    output.write_table(
        "subscribers.parquet",
        inputs.as_subscribers(inputs.ingest_deliveries(lines, output)),
    )
    return output.root


def raw_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the deliveries into one typed table, reporting invalid headers and quarantining invalid lines.

    Returns one row per accepted line, including duplicates. A line is accepted if its file's header lists each column
    exactly once, it has at most 21 fields, and each field is missing or a valid number for its column type. Writes
    ``accepted``, ``quarantine`` and ``header_check``.
    """
    output = OutputFolder(spark, output_dir, "ingest")
    return deliveries.validate_and_quarantine(
        read_table(spark, data_dir, "export_lines"), output
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, extra and duplicate columns in the header of each delivered file."""
    return deliveries.check_headers(read_table(spark, data_dir, "export_lines"))


def export_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected line with its rejection reason, so that it can be corrected upstream.

    The reason is the first match among ``bad_header``, ``too_many_fields`` and ``bad_value``. Headers and blank
    lines are excluded.
    """
    parsed = deliveries.parse_lines(read_table(spark, data_dir, "export_lines"))
    return OutputFolder(spark, output_dir, "ingest").write_table(
        "quarantine", deliveries.rejected_lines(parsed)
    )


def export_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each delivered file to detect type mismatches.

    As in pandas, any text value makes a column ``text``, and any missing or decimal value makes it ``float64``.
    """
    return deliveries.profile_types(read_table(spark, data_dir, "export_lines"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each delivered file by status, so that the load can be reconciled with the source."""
    return deliveries.reconcile_line_counts(read_table(spark, data_dir, "export_lines"))


def default_validation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the deliveries and return a one-row summary of row counts, class balance, nulls and column roles.

    Files with invalid headers are logged as warnings and listed in ``header_check``. Rejected lines are written to
    ``quarantine``.
    """
    output = OutputFolder(spark, output_dir, "validation")
    accepted = inputs.ingest_deliveries(
        read_table(spark, data_dir, "export_lines"), output
    )
    records = accepted.groupBy(*RECORD).agg(F.count("*").alias("n_copies"))
    null_count_structs = ", ".join(
        f"struct(-sum(IF({name} IS NULL, n_copies, 0)) AS rank, {position} AS position, '{name}' AS name)"
        for position, name in enumerate(RECORD)
    )
    return records.agg(
        total("n_copies").alias("n_rows_raw"),
        F.count("*").alias("n_rows_model_base"),
        (total("n_copies") - F.count("*")).alias("duplicates_removed"),
        F.lit(list(NEVER_PREDICTORS)).alias("dropped_columns"),
        F.expr(f"try_divide(count_if({LABEL} = 1), count({LABEL})) AS churn_share"),
        F.expr(
            f"slice(sort_array(array({null_count_structs})).name, 1, {N_TOP_MISSING}) AS top_missing"
        ),
        *(
            F.lit(names).alias(f"{role}_columns")
            for role, names in column_roles(records.columns).items()
        ),
    )


def record_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed deliveries into the stored table of distinct records and return that table.

    A new table is initialised from ``subscribers``. A merge writes only the affected records and is safe to rerun
    after an interruption.
    """
    table = RecordTable(OutputFolder(spark, output_dir, "record-table"))
    if table.is_new():
        table.start(inputs.read_subscribers(spark, data_dir))
    table.merge(read_table(spark, data_dir, "export_lines"))
    return table.read()


def merge_csv_files(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert plain CSV files into the record table, as in ``record_table_merge``. A new table starts empty."""
    table = RecordTable(OutputFolder(spark, output_dir, "record-table"))
    table.merge(read_csv_files(spark, csv_path).lines)
    return table.read()
