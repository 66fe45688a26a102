"""Streaming jobs for incoming CSV deliveries and account snapshots."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import SplitSettings
from holdfast.learning.logistic import LogisticModel, fit_logistic, init_logistic_model
from holdfast.operators import accounts
from holdfast.operators.encoding import ALL_FOLDS, Encoding
from holdfast.plans import inputs
from holdfast.schema import ATTRIBUTES, PHONE, RECORD, RECORD_TYPES, to_ddl
from holdfast.sources import deliveries
from holdfast.sources.csv_files import assign_file_ids, read_csv_stream
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import exists
from holdfast.sources.tables import read_table_stream, create_local_table
from holdfast.streaming.headers import HeaderStateStore
from holdfast.streaming.runner import (
    append_to_table,
    build_append_writer,
    run_available_now,
    upsert_into_table,
)

LATE_AFTER = "INTERVAL 24 HOURS"


def _deduplicate_stream(
    output: OutputFolder,
    stream: DataFrame,
    batch_to_lines: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Append previously unseen records from a stream. ``batch_to_lines`` returns a batch's lines with their headers.

    The first query validates headers, quarantines invalid lines and deduplicates each batch to reduce shuffle volume.
    The second keeps every emitted record in state, so its cost scales with the new rows rather than the full history.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch_to_lines(batch, batch_id)
        parsed = deliveries.parse_lines(lines).persist()
        try:
            output.write_table(
                f"header_check/batch={batch_id}", deliveries.check_headers(lines)
            )
            output.write_table(
                f"quarantine/batch={batch_id}", deliveries.rejected_lines(parsed)
            )
            output.write_table(
                f"landed/{batch_id}",
                deliveries.accepted_lines(parsed).select(*RECORD).distinct(),
            )
        finally:
            parsed.unpersist()

    spark = output.spark
    run_available_now(output, {"landed": stream.writeStream.foreachBatch(ingest_batch)})
    if not exists(spark, output.path("landed")):
        return create_local_table(spark, [], to_ddl(RECORD_TYPES))
    landed_records = spark.readStream.schema(to_ddl(RECORD_TYPES)).parquet(
        output.path("landed/*")
    )
    return append_to_table(output, "records", landed_records.dropDuplicates())


def stream_export_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest CSV deliveries as they land in ``export_lines`` and deduplicate their records.

    A file's lines may span batches in any order. Lines that arrive before their header are buffered in ``pending``.
    """
    output = OutputFolder(spark, output_dir, "export-dedup")
    stream = read_table_stream(spark, data_dir, "export_lines", files_per_batch)
    return _deduplicate_stream(output, stream, HeaderStateStore(output).complete)


def stream_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest and deduplicate deliveries like ``stream_export_dedup``, but from a folder of raw CSV files."""
    stream = read_csv_stream(spark, csv_folder, files_per_batch)
    output = OutputFolder(spark, output_dir, "export-dedup")
    return _deduplicate_stream(
        output, stream, lambda batch, _: assign_file_ids(batch).lines
    )


def stream_account_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest snapshot of each account, quarantining updates without a phone number.

    The update with the latest event time replaces the entire snapshot, regardless of arrival order.
    """
    output = OutputFolder(spark, output_dir, "account-upsert")
    updates = read_table_stream(spark, data_dir, "account_updates", files_per_batch)
    null_phone_updates = accounts.distinct_updates(
        updates.filter(F.col(PHONE).isNull())
    )
    quarantine = {
        "nameless_updates": build_append_writer(
            output, "nameless_updates", null_phone_updates
        )
    }
    table = upsert_into_table(
        output,
        "accounts",
        accounts.current_accounts(updates),
        [PHONE],
        alongside=quarantine,
    )
    return table.select("update_id", *ATTRIBUTES)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track missing values and late arrivals in the account feed, by day and column.

    Updates are grouped by event date. An update is late if it was received more than 24 hours after its event time.
    """
    updates = accounts.distinct_updates(
        read_table_stream(spark, data_dir, "account_updates", files_per_batch)
    )
    null_counts_sql = ", ".join(
        f"'{name}', count_if({name} IS NULL)" for name in ATTRIBUTES
    )
    daily_quality = (
        updates.groupBy(F.to_date("updated_at").alias("event_day"))
        .agg(
            F.count("*").alias("n_updates"),
            F.expr(f"count_if(received_at > updated_at + {LATE_AFTER}) AS n_late"),
            F.expr(f"map({null_counts_sql}) AS gaps"),
        )
        .select("*", F.explode("gaps").alias("column_name", "missing_count"))
        .select("event_day", "column_name", "n_updates", "n_late", "missing_count")
        .withColumn("missing_rate", F.expr("missing_count / n_updates"))
    )
    output = OutputFolder(spark, output_dir, "quality-monitor")
    return upsert_into_table(
        output, "daily_quality", daily_quality, ["event_day", "column_name"]
    )


def _load_or_fit_baseline(
    output: OutputFolder, data_dir: str
) -> tuple[LogisticModel, Encoding]:
    """Load the logistic baseline from the output folder, fitting and saving it on the first run only."""
    if not output.has("logistic_model"):
        data = inputs.base_data(output.spark, data_dir, SplitSettings(), folded=False)
        (model,) = fit_logistic(data, [init_logistic_model(data)])
        model_document = {
            "encoding": data.encodings[ALL_FOLDS].to_document(),
            "weights": model.weights.tolist(),
        }
        output.write_document("logistic_model", model_document)
    saved_model = output.read_document("logistic_model")
    encoding = Encoding.from_document(saved_model["encoding"])
    return (
        LogisticModel(
            ALL_FOLDS, encoding.feature_names, np.array(saved_model["weights"])
        ),
        encoding,
    )


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming account snapshot with the logistic baseline, which is trained once and saved."""
    output = OutputFolder(spark, output_dir, "churn-scoring")
    model, encoding = _load_or_fit_baseline(output, data_dir)
    updates = read_table_stream(spark, data_dir, "account_updates", files_per_batch)
    scores = model.with_score(updates, encoding).select("update_id", PHONE, "score")
    return append_to_table(output, "update_scores", accounts.distinct_updates(scores))
