"""Streaming jobs for production predictions and their observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.metrics import THRESHOLD_PREDICTION_SQL
from holdfast.operators import outcomes
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.tables import read_table_stream, read_table
from holdfast.streaming.outcome_join import OutcomeJoin
from holdfast.streaming.runner import run_available_now, upsert_into_table
from holdfast.streaming.weekly_performance import WeeklyPerformance


def _registered_predictions(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    models = read_table(spark, data_dir, "churn_models").select("model_id", "threshold")
    live_scores = read_table_stream(spark, data_dir, "live_scores", files_per_batch)
    return outcomes.registered_predictions(live_scores, models).dropDuplicates(
        ["prediction_id"]
    )


def stream_outcome_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each prediction to every outcome observed for its case within 60 days, regardless of arrival order."""
    predictions = outcomes.valid_predictions(
        read_table_stream(spark, data_dir, "live_scores", files_per_batch)
    )
    churn_outcomes = outcomes.valid_outcomes(
        read_table_stream(spark, data_dir, "churn_outcomes", files_per_batch)
    )
    predictions = predictions.dropDuplicates(["prediction_id"])
    churn_outcomes = churn_outcomes.dropDuplicates(["outcome_id"])
    events = predictions.unionByName(churn_outcomes, allowMissingColumns=True)
    output = OutputFolder(spark, output_dir, "outcome-join")
    table = OutcomeJoin(output)
    run_available_now(
        output, {"labelled_predictions": events.writeStream.foreachBatch(table.update)}
    )
    return table.read()


def stream_performance_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each model's weekly accuracy, recall and precision as outcomes and corrections arrive.

    Predictions are grouped by scoring week, starting Monday. A later outcome replaces its case's label retroactively.
    """
    predictions = _registered_predictions(spark, data_dir, files_per_batch).selectExpr(
        "case_id",
        "model_id",
        "trunc(date(scored_at), 'week') AS week_start",
        f"({THRESHOLD_PREDICTION_SQL}) IS TRUE AS flagged",
    )
    churn_outcomes = outcomes.valid_outcomes(
        read_table_stream(spark, data_dir, "churn_outcomes", files_per_batch)
    ).selectExpr("case_id", "struct(observed_at, outcome_id, churned) AS report")
    output = OutputFolder(spark, output_dir, "performance-monitor")
    table = WeeklyPerformance(output)
    events = predictions.unionByName(churn_outcomes, allowMissingColumns=True)
    run_available_now(
        output, {"weekly_performance": events.writeStream.foreachBatch(table.update)}
    )
    return table.read()


def stream_alert_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each model's alert volume and mean score over a 7-day sliding window, as an early indicator of drift."""
    window_metrics = (
        _registered_predictions(spark, data_dir, files_per_batch)
        .groupBy("model_id", F.window("scored_at", "7 days", "1 day"))
        .agg(
            F.count("*").alias("n_predictions"),
            F.expr(f"count_if({THRESHOLD_PREDICTION_SQL}) AS n_flagged"),
            F.avg("score").alias("mean_score"),
        )
        .selectExpr(
            "model_id",
            "date(window.start) AS window_start",
            "n_predictions",
            "n_flagged",
            "n_flagged / n_predictions AS flag_rate",
            "mean_score",
        )
    )
    output = OutputFolder(spark, output_dir, "alert-volume")
    return upsert_into_table(
        output, "alert_volume", window_metrics, ["model_id", "window_start"]
    )
