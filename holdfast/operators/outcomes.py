"""Validate production predictions and join them to the case outcomes reported by billing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.storage import broadcast_if_small

# An outcome matches predictions made up to this many days before it was observed.
HORIZON_DAYS = 60


def valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return predictions with a score in [0, 1]. Supports streaming DataFrames."""
    return prediction_log.filter("score >= 0 AND score <= 1").drop(
        "phone", "received_at"
    )


def registered_predictions(prediction_log: DataFrame, models: DataFrame) -> DataFrame:
    """Inner-join valid predictions to registered models. Supports streaming DataFrames."""
    return valid_predictions(prediction_log).join(models, "model_id")


def valid_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("churned IN (0, 1)").select(
        "outcome_id", "case_id", "churned", "observed_at"
    )


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest valid outcome for each case, breaking ties by the highest ``outcome_id``."""
    latest = F.max(F.struct("observed_at", "outcome_id", "churned"))
    return (
        valid_outcomes(outcomes)
        .groupBy("case_id")
        .agg(latest.alias("latest"))
        .select("case_id", "latest.*")
    )


def case_labels(outcomes: DataFrame) -> DataFrame:
    return latest_outcomes(outcomes).selectExpr("case_id", "churned AS label")


def label_predictions(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deduplicate predictions and add their case's latest outcome as ``label``, dropping those without one."""
    return predictions.dropDuplicates(["prediction_id"]).join(
        broadcast_if_small(case_labels(outcomes)), "case_id"
    )


def match_outcomes(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each prediction to every outcome for its case within the horizon, adding the lag in whole days."""
    lag = "observed_at - scored_at"
    return (
        predictions.join(outcomes, "case_id")
        .filter(f"observed_at >= scored_at AND {lag} <= INTERVAL {HORIZON_DAYS} DAYS")
        .withColumn("lag_days", F.expr(f"extract(DAY FROM {lag})"))
        .select(
            "prediction_id",
            "outcome_id",
            "case_id",
            "model_id",
            "score",
            "churned",
            "lag_days",
        )
    )
