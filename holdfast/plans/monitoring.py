"""Periodic monitoring of production models against delayed ground-truth outcomes.

Predictions are deduplicated and included only if the model is registered and the score is in [0, 1]. Each case is
labelled with its latest reported outcome.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.metrics import THRESHOLD_PREDICTION_SQL, OBJECTIVE_METRIC_SQL
from holdfast.functions.numbers import safe_divide
from holdfast.operators import accounts, drift, outcomes, ranking, thresholds
from holdfast.plans.inputs import labelled_base
from holdfast.schema import NUMERIC
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table


def _month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month").alias("month_start")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read predictions without deduplicating, to avoid a shuffle. Duplicates do not affect a per-case min or max."""
    models = read_table(spark, data_dir, "churn_models")
    return outcomes.registered_predictions(
        read_table(spark, data_dir, "live_scores"), models
    )


def _labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.label_predictions(
        _read_predictions(spark, data_dir),
        read_table(spark, data_dir, "churn_outcomes"),
    )


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.case_labels(read_table(spark, data_dir, "churn_outcomes"))


def support_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly case volume per tier and the churners the recall model detects beyond the accuracy model.

    A case belongs to the month in which it was first scored. Its tier is ``main`` if an accuracy model flags it, else
    ``support`` if a recall model does, else ``none``.
    """
    tier = f"""CASE WHEN bool_or(objective = 'accuracy' AND {THRESHOLD_PREDICTION_SQL}) THEN 'main'
                    WHEN bool_or(objective = 'recall' AND {THRESHOLD_PREDICTION_SQL}) THEN 'support' ELSE 'none' END AS tier"""
    cases = (
        _read_predictions(spark, data_dir)
        .groupBy("case_id")
        .agg(_month_start(F.min("scored_at")), F.expr(tier))
    )
    tier_counts = (
        cases.join(_labels(spark, data_dir), "case_id", "left")
        .groupBy("month_start", "tier")
        .agg(
            F.count("*").alias("n_cases"),
            F.count("label").alias("n_labelled"),
            F.expr("count_if(label = 1) AS n_churned"),
        )
    )
    monthly_churners = F.sum("n_churned").over(Window.partitionBy("month_start"))
    return tier_counts.withColumns(
        {
            "precision": safe_divide("n_churned", "n_labelled"),
            "share_of_churners": safe_divide("n_churned", monthly_churners),
        }
    )


def blended_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether averaging the accuracy and recall model scores ranks churners better than either model alone.

    All three variants are evaluated on the same cases: those with a label and a latest score for both objectives.
    """
    latest_scores = [
        F.expr(
            f"max_by(score, prediction_id) FILTER (WHERE objective = '{objective}') AS {role}"
        )
        for role, objective in (("main", "accuracy"), ("support", "recall"))
    ]
    cases = (
        _read_predictions(spark, data_dir)
        .groupBy("case_id")
        .agg(*latest_scores)
        .dropna()
    )
    variants = cases.join(_labels(spark, data_dir), "case_id").selectExpr(
        "label",
        "stack(3, 'main', main, 'support', support, 'blend', (main + support) / 2) AS (variant, score)",
    )
    return ranking.evaluate(variants, ["variant"]).select(
        "variant", "n", "roc_auc", "pr_auc"
    )


def state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each production model's performance metrics by state."""
    keys = ["model_id", "state_code"]
    metrics = ranking.evaluate(
        _labelled_predictions(spark, data_dir),
        [*keys, "threshold"],
        THRESHOLD_PREDICTION_SQL,
    )
    return metrics.select(
        *keys, "n", "accuracy", "recall", "precision", "f1", "roc_auc", "pr_auc"
    )


def threshold_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's threshold on each month's outcomes and compare it with the deployed threshold."""
    keys = ["model_id", "month_start"]
    labelled = _labelled_predictions(spark, data_dir).withColumn(
        "month_start", _month_start("scored_at")
    )
    scored = materialize(
        labelled.select(*keys, *thresholds.RULE_COLUMNS, "threshold", "score", "label")
    )
    current = ranking.confusion(scored, [*keys, "objective"], THRESHOLD_PREDICTION_SQL)
    recalibrated = thresholds.best_thresholds(scored, keys)
    return recalibrated.join(
        current.selectExpr(*keys, f"{OBJECTIVE_METRIC_SQL} AS current_metric"), keys
    ).selectExpr(
        *keys,
        "n",
        "threshold AS new_threshold",
        "current_metric",
        f"{OBJECTIVE_METRIC_SQL} AS new_metric",
        "precision AS new_precision",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each month of account updates and the labelled base.

    ``mean_shift`` is in standard deviations of the base. ``ks_distance`` is the Kolmogorov-Smirnov statistic (the
    maximum distance between the two CDFs), so it also detects changes in distribution shape.
    """
    updates = accounts.distinct_updates(read_table(spark, data_dir, "account_updates"))
    monthly_updates = updates.select(_month_start("updated_at"), *NUMERIC)
    metrics = drift.measure_drift(
        labelled_base(spark, data_dir), monthly_updates, "month_start", NUMERIC
    )
    return metrics.withColumnRenamed("n", "n_updates")
