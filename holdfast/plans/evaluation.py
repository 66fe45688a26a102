"""Evaluation of registered models from their stored out-of-fold and test scores.

A row is valid if its label is 0 or 1 and its score is in [0, 1]; rows are not deduplicated. A score at or above the
threshold predicts churn, and a metric with a zero denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import (
    PRECISION_GUARDRAILS,
    RANKING_GUARDRAILS,
    STANDARD_GUARDRAILS,
    Guardrails,
)
from holdfast.functions.metrics import THRESHOLD_PREDICTION_SQL, REPORTED_METRICS
from holdfast.operators import ranking, thresholds
from holdfast.operators.reruns import compare_reruns
from holdfast.schema import OBJECTIVES, TEST, TRAIN_VAL
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import broadcast_if_small, materialize
from holdfast.sources.tables import read_table

MODEL_KEYS = ["model_id"]


def _read_scores(spark: SparkSession, data_dir: str, *sets: str) -> DataFrame:
    scores = ranking.filter_valid_scores(
        read_table(spark, data_dir, "validation_scores")
    )
    return scores.filter(F.col("split_set").isin(*sets))


def _read_registered_scores(
    spark: SparkSession, data_dir: str, *sets: str
) -> DataFrame:
    return _read_scores(spark, data_dir, *sets).join(
        read_table(spark, data_dir, "churn_models"), MODEL_KEYS
    )


def _recall_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _read_registered_scores(spark, data_dir, TRAIN_VAL).filter(
        "objective = 'recall'"
    )
    return thresholds.sweep(scores, [*MODEL_KEYS, *thresholds.RULE_COLUMNS])


def metrics_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered model's confusion counts and metrics at its own threshold, on both splits."""
    keys = [*MODEL_KEYS, "split_set", "threshold"]
    metrics = ranking.confusion(
        _read_registered_scores(spark, data_dir, TRAIN_VAL, TEST),
        keys,
        THRESHOLD_PREDICTION_SQL,
    )
    return metrics.select(
        *keys, "n", "accuracy", "recall", "precision", "f1", "tn_fp_fn_tp"
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision on both splits."""
    keys = [*MODEL_KEYS, "split_set"]
    metrics = ranking.evaluate(_read_scores(spark, data_dir, TRAIN_VAL, TEST), keys)
    return metrics.selectExpr(
        *keys, "n", "tp + fn AS n_positive", "n_scores", "roc_auc", "pr_auc"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's out-of-fold ROC AUC and average precision to within 0.005, without sorting the scores."""
    return ranking.estimate_auc(_read_scores(spark, data_dir, TRAIN_VAL), MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall and ROC curves from each model's out-of-fold scores."""
    return ranking.curve_points(_read_scores(spark, data_dir, TRAIN_VAL), MODEL_KEYS)


def threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's out-of-fold metrics at every threshold in its grid, and write one CSV per objective."""
    sweep = thresholds.sweep(
        _read_registered_scores(spark, data_dir, TRAIN_VAL), [*MODEL_KEYS, "objective"]
    )
    metrics = materialize(
        sweep.select("objective", *MODEL_KEYS, "threshold", *REPORTED_METRICS)
    )
    output = OutputFolder(spark, output_dir, "thresholds")
    for objective in OBJECTIVES:
        output.write_csv(
            f"thresholds_{objective}",
            metrics.filter(F.col("objective") == objective).drop("objective"),
        )
    return metrics.drop("objective")


def accuracy_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximises out-of-fold accuracy for each accuracy model.

    Searches thresholds from 0.10 to 0.90. Ties go to the lowest threshold, and ``n_tied`` counts the tied thresholds.
    """
    scores = _read_registered_scores(spark, data_dir, TRAIN_VAL).filter(
        "objective = 'accuracy'"
    )
    best = thresholds.select_best_rows(
        thresholds.sweep(scores, [*MODEL_KEYS, "objective"], with_areas=False),
        MODEL_KEYS,
    )
    return best.select(
        *MODEL_KEYS, "threshold", "n_tied", "accuracy", "recall", "precision", "f1"
    )


def recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximises out-of-fold recall for each recall model, subject to its guardrails.

    Searches thresholds from 0.05 to 0.70. Ties go to the lowest threshold. If none satisfies the guardrails, all
    thresholds are considered and ``used_fallback`` is set.
    """
    best = thresholds.select_best_rows(
        _recall_sweep(spark, data_dir), MODEL_KEYS, thresholds.within_guardrails()
    )
    fallback = "n_qualifying = 0 AS used_fallback"
    return best.selectExpr(
        *MODEL_KEYS,
        "threshold",
        fallback,
        "recall",
        "precision",
        "pr_auc",
        "fp AS false_positives",
    )


def guardrail_check(
    spark: SparkSession, data_dir: str, guardrails: Guardrails = STANDARD_GUARDRAILS
) -> DataFrame:
    """Check each registered model's test metrics against shared guardrails, and list the violations."""
    metrics = ranking.evaluate(
        _read_registered_scores(spark, data_dir, TEST),
        [*MODEL_KEYS, "threshold"],
        THRESHOLD_PREDICTION_SQL,
    )
    return thresholds.check_guardrails(
        metrics.select(*MODEL_KEYS, "precision", "pr_auc"), guardrails
    )


def guardrail_sensitivity(
    spark: SparkSession,
    data_dir: str,
    alternatives: Sequence[Guardrails] = (
        STANDARD_GUARDRAILS,
        PRECISION_GUARDRAILS,
        RANKING_GUARDRAILS,
    ),
) -> DataFrame:
    """Compare each recall model's selected threshold and error counts across alternative guardrails."""
    guardrail_cols = ["min_precision", "min_prauc"]
    guardrail_structs = [
        F.struct(
            *(
                F.lit(getattr(guardrails, name)).cast("double").alias(name)
                for name in guardrail_cols
            )
        )
        for guardrails in dict.fromkeys(alternatives)
    ]
    sweep = (
        _recall_sweep(spark, data_dir)
        .drop(*guardrail_cols)
        .select("*", F.inline(F.array(*guardrail_structs)))
    )
    best = thresholds.select_best_rows(
        sweep, MODEL_KEYS + guardrail_cols, thresholds.within_guardrails()
    )
    errors = ["fp AS false_positives", "fn AS false_negatives"]
    return best.selectExpr(
        *MODEL_KEYS,
        *guardrail_cols,
        "n_qualifying",
        "threshold",
        "recall",
        "precision",
        *errors,
    )


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's cross-validation metrics with means and standard deviations across folds.

    Scores above 0.5 predict churn. Folds are weighted equally, regardless of size.
    """
    return ranking.summarize_folds(
        _read_scores(spark, data_dir, TRAIN_VAL).filter("fold IS NOT NULL"), MODEL_KEYS
    )


def locked_test_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each model's threshold on out-of-fold scores, evaluate it on the test set, and write the comparison.

    A model is included if its objective is accuracy or recall and it has scores in both splits. All reported metrics
    come from the test scores, which are not used for threshold selection.
    """
    best = thresholds.best_thresholds(
        _read_registered_scores(spark, data_dir, TRAIN_VAL), [*MODEL_KEYS, "model_name"]
    )
    cutoffs = broadcast_if_small(
        best.selectExpr(*MODEL_KEYS, "model_name AS model", "threshold")
    )
    metrics = ranking.evaluate(
        _read_scores(spark, data_dir, TEST).join(cutoffs, MODEL_KEYS),
        cutoffs.columns,
        THRESHOLD_PREDICTION_SQL,
    )
    comparison = materialize(
        metrics.select(*cutoffs.columns, *REPORTED_METRICS).orderBy(
            "model", *MODEL_KEYS
        )
    )
    OutputFolder(spark, output_dir, "comparison").write_csv(
        "model_comparison", comparison
    )
    return comparison


def rerun_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rerun reproduced the per-sample scores of its original run."""
    reruns = read_table(spark, data_dir, "churn_models").filter("rerun_of IS NOT NULL")
    scores = read_table(spark, data_dir, "validation_scores").filter(
        "score BETWEEN 0 AND 1"
    )
    return compare_reruns(
        scores, reruns.selectExpr("model_id", "rerun_of AS original_id")
    )
