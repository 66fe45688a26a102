"""Hyperparameter trial logs: leaderboards, per-value statistics and model selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import (
    TIE_ABS_TOLERANCE,
    TIE_REL_TOLERANCE,
    STANDARD_GUARDRAILS,
    SplitSettings,
)
from holdfast.functions.numbers import array_stddev_pop, array_mean, finite_or_null_sql
from holdfast.operators.running import add_row_numbers
from holdfast.schema import OBJECTIVES

COMPARISON_KEYS = ("experiment_id", "objective")
SEARCH_KEYS = (*COMPARISON_KEYS, "family")


def complete_trials(
    trials: DataFrame, n_folds: int = SplitSettings.n_folds
) -> DataFrame:
    """Keep trials with a finite score in every fold, adding ``cv_mean`` and ``cv_std`` (population standard deviation).

    The mean is rounded to nine decimals so that floating-point noise does not break ties.
    """
    all_finite = (
        f"forall(fold_scores, score -> {finite_or_null_sql('score')} IS NOT NULL)"
    )
    return trials.filter(f"size(fold_scores) = {n_folds} AND {all_finite}").withColumns(
        {
            "cv_mean": F.round(array_mean("fold_scores"), 9),
            "cv_std": array_stddev_pop("fold_scores"),
        }
    )


def _best_trial_value(value: Column | str) -> Column:
    """Return an aggregate that takes ``value`` from the trial with the highest mean, breaking ties by lowest id."""
    return F.min_by(value, F.struct(-F.col("cv_mean"), "trial_id"))


def leaderboard(completed_df: DataFrame) -> DataFrame:
    """Rank trials by score within each search, and within each experiment and objective."""
    columns = ["trial_id", *SEARCH_KEYS, "cv_mean", "cv_std"]
    overall_df = add_row_numbers(
        completed_df.select(columns),
        COMPARISON_KEYS,
        [F.desc("cv_mean"), "trial_id"],
        "overall_rank",
    )
    ranked_df = add_row_numbers(
        overall_df, SEARCH_KEYS, ["overall_rank"], "family_rank"
    )
    return ranked_df.selectExpr(
        *columns, "int(family_rank) AS family_rank", "int(overall_rank) AS overall_rank"
    )


def summarize_hyperparameters(completed_df: DataFrame) -> DataFrame:
    """Summarize each hyperparameter value: trial count, CV scores and the number of searches that selected it."""
    trials = completed_df.select(
        "objective", "family", "params", "cv_mean", F.lit(False).alias("won")
    )
    best_params = completed_df.groupBy(*SEARCH_KEYS).agg(
        _best_trial_value("params").alias("params")
    )
    selected_df = best_params.select(
        "objective", "family", "params", F.lit(True).alias("won")
    )
    return (
        trials.unionByName(selected_df, allowMissingColumns=True)
        .select("*", F.inline(F.array_distinct("params")))
        .filter("name IS NOT NULL")
        .groupBy("objective", "family", F.col("name").alias("param_name"), "setting")
        .agg(
            F.count("cv_mean").alias("n_trials"),
            F.count_if("won").alias("n_chosen"),
            F.avg("cv_mean").alias("mean_cv"),
            F.max("cv_mean").alias("best_cv"),
        )
    )


def decide_model_adoption(
    completed_df: DataFrame, min_precision: float = STANDARD_GUARDRAILS.min_precision
) -> DataFrame:
    """Decide per experiment and objective whether the best tree ensemble replaces the best neural network.

    Extra trees (``et``) replace the random forest (``rf``) as challenger if they score higher or, for recall, tie
    within tolerance with better precision. For accuracy the challenger must beat the baseline (``mlp``); for recall it
    must at least match it and meet ``min_precision``. Only validation results are used.
    """
    families = ("mlp", "rf", "et")
    candidates = completed_df.filter(
        F.col("objective").isin(*OBJECTIVES) & F.col("family").isin(*families)
    )
    best_trials = candidates.groupBy(*SEARCH_KEYS).agg(
        _best_trial_value(F.struct("trial_id", "cv_mean", "oof_precision")).alias(
            "winner"
        )
    )
    comparisons = best_trials.groupBy(*COMPARISON_KEYS).agg(
        *(
            F.expr(f"max(winner) FILTER (WHERE family = '{family}') AS {family}")
            for family in families
        )
    )
    near_tie = f"abs(et.cv_mean - rf.cv_mean) <= {TIE_ABS_TOLERANCE} + {TIE_REL_TOLERANCE} * abs(rf.cv_mean)"
    prefer_extra_trees = f"""rf IS NULL OR et.cv_mean > rf.cv_mean
                           OR (objective = 'recall' AND {near_tie} AND et.oof_precision > rf.oof_precision)"""
    should_adopt = f"""CASE WHEN challenger IS NULL THEN false
                       WHEN mlp IS NULL THEN true
                       WHEN objective = 'accuracy' THEN challenger.cv_mean > mlp.cv_mean
                       ELSE challenger.cv_mean >= mlp.cv_mean
                            AND coalesce(challenger.oof_precision >= double({min_precision}), false) END"""
    return (
        comparisons.withColumn(
            "challenger", F.expr(f"IF({prefer_extra_trees}, et, rf)")
        )
        .withColumn("adopted", F.expr(should_adopt))
        .selectExpr(
            *COMPARISON_KEYS,
            "mlp.trial_id AS baseline_trial_id",
            "challenger.trial_id AS challenger_trial_id",
            "adopted",
            "IF(adopted, challenger, mlp).trial_id AS chosen_trial_id",
        )
    )
