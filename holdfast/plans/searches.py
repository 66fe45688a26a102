"""Hyperparameter searches on the saved split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import ACCURACY_RULE, SplitSettings, ThresholdRule, ThresholdRules
from holdfast.learning import grids, search, selection
from holdfast.learning.forest import fit_forests
from holdfast.learning.grids import ForestGrid, NetworkGrid
from holdfast.learning.network import fit_networks
from holdfast.learning.passes import score_rows
from holdfast.learning.search import Search, TunedModel
from holdfast.learning.settings import (
    EXTRA_TREES,
    RANDOM_FOREST,
    ForestSetting,
    NetworkSetting,
)
from holdfast.operators import ranking
from holdfast.operators.encoding import ALL_FOLDS
from holdfast.plans import inputs
from holdfast.plans.models import store_top_features
from holdfast.sources.outputs import OutputFolder


def final_searches(
    grid: ForestGrid, seed: int, rules: ThresholdRules = ThresholdRules()
) -> list[Search]:
    """Build a random forest search for accuracy and an extra trees search for recall."""
    return [
        Search(grids.MAIN_MODEL.name, grid.draw(RANDOM_FOREST, seed), rules.accuracy),
        Search(grids.SUPPORT_MODEL.name, grid.draw(EXTRA_TREES, seed), rules.recall),
    ]


def family_searches(grid: ForestGrid, rule: ThresholdRule, seed: int) -> list[Search]:
    """Build a random forest search and an extra trees search, in that order, for one objective."""
    return [
        Search(
            f"{family.upper()}_{rule.objective.title()}", grid.draw(family, seed), rule
        )
        for family in (RANDOM_FOREST, EXTRA_TREES)
    ]


def wide_searches(
    rfe_result: selection.EliminationResult, counts: Sequence[int], grid: NetworkGrid
) -> list[Search]:
    """Build one MLP accuracy search per feature count, on the top features from recursive feature elimination (RFE)."""
    return [
        Search(
            f"RFE{n}_MLP_Accuracy",
            grid.settings(rfe_result.strongest(n)),
            ACCURACY_RULE,
        )
        for n in counts
    ]


def _summarize_comparison(
    spark: SparkSession, models: Sequence[TunedModel], chosen: TunedModel
) -> DataFrame:
    return search.summarize(spark, models).withColumn(
        "chosen", F.col("model") == chosen.name
    )


def _alias_test_metrics(*metrics: str) -> list[str]:
    return [f"{metric} AS test_{metric}" for metric in metrics]


def network_grid_search(
    spark: SparkSession,
    data_dir: str,
    settings: SplitSettings = SplitSettings(),
    grid: NetworkGrid = NetworkGrid(),
) -> DataFrame:
    """Cross-validate a full MLP grid on all features, and flag the best trials for accuracy and for recall."""
    data = inputs.training_data(spark, data_dir, settings, folded=True)
    trials = dict(enumerate(grid.settings()))
    fold_metrics_df = ranking.evaluate(
        score_rows(data, fit_networks(data, trials, data.folds)),
        ["trial", "fold"],
        packed=True,
    )
    return (
        search.aggregate_fold_metrics(
            fold_metrics_df, ["trial"], ["accuracy", "recall", "roc_auc"]
        )
        .join(search.build_trial_table(spark, trials), "trial")
        .withColumn("params", F.from_json("params", NetworkSetting.PARAMETER_SCHEMA))
        .select(
            "params.*",
            F.lit(data.n_training).cast("bigint").alias("n_rows"),
            "accuracy_mean",
            "accuracy_std",
            "recall_mean",
            "recall_std",
            "roc_auc_mean",
            search.is_best("accuracy_mean", "trial", "family").alias(
                "best_for_accuracy"
            ),
            search.is_best("recall_mean", "trial", "family").alias("best_for_recall"),
        )
    )


def wide_accuracy_search(
    spark: SparkSession,
    data_dir: str,
    settings: SplitSettings = SplitSettings(),
    grid: NetworkGrid = grids.WIDE_NETWORK_GRID,
    feature_counts: Sequence[int] = grids.WIDE_FEATURE_COUNTS,
) -> DataFrame:
    """Search jointly over the RFE feature count and a wide MLP grid, optimising for accuracy.

    Return one row per feature count with its best MLP. ``chosen`` flags the best cross-validation score, breaking ties
    by the fewest features.
    """
    data = inputs.split_data(spark, data_dir, settings, folded=True)
    counts = sorted(set(feature_counts))
    models = search.tune(
        data,
        wide_searches(
            selection.eliminate_features(data, counts[0])[ALL_FOLDS], counts, grid
        ),
    )
    return _summarize_comparison(
        spark, models, search.select_best_by_score(models)
    ).selectExpr(
        "size(features) AS rfe_n_features",
        "features",
        "best_params",
        "cv_score AS cv_accuracy_best",
        "threshold",
        *_alias_test_metrics("accuracy", "recall", "roc_auc"),
        "n_test",
        "chosen",
    )


def ensemble_random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    grid: ForestGrid = ForestGrid(),
) -> DataFrame:
    """Run cross-validated random searches of a random forest for accuracy and of extra trees for recall.

    Return one row per trial. Each family's best trial is refitted on all training rows, and its most important features
    are written.
    """
    data = inputs.training_data(spark, data_dir, settings, folded=True)
    cv_results = search.cross_validate(data, final_searches(grid, settings.seed))
    best_settings = {
        name: cv_results.trials[row.trial] for name, row in cv_results.winners().items()
    }
    forests = dict(
        zip(best_settings, fit_forests(data, list(best_settings.values())), strict=True)
    )
    store_top_features(forests, OutputFolder(spark, output_dir, "ensemble-search"))
    return cv_results.leaderboard.withColumn(
        "params", F.from_json("params", ForestSetting.PARAMETER_SCHEMA)
    ).select(
        "family",
        F.col("place").alias("trial"),
        "params.*",
        F.lit(data.n_training).cast("bigint").alias("n_rows"),
        "fold_scores",
        "cv_mean",
        "is_best",
    )


def accuracy_family_search(
    spark: SparkSession,
    data_dir: str,
    settings: SplitSettings = SplitSettings(),
    grid: ForestGrid = grids.ACCURACY_FOREST_GRID,
    rules: ThresholdRules = ThresholdRules(),
) -> DataFrame:
    """Tune both ensemble families for accuracy, and select one by cross-validation score.

    Return one row per family with its best model's threshold and test metrics. Ties go to the random forest.
    """
    data = inputs.split_data(spark, data_dir, settings, folded=True)
    models = search.tune(data, family_searches(grid, rules.accuracy, settings.seed))
    return _summarize_comparison(
        spark, models, search.select_best_by_score(models)
    ).selectExpr(
        "upper(family) AS model",
        "best_params",
        "cv_score AS cv_accuracy_best",
        "threshold",
        *_alias_test_metrics("accuracy", "recall"),
        "n_test",
        "chosen",
    )


def recall_family_search(
    spark: SparkSession,
    data_dir: str,
    settings: SplitSettings = SplitSettings(),
    grid: ForestGrid = ForestGrid(),
    rules: ThresholdRules = ThresholdRules(),
) -> DataFrame:
    """Tune both ensemble families for recall under guardrails, and select one; precision breaks near ties."""
    data = inputs.split_data(spark, data_dir, settings, folded=True)
    models = search.tune(data, family_searches(grid, rules.recall, settings.seed))
    return _summarize_comparison(
        spark, models, search.select_best_by_recall(*models)
    ).selectExpr(
        "model",
        "best_params",
        "cv_score AS cv_recall_best",
        "threshold",
        "oof_precision",
        *_alias_test_metrics("recall", "precision", "accuracy"),
        "n_test",
        "chosen",
    )
