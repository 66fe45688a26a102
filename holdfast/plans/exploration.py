"""Exploratory study comparing two MLP baselines with wider hyperparameter searches and other model families."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import (
    ACCURACY_RULE,
    NETWORK_RECALL_RULE,
    SplitSettings,
    ThresholdRules,
)
from holdfast.learning import grids, selection
from holdfast.learning.dataset import ModelData
from holdfast.learning.grids import ForestGrid, NetworkGrid
from holdfast.learning.search import (
    TEST_RESULT_COLUMNS,
    Search,
    TunedModel,
    select_best_by_score,
    select_best_by_recall,
    summarize,
    tune,
)
from holdfast.learning.selection import N_RFE_FEATURES, N_TREE_FEATURES
from holdfast.learning.settings import BoostingSetting, SvmSetting
from holdfast.operators.encoding import ALL_FOLDS
from holdfast.plans import inputs
from holdfast.plans.searches import family_searches, wide_searches
from holdfast.plans.study import Study, validate_and_store_model_base
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.tables import create_local_table

_RESULT_COLUMNS = ("model", "features", "best_params", "cv_score", *TEST_RESULT_COLUMNS)


def _open_study(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: SplitSettings
) -> Study:
    output = OutputFolder(spark, output_dir, "study")
    return Study.open(
        validate_and_store_model_base(
            inputs.read_subscribers(spark, data_dir), output, settings
        ),
        output,
        settings,
    )


def _accuracy_baseline(
    rfe_result: selection.EliminationResult, n_kept: int, grid: NetworkGrid
) -> Search:
    return Search(
        "RFE_MLP_Accuracy", grid.settings(rfe_result.strongest(n_kept)), ACCURACY_RULE
    )


def _recall_baseline(data: ModelData, n_kept: int, grid: NetworkGrid) -> Search:
    selected = (
        selection.rank_by_tree_importance(data, n_kept)
        .filter("selected")
        .select("importance_rank", "feature_name")
    )
    features = [name for _, name in sorted(selected.collect())]
    return Search("Tree_MLP_Recall", grid.settings(features), NETWORK_RECALL_RULE)


def _run_baseline(study: Study, folder: str, search: Search, n_kept: int) -> DataFrame:
    (model,) = tune(study.data, [search])
    study.conclude(
        folder, [model], checks={"feature_count": len(set(model.features)) == n_kept}
    )
    return summarize(study.output.spark, [model]).select(*_RESULT_COLUMNS)


def elimination_network_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    grid: NetworkGrid = NetworkGrid(),
    n_kept: int = N_RFE_FEATURES,
) -> DataFrame:
    """Select features by recursive elimination (RFE), tune an MLP for accuracy, and evaluate it on the test set."""
    study = _open_study(spark, data_dir, output_dir, settings)
    search = _accuracy_baseline(
        selection.eliminate_features(study.data, n_kept)[ALL_FOLDS], n_kept, grid
    )
    return _run_baseline(study, "elimination_network", search, n_kept)


def tree_network_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    grid: NetworkGrid = NetworkGrid(),
    n_kept: int = N_TREE_FEATURES,
) -> DataFrame:
    """Select features by decision tree importance, tune an MLP for recall, and evaluate it on the test set."""
    study = _open_study(spark, data_dir, output_dir, settings)
    return _run_baseline(
        study, "tree_network", _recall_baseline(study.data, n_kept, grid), n_kept
    )


def adopt_for_accuracy(
    baseline: TunedModel, mlps: Sequence[TunedModel], forests: Sequence[TunedModel]
) -> TunedModel:
    """Return the model with the best CV score, breaking ties by wide-search MLPs, then the baseline, then forests."""
    return select_best_by_score([*mlps, baseline, *forests])


def adopt_for_recall(baseline: TunedModel, forests: Sequence[TunedModel]) -> TunedModel:
    """Return the baseline unless the best forest meets its precision guardrail with an equal or higher CV score."""
    challenger = select_best_by_recall(*forests)
    meets_min_precision = challenger.oof_precision >= (
        challenger.search.rule.guardrails.min_precision or 0
    )
    return (
        challenger
        if meets_min_precision and challenger.cv_score >= baseline.cv_score
        else baseline
    )


def model_exploration_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    *,
    baseline_grid: NetworkGrid = NetworkGrid(),
    wide_grid: NetworkGrid = grids.WIDE_NETWORK_GRID,
    feature_counts: Sequence[int] = grids.WIDE_FEATURE_COUNTS,
    accuracy_grid: ForestGrid = grids.ACCURACY_FOREST_GRID,
    recall_grid: ForestGrid = ForestGrid(),
    rules: ThresholdRules = ThresholdRules(),
) -> DataFrame:
    """Tune both MLP baselines and all challengers on shared folds, and select one model per objective.

    Returns one row per tuned model, with its ``stage`` and test results; ``adopted`` marks the two selected models.
    Selection uses cross-validation only; the test results are for reporting.
    """
    study = _open_study(spark, data_dir, output_dir, settings)
    data = study.data
    counts = sorted(set(feature_counts))
    rfe_result = selection.eliminate_features(data, min([N_RFE_FEATURES, *counts]))[
        ALL_FOLDS
    ]
    searches = {
        "baseline": [
            _accuracy_baseline(rfe_result, N_RFE_FEATURES, baseline_grid),
            _recall_baseline(data, N_TREE_FEATURES, baseline_grid),
        ],
        "wide_networks": wide_searches(rfe_result, counts, wide_grid),
        "accuracy_forests": family_searches(
            accuracy_grid, rules.accuracy, settings.seed
        ),
        "recall_forests": family_searches(recall_grid, rules.recall, settings.seed),
    }
    tuned = {
        model.name: model
        for model in tune(
            data, [search for group in searches.values() for search in group]
        )
    }
    stages = {
        stage: [tuned[search.name] for search in group]
        for stage, group in searches.items()
    }

    accuracy_baseline, recall_baseline = stages["baseline"]
    adopted = {
        "accuracy": adopt_for_accuracy(
            accuracy_baseline, stages["wide_networks"], stages["accuracy_forests"]
        ).name,
        "recall": adopt_for_recall(recall_baseline, stages["recall_forests"]).name,
    }
    n_features = [len(model.features) for model in stages["baseline"]]
    checks = {"feature_count": n_features == [N_RFE_FEATURES, N_TREE_FEATURES]}
    study.conclude("exploration", list(tuned.values()), checks, {"adopted": adopted})
    rows = [
        (model.name, stage, model.name in adopted.values())
        for stage, models in stages.items()
        for model in models
    ]
    decisions = create_local_table(
        spark, rows, "model string, stage string, adopted boolean"
    )
    results = summarize(spark, list(tuned.values())).join(decisions, "model")
    return results.select(
        *_RESULT_COLUMNS, "objective", "stage", "oof_precision", "adopted"
    )


def boosting_svm_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    boosting_grid: Sequence[BoostingSetting] = grids.BOOSTING_GRID,
    svm_grid: Sequence[SvmSetting] = grids.SVM_GRID,
) -> DataFrame:
    """Benchmark gradient-boosted trees and an SVM against the main forest, on the same split and folds.

    Returns one row per family with its best hyperparameters. ``chosen`` marks the highest mean CV accuracy; ties go to
    the first family.
    """
    study = _open_study(spark, data_dir, output_dir, settings)
    forest = grids.MAIN_MODEL
    family_grids = {
        forest.name: [forest.setting],
        "GB_Accuracy": boosting_grid,
        "SVM_Accuracy": svm_grid,
    }
    models = tune(
        study.data,
        [Search(name, grid, ACCURACY_RULE) for name, grid in family_grids.items()],
    )
    best_name = select_best_by_score(models).name
    study.conclude("benchmark", models, findings={"chosen": best_name})
    rows = [
        (model.name, model.fold_scores, model.name == best_name) for model in models
    ]
    decisions = create_local_table(
        spark, rows, "model string, fold_scores array<double>, chosen boolean"
    )
    results = summarize(spark, models).join(decisions, "model")
    return results.select(
        "model",
        "best_params",
        "fold_scores",
        "cv_score",
        *TEST_RESULT_COLUMNS,
        "chosen",
    )
