"""Phase 3: training of the two final models, and the end-to-end pipeline from CSV export to fitted models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import SplitSettings, ThresholdRules, Tolerances
from holdfast.learning.grids import MAIN_MODEL, SUPPORT_MODEL, ForestGrid
from holdfast.learning.search import TEST_RESULT_COLUMNS, summarize, tune
from holdfast.operators import records
from holdfast.plans import inputs
from holdfast.plans.feature_evaluation import (
    FEATURE_EVALUATION_OUTPUTS,
    evaluate_features,
)
from holdfast.plans.models import FINAL_MODELS, FINAL_REPORT
from holdfast.plans.preparation import describe_base, store_model_base
from holdfast.plans.searches import final_searches
from holdfast.plans.study import Study, validate_and_store_model_base
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.tables import read_table


def fit_final_models(
    base: DataFrame,
    output: OutputFolder,
    settings: SplitSettings,
    grid: ForestGrid,
    rules: ThresholdRules,
) -> DataFrame:
    """Tune the final models on a stored model base, and return their test metrics."""
    study = Study.open(base, output, settings)
    models = tune(study.data, final_searches(grid, settings.seed, rules))
    study.conclude(FINAL_MODELS, models, findings={"grid": asdict(grid)})
    return summarize(output.spark, models).select("model", *TEST_RESULT_COLUMNS)


def final_models_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    grid: ForestGrid = ForestGrid(),
    rules: ThresholdRules = ThresholdRules(),
) -> DataFrame:
    """Phase 3: tune a model for accuracy and one for recall, and compare them once on the held-out test set.

    If ``output_dir`` contains a feature evaluation, its split and accepted features are reused. Both fitted models
    are saved there for ``batch_churn_scoring`` to load.
    """
    output = OutputFolder(spark, output_dir, "study")
    base = validate_and_store_model_base(
        inputs.read_subscribers(spark, data_dir), output, settings
    )
    return fit_final_models(base, output, settings, grid, rules)


def _has_matching_feature_evaluation(
    base: DataFrame,
    output: OutputFolder,
    settings: SplitSettings,
    tolerances: Tolerances,
) -> bool:
    """Return whether the output folder contains a complete feature evaluation for the same data and settings."""
    if not all(map(output.has, FEATURE_EVALUATION_OUTPUTS)):
        return False
    split = {**settings.of_split, **describe_base(records.filter_labelled(base))}
    run_config = output.read_document("accepted_features").get("basis")
    return (
        run_config == {"split": split, "tolerances": asdict(tolerances)}
        and output.read_document("split_config") == split
    )


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    tolerances: Tolerances = Tolerances(),
    grid: ForestGrid = ForestGrid(),
    rules: ThresholdRules = ThresholdRules(),
) -> DataFrame:
    """Run phases 2 and 3 on the CSV deliveries, and return the saved run report.

    When restarted with the same ``output_dir``, phase 2 is skipped if it has completed for the same data and settings.
    """
    output = OutputFolder(spark, output_dir, "study")
    subscribers = inputs.as_subscribers(
        inputs.ingest_deliveries(read_table(spark, data_dir, "export_lines"), output)
    )
    base = store_model_base(subscribers, output)
    if not _has_matching_feature_evaluation(base, output, settings, tolerances):
        evaluate_features(base, output, settings, tolerances)
    fit_final_models(base, output, settings, grid, rules)
    return spark.read.json(output.path(FINAL_REPORT)).selectExpr(
        "int(settings.seed) AS random_state",
        "settings.test_size",
        "int(settings.n_folds) AS n_splits_cv",
        "base.n_rows_raw",
        "base.n_rows_model_base",
        "base.duplicates_removed",
        "split.n_train_val",
        "split.n_test",
        "accepted_features",
        f"models.{MAIN_MODEL.name}.threshold AS threshold_accuracy",
        f"models.{SUPPORT_MODEL.name}.threshold AS threshold_recall",
        "checks.train_test_disjoint",
        "checks.threshold_acc_valid",
        "checks.threshold_rec_valid",
        "checks.artifacts_exist",
    )
