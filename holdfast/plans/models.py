"""Models with fixed hyperparameters: the logistic baseline, feature selection, and the two deployed forests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import SplitSettings
from holdfast.functions.metrics import THRESHOLD_PREDICTION_SQL, REPORTED_METRICS
from holdfast.learning import selection
from holdfast.learning.dataset import prepare_split
from holdfast.learning.forest import Forest, fit_forests, score_forest
from holdfast.learning.grids import MAIN_MODEL, SUPPORT_MODEL, DeployedModel
from holdfast.learning.logistic import fit_logistic, init_logistic_model
from holdfast.learning.passes import score_rows
from holdfast.learning.stored import FittedModel, fit_models
from holdfast.operators import accounts, ranking, records, splits
from holdfast.operators.encoding import ALL_FOLDS
from holdfast.plans import inputs
from holdfast.schema import LABEL, PHONE, ROW_ID
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table, create_local_table

N_TOP_FEATURES = 8

# Phase 3 result paths, relative to the output folder.
FINAL_MODELS = "final_models"
FINAL_REPORT = f"{FINAL_MODELS}/run_report"

_OUT_OF_FOLD_COLUMNS = (ROW_ID, f"label AS {LABEL}", "fold", "score")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularised logistic baseline on the labelled base and report its coefficients.

    Coefficients are on the standardised scale, so they are comparable. Fails unless the base contains both classes.
    """
    data = inputs.base_data(spark, data_dir, SplitSettings(), folded=False)
    (model,) = fit_logistic(data, [init_logistic_model(data)])
    rows = [
        (name, weight, model.objective, data.n_training)
        for name, weight in model.coefficients.items()
    ]
    return create_local_table(
        spark,
        rows,
        "feature_name string, coefficient double, objective_value double, n_rows bigint",
    )


def logistic_out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Compute out-of-fold logistic regression scores for every row and write the cross-validation summary."""
    data = inputs.base_data(spark, data_dir, settings, folded=True)
    models = fit_logistic(
        data, [init_logistic_model(data, fold) for fold in data.folds]
    )
    scores = materialize(score_rows(data, [(0, model) for model in models]))
    OutputFolder(spark, output_dir, "logistic").write_csv(
        "fold_summary", ranking.summarize_folds(scores, [])
    )
    return scores.selectExpr(*_OUT_OF_FOLD_COLUMNS)


def logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline on the training set of the saved split and score the test set."""
    data = inputs.split_data(spark, data_dir, SplitSettings(), folded=False)
    (model,) = fit_logistic(data, [init_logistic_model(data)])
    return model.with_score(data.held_out, data.encodings[ALL_FOLDS]).select(
        ROW_ID, LABEL, "score"
    )


def recursive_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_kept: int = selection.N_RFE_FEATURES,
) -> DataFrame:
    """Rank the encoded features by recursive feature elimination with a logistic model and write the selected ones.

    Selected features share rank 1, the last feature eliminated has rank 2, and so on.
    """
    data = inputs.training_data(spark, data_dir, SplitSettings(), folded=False)
    ranks = selection.eliminate_features(data, n_kept)[ALL_FOLDS].ranking
    rows = [(name, rank, rank == 1) for name, rank in ranks.items()]
    ranked = create_local_table(
        spark, rows, "feature_name string, ranking int, selected boolean"
    )
    selected_features = ranked.filter("selected").select("feature_name")
    OutputFolder(spark, output_dir, "selection").write_reports(
        {"selected_by_elimination": selected_features}
    )
    return ranked


def tree_feature_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_kept: int = selection.N_TREE_FEATURES,
    n_bins: int = selection.FILTER_BINS,
) -> DataFrame:
    """Rank the encoded features by their importance in one shallow decision tree, and write the top ones."""
    data = inputs.training_data(spark, data_dir, SplitSettings(), folded=False)
    ranked = selection.rank_by_tree_importance(data, n_kept, n_bins=n_bins).drop(
        "scope"
    )
    top_features = ranked.filter("selected").drop("selected")
    OutputFolder(spark, output_dir, "selection").write_reports(
        {"selected_by_tree": top_features}
    )
    return ranked


def fold_selection_stability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Run both feature selection methods per fold and count how often each feature is selected.

    A feature selected in only one or two folds reflects sampling noise, not signal. Also writes the fold assignments.
    """
    data = inputs.training_data(spark, data_dir, settings, folded=True)
    OutputFolder(spark, output_dir, "selection").write_table(
        "folds", data.training.select(ROW_ID, LABEL, "fold")
    )
    rfe_results = selection.eliminate_features(data, scopes=data.folds)
    rfe_selected = [
        ("elimination", fold, name)
        for fold, result in rfe_results.items()
        for name in result.survivors
    ]
    tree_selected = selection.rank_by_tree_importance(data, scopes=data.folds).filter(
        "selected"
    )
    return (
        create_local_table(
            spark, rfe_selected, "method string, scope int, feature_name string"
        )
        .unionByName(
            tree_selected.selectExpr("'tree' AS method", "scope", "feature_name")
        )
        .groupBy("method", "feature_name")
        .agg(F.sort_array(F.collect_list("scope")).alias("folds"))
        .withColumn("n_folds", F.size("folds"))
    )


def forest_out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    settings: SplitSettings = SplitSettings(),
    model: DeployedModel = MAIN_MODEL,
) -> DataFrame:
    """Compute out-of-fold random forest scores for every row, for use in threshold tuning."""
    data = inputs.base_data(spark, data_dir, settings, folded=True)
    (forest,) = fit_forests(data, [model.setting], data.folds)
    return score_forest(data, forest).selectExpr(*_OUT_OF_FOLD_COLUMNS)


def extra_trees_test_scores(
    spark: SparkSession,
    data_dir: str,
    settings: SplitSettings = SplitSettings(),
    model: DeployedModel = SUPPORT_MODEL,
) -> DataFrame:
    """Fit a class-balanced extra-trees model on the training set of the saved split and score the test set."""
    data = inputs.split_data(spark, data_dir, settings, folded=False)
    (forest,) = fit_forests(data, [model.setting])
    scores = score_forest(data, forest).selectExpr(ROW_ID, f"label AS {LABEL}", "score")
    return scores.withColumn("flagged", F.col("score") >= model.threshold)


def duplicate_leakage_effect(
    spark: SparkSession,
    data_dir: str,
    settings: SplitSettings = SplitSettings(),
    model: DeployedModel = MAIN_MODEL,
) -> DataFrame:
    """Measure how much data leakage from splitting before deduplication inflates the main model's metrics.

    The model is trained on the saved split's raw training rows, including duplicates. It is then evaluated on ``all``
    raw test rows, on those with a duplicate in the training set (``seen_in_training``), and on the rest (``unseen``).
    Churners have more duplicates, so the groups differ in ``churn_share``: compare them by recall and ROC AUC, which
    do not depend on class balance.
    """
    labelled = records.filter_labelled(inputs.read_subscribers(spark, data_dir))
    split = materialize(
        splits.restore_split(labelled, read_table(spark, data_dir, "saved_split"))
    )
    data = prepare_split(split, settings, folded=False)
    scores = score_forest(data, *fit_forests(data, [model.setting]))
    grouped = scores.join(splits.mark_seen_in_training(split), ROW_ID).select(
        F.expr(
            "explode(array('all', IF(seen, 'seen_in_training', 'unseen'))) AS test_rows"
        ),
        F.lit(model.threshold).alias("threshold"),
        "label",
        "score",
    )
    metrics = ranking.evaluate(
        grouped, ["test_rows", "threshold"], THRESHOLD_PREDICTION_SQL
    )
    return metrics.selectExpr(
        "test_rows", "n", "(tp + fn) / n AS churn_share", "threshold", *REPORTED_METRICS
    )


def store_top_features(
    forests: Mapping[str, Forest], output: OutputFolder
) -> DataFrame:
    """Write the most important features of each named forest and return them as a single DataFrame."""
    importances = (
        forest.importances().withColumn("model", F.lit(name))
        for name, forest in forests.items()
    )
    combined = reduce(DataFrame.union, importances).select(
        "model", "importance_rank", "feature_name", "importance"
    )
    top_features = materialize(
        combined.filter(F.col("importance_rank") <= N_TOP_FEATURES)
    )
    output.write_reports(
        {
            f"{model}/features": top_features.filter(F.col("model") == model)
            for model in forests
        }
    )
    return top_features


def ensemble_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Write and return the eight most important features for each of the main and support models."""
    data = inputs.training_data(spark, data_dir, settings, folded=False)
    forests = {
        model.name: model.forest
        for model in fit_models(data, [MAIN_MODEL, SUPPORT_MODEL])
    }
    return store_top_features(forests, OutputFolder(spark, output_dir, "importances"))


def load_final_models(spark: SparkSession, study_dir: str) -> list[FittedModel]:
    """Load the main and support models from the output folder of a completed run."""
    folder = OutputFolder(spark, study_dir, "study").subfolder(FINAL_MODELS)
    return [
        FittedModel.load(folder, model.name) for model in (MAIN_MODEL, SUPPORT_MODEL)
    ]


def batch_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    study_dir: str | None = None,
) -> DataFrame:
    """Score all current accounts with the main and support models and write them with their retention tier.

    If ``study_dir`` (the output folder of a completed phase 3 run) is given, its saved models are used and no
    training data is read. Otherwise the default models are first fitted on the labelled base. The tier is ``main`` if
    the main model flags the account, else ``support`` if the support model does, else ``none``.
    """
    if study_dir:
        main_model, support_model = load_final_models(spark, study_dir)
    else:
        data = inputs.base_data(spark, data_dir, settings, folded=False)
        main_model, support_model = fit_models(data, [MAIN_MODEL, SUPPORT_MODEL])
    current_accounts = accounts.current_accounts(
        read_table(spark, data_dir, "account_updates")
    )
    scores = support_model.with_score(
        main_model.with_score(current_accounts, "main_score"), "support_score"
    )
    tier = (
        F.when(F.col("main_score") >= main_model.threshold, "main")
        .when(F.col("support_score") >= support_model.threshold, "support")
        .otherwise("none")
    )
    scored = scores.select(
        PHONE, "update_id", "main_score", "support_score", tier.alias("tier")
    )
    return OutputFolder(spark, output_dir, "scoring").write_table(
        "scored_accounts", scored
    )
