"""Phase 2: split the data and evaluate each derived feature against the logistic regression baseline."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.config import SplitSettings, Tolerances
from holdfast.functions.features import CANDIDATE_FEATURES, add_features
from holdfast.learning.dataset import ModelData, prepare_model_data
from holdfast.learning.logistic import fit_logistic, init_logistic_model
from holdfast.learning.passes import score_rows
from holdfast.operators import ranking, records, sheets
from holdfast.plans import inputs
from holdfast.plans.preparation import store_model_base, store_sides, store_split
from holdfast.schema import SHEET_MEANS, SHEET_METRICS, TRAIN_VAL, to_ddl
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.tables import create_local_table

FEATURE_EVALUATION_OUTPUTS = (
    "model_base",
    "model_base_summary",
    "split",
    "split_config",
    "train_val",
    "test",
    "candidates",
    "blank_sheet",
    "candidate_metrics",
    "decisions",
    "decision_counts",
    "decision_deltas",
    "train_val_ready",
    "test_ready",
    "accepted_features",
)


def _cross_validate_candidates(data: ModelData) -> dict[str | None, Row]:
    """Return cross-validation summaries keyed by the candidate added to the baseline (``None`` for no candidate)."""
    variants = [None, *CANDIDATE_FEATURES]
    trials, initial_models = [], []
    for trial, variant in enumerate(variants):
        excluded = {
            f"numeric__{name}" for name in CANDIDATE_FEATURES if name != variant
        }
        for fold in data.folds:
            features = [
                name
                for name in data.encodings[fold].feature_names
                if name not in excluded
            ]
            trials.append(trial)
            initial_models.append(init_logistic_model(data, fold, features))
    scores = score_rows(
        data, list(zip(trials, fit_logistic(data, initial_models), strict=True))
    )
    return {
        variants[row.trial]: row
        for row in ranking.summarize_folds(scores, ["trial"]).collect()
    }


def build_candidate_sheet(
    training: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Build the metric sheet by cross-validating the baseline with and without each candidate on shared folds."""
    summaries = _cross_validate_candidates(
        prepare_model_data(training, None, settings, features=list(CANDIDATE_FEATURES))
    )
    rows = []
    for candidate in CANDIDATE_FEATURES:
        summary_pair = summaries[None], summaries[candidate]
        means = [
            summary[f"{metric}_mean"]
            for metric in SHEET_MEANS
            for summary in summary_pair
        ]
        rows.append(
            (
                candidate,
                "accuracy",
                *means,
                *(summary.acc_std for summary in summary_pair),
            )
        )
        rows.append(
            (
                candidate,
                "recall",
                *means,
                *(summary.recall_std for summary in summary_pair),
            )
        )
    metrics_ddl = to_ddl(dict.fromkeys(SHEET_METRICS, "double"))
    return create_local_table(
        training.sparkSession,
        rows,
        f"candidate string, objective string, {metrics_ddl}",
    )


def evaluate_features(
    base: DataFrame,
    output: OutputFolder,
    settings: SplitSettings,
    tolerances: Tolerances,
) -> DataFrame:
    """Run feature evaluation on a stored model base, and return the decisions."""
    split = store_split(records.filter_labelled(base), output, settings)
    training = store_sides(split, output)[TRAIN_VAL]
    sheet = build_candidate_sheet(training, settings)
    decisions = sheets.evaluate_candidates(sheet, tolerances)
    output.write_reports(
        {
            "candidates": sheets.candidate_catalogue(output.spark),
            "blank_sheet": sheets.create_sheet_template(output.spark),
            "candidate_metrics": sheet,
            "decisions": decisions,
            "decision_counts": sheets.count_decisions(decisions),
            "decision_deltas": sheets.metric_deltas(decisions),
        }
    )
    accepted = sheets.collect_accepted_candidates(decisions).first()
    store_sides(add_features(split, accepted.all_features), output, "_ready")
    # Write this last: later runs use it as a completion marker and to check that their inputs match.
    run_config = {
        "split": output.read_document("split_config"),
        "tolerances": asdict(tolerances),
    }
    features_by_objective = {
        "accuracy": accepted.accuracy_features,
        "recall": accepted.recall_features,
    }
    output.write_document(
        "accepted_features", {**features_by_objective, "basis": run_config}
    )
    output.require(FEATURE_EVALUATION_OUTPUTS)
    return decisions.withColumn("n_train_val", F.lit(training.count()).cast("bigint"))


def feature_evaluation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """Phase 2: split the data, select derived features by cross-validation, and write model-ready tables."""
    output = OutputFolder(spark, output_dir, "study")
    base = store_model_base(inputs.read_subscribers(spark, data_dir), output)
    return evaluate_features(base, output, settings, tolerances)
