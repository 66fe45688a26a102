"""Feature and model selection from past experiments, using candidate metric sheets and trial logs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import Tolerances
from holdfast.operators import sheets, trials
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table

EXPERIMENT_KEY = "experiment_id"


def _decisions(spark: SparkSession, data_dir: str, tolerances: Tolerances) -> DataFrame:
    return sheets.evaluate_candidates(
        read_table(spark, data_dir, "candidate_sheets"), tolerances
    )


def _complete_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.complete_trials(read_table(spark, data_dir, "search_trials"))


def sheet_decision_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """Evaluate each candidate from its metric sheet, and write the decisions and a list of sheets with no metrics.

    Returns one row per sheet row, with the ``decision`` and ``reason`` from ``sheets.evaluate_candidates``.
    """
    output = OutputFolder(spark, output_dir, "decisions")
    decisions = _decisions(spark, data_dir, tolerances)
    output.write_csv("blank_sheets", sheets.blank_sheets(decisions, EXPERIMENT_KEY))
    output.write_csv("decisions", decisions)
    return decisions


def sheet_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated metrics for each experiment, candidate and objective.

    For duplicate keys, the most complete row is used. The status is ``absent``, ``blank``, ``partial`` or
    ``complete``.
    """
    experiments = read_table(spark, data_dir, "experiments")
    return sheets.check_completeness(
        experiments, read_table(spark, data_dir, "candidate_sheets"), EXPERIMENT_KEY
    )


def decision_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """Write the counts of accepted, rejected and pending candidates per experiment and objective."""
    counts = materialize(
        sheets.count_decisions(
            _decisions(spark, data_dir, tolerances), [EXPERIMENT_KEY]
        )
    )
    OutputFolder(spark, output_dir, "decisions").write_csv("decision_counts", counts)
    return counts


def decision_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """Write each candidate's decision and metric deltas relative to the baseline."""
    deltas = sheets.metric_deltas(
        _decisions(spark, data_dir, tolerances), [EXPERIMENT_KEY]
    )
    OutputFolder(spark, output_dir, "decisions").write_csv("decision_deltas", deltas)
    return deltas


def accepted_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """List each experiment's accepted features per objective, and write them as JSON for the final models."""
    accepted = materialize(
        sheets.collect_accepted_candidates(
            _decisions(spark, data_dir, tolerances), [EXPERIMENT_KEY]
        )
    )
    documents = accepted.selectExpr(
        EXPERIMENT_KEY, "accuracy_features AS accuracy", "recall_features AS recall"
    )
    OutputFolder(spark, output_dir, "decisions").write_json(
        "accepted_features_by_experiment", documents
    )
    return accepted


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged trials by their cross-validation score, within each search and across model families.

    Only trials with a finite score in all five folds are included. Ties go to the lower ``trial_id``.
    """
    return trials.leaderboard(_complete_trials(spark, data_dir))


def settings_tried_and_chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the trial count, cross-validation scores and selection count for each hyperparameter value."""
    return trials.summarize_hyperparameters(_complete_trials(spark, data_dir))


def model_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide per experiment and objective whether a tree ensemble replaces the MLP baseline."""
    return trials.decide_model_adoption(_complete_trials(spark, data_dir))
