"""Model deployment: persistence, evaluation on new data, score explanations and calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import SplitSettings
from holdfast.functions.features import CANDIDATE_FEATURES, add_features
from holdfast.functions.metrics import THRESHOLD_PREDICTION_SQL, REPORTED_METRICS
from holdfast.learning.grids import MAIN_MODEL, SUPPORT_MODEL
from holdfast.learning.stored import fit_models
from holdfast.operators import accounts, calibration, ranking, records
from holdfast.plans import inputs
from holdfast.plans.models import FINAL_MODELS, load_final_models
from holdfast.schema import LABEL, PHONE, RECORD, TEST, TRAIN_VAL
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table


def stored_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Fit, save and reload both models, then evaluate them on labelled records from later deliveries.

    Records already in the export are excluded. The output folder can be used as the study directory for
    ``batch_churn_scoring``.
    """
    output = OutputFolder(spark, output_dir, "stored-models")
    for model in fit_models(
        inputs.base_data(spark, data_dir, settings, folded=False),
        [MAIN_MODEL, SUPPORT_MODEL],
    ):
        model.save(output.subfolder(FINAL_MODELS))
    models = load_final_models(spark, output.root)

    ingested = records.filter_labelled(
        inputs.ingest_deliveries(read_table(spark, data_dir, "export_lines"), output)
    )
    existing = inputs.read_subscribers(spark, data_dir).select(*RECORD).distinct()
    scored = ingested.select(*RECORD).distinct().subtract(existing)
    for model in models:
        scored = model.with_score(scored, model.name)
    stack_args = ", ".join(
        f"'{model.name}', {model.threshold}D, {model.n_train}L, {model.name}"
        for model in models
    )
    model_scores = output.write_table("scored_records", scored).selectExpr(
        f"{LABEL} AS label",
        f"stack({len(models)}, {stack_args}) AS (model, threshold, n_train, score)",
    )
    keys = ["model", "threshold", "n_train"]
    evaluated = ranking.evaluate(model_scores, keys, THRESHOLD_PREDICTION_SQL)
    metrics = materialize(
        evaluated.selectExpr(*keys, "n", "tp + fn AS n_positive", *REPORTED_METRICS)
    )
    output.write_reports({"metrics": metrics})
    return metrics


def churn_score_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
    study_dir: str | None = None,
) -> DataFrame:
    """Compute and write per-feature contributions to the main model's score for each current account.

    An account's contributions sum to its score minus the base score; ``reason_rank`` 1 is the feature that increases
    its risk most. If ``study_dir`` is set, the model saved there is used, including its derived features. Otherwise
    the default main model is fitted.
    """
    if study_dir:
        model, _ = load_final_models(spark, study_dir)
    else:
        (model,) = fit_models(
            inputs.base_data(spark, data_dir, settings, folded=False), [MAIN_MODEL]
        )
    value_exprs = {column.name: column.filled_sql for column in model.encoding.nominal}
    value_exprs |= {
        column.name: column.value_sql(scaled=False) for column in model.encoding.numeric
    }
    current = accounts.current_accounts(read_table(spark, data_dir, "account_updates"))
    explained = model.forest.with_contributions(
        add_features(current, value_exprs.keys() & CANDIDATE_FEATURES.keys())
    )

    reasons_sql = ", ".join(
        f"struct(0 - coalesce(contributions['{name}'], 0) AS relief, '{name}' AS name, double({expr}) AS value)"
        for name, expr in value_exprs.items()
    )
    score = F.expr(
        "aggregate(map_values(contributions), base_score, (total, part) -> total + part)"
    )
    ranked = explained.select(
        "*",
        score.alias("score"),
        F.expr(f"sort_array(array({reasons_sql})) AS reasons"),
    )
    ranked = ranked.select("*", F.posexplode("reasons").alias("at", "reason"))
    explanations = ranked.selectExpr(
        PHONE,
        "update_id",
        "reason.name AS column_name",
        "reason.value AS predictor_value",
        "0 - reason.relief AS contribution",
        "at + 1 AS reason_rank",
        "least(greatest(score, 0), 1) AS score",
        "base_score",
    )
    return OutputFolder(spark, output_dir, "explanations").write_table(
        "explanations", explanations
    )


def score_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit isotonic calibration on each model's out-of-fold scores and compare test Brier scores before and after.

    Writes ``calibrated_scores``, and the ``calibrations`` that ``calibration.with_calibrated`` applies to later scores.
    """
    output = OutputFolder(spark, output_dir, "calibration")
    scores = ranking.filter_valid_scores(
        read_table(spark, data_dir, "validation_scores")
    )
    train_val, test = (
        scores.filter(F.col("split_set") == name) for name in (TRAIN_VAL, TEST)
    )
    knots = output.write_table(
        "calibrations", calibration.fit_isotonic(train_val, "model_id")
    )
    calibrated = output.write_table(
        "calibrated_scores", calibration.with_calibrated(test, knots, "model_id")
    )
    metrics = calibrated.groupBy("model_id").agg(
        F.count("*").alias("n_test"),
        F.avg("label").alias("churn_rate"),
        F.avg("score").alias("mean_score"),
        F.avg("calibrated").alias("mean_calibrated"),
        F.expr("avg(pow(score - label, 2)) AS brier_raw"),
        F.expr("avg(pow(calibrated - label, 2)) AS brier_calibrated"),
    )
    return (
        train_val.groupBy("model_id")
        .agg(F.count("*").alias("n_fit"))
        .join(metrics, "model_id")
    )
