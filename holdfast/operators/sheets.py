"""Evaluate candidate features from their metric sheets and summarize the decisions.

A sheet row compares cross-validated metrics without (``base``) and with (``ext``) one candidate, for one objective.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.config import Tolerances
from holdfast.functions.features import CANDIDATE_FEATURES
from holdfast.schema import OBJECTIVES, SHEET_MEANS, SHEET_METRICS
from holdfast.sources.tables import create_local_table

# Decision and reason labels are in Spanish to match the sheets.
ACCEPT = "aceptar"
REJECT = "rechazar"
PENDING = "pendiente"
METRICS_MISSING = "faltan metricas de validacion"
UNKNOWN_OBJECTIVE = "objective debe ser accuracy o recall"
ALL_TESTS_PASSED = "mejora primaria, respeta guardrails y mantiene estabilidad"
NO_IMPROVEMENT = "no mejora metrica primaria"
GUARDRAILS_VIOLATED = "viola guardrails secundarios"
UNSTABLE = "incrementa inestabilidad entre pliegues"


def evaluate_candidates(
    sheets: DataFrame, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Add ``decision`` and ``reason`` columns.

    A candidate is accepted if it improves the primary metric, and both the drop in secondary metrics and the increase
    in standard deviation across folds are within tolerance. Rows that cannot be evaluated stay pending.
    """
    improves = F.expr(
        "IF(objective = 'accuracy', acc_ext_mean > acc_base_mean, recall_ext_mean > recall_base_mean)"
    )
    within_tolerance = F.when(
        F.expr("objective = 'accuracy'"),
        F.expr("recall_base_mean - recall_ext_mean") <= tolerances.recall_drop,
    ).otherwise(
        (
            F.expr("precision_base_mean - precision_ext_mean")
            <= tolerances.precision_drop
        )
        & (F.expr("prauc_base_mean - prauc_ext_mean") <= tolerances.prauc_drop)
    )
    std_ratio = F.expr(
        "IF(primary_std_base > 0, primary_std_ext / primary_std_base, NULL)"
    )
    is_stable = F.coalesce(std_ratio <= 1 + tolerances.std_increase, F.lit(False))
    failure_reasons = F.concat_ws(
        "; ",
        F.when(~improves, NO_IMPROVEMENT),
        F.when(~within_tolerance, GUARDRAILS_VIOLATED),
        F.when(~is_stable, UNSTABLE),
    )

    incomplete = F.expr(
        " OR ".join(f"{name} IS NULL" for name in ("objective", *SHEET_METRICS))
    )
    pending_reason = F.when(incomplete, METRICS_MISSING).when(
        ~F.col("objective").isin(*OBJECTIVES), UNKNOWN_OBJECTIVE
    )
    passed = improves & within_tolerance & is_stable
    return sheets.withColumns(
        {
            "decision": F.when(pending_reason.isNotNull(), PENDING)
            .when(passed, ACCEPT)
            .otherwise(REJECT),
            "reason": F.coalesce(
                pending_reason, F.when(passed, ALL_TESTS_PASSED), failure_reasons
            ),
        }
    )


def count_decisions(decisions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count non-null candidates per objective and decision."""
    with_objective = decisions.filter("objective IS NOT NULL")
    return with_objective.groupBy(*keys, "objective", "decision").agg(
        F.count("candidate").alias("n_candidates")
    )


def metric_deltas(decisions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each decision with the change from baseline in each of the four mean metrics."""
    deltas = [
        f"{metric}_ext_mean - {metric}_base_mean AS delta_{metric}"
        for metric in SHEET_MEANS
    ]
    return decisions.selectExpr(*keys, "candidate", "objective", "decision", *deltas)


def collect_accepted_candidates(
    decisions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Collect the distinct accepted candidates into sorted arrays: one per objective, plus their union."""
    feature_lists = [
        F.expr(
            f"sort_array(collect_set(candidate) FILTER (WHERE decision = '{ACCEPT}' AND objective = '{objective}'))"
        ).alias(f"{objective}_features")
        for objective in OBJECTIVES
    ]
    all_features = F.sort_array(F.array_union("accuracy_features", "recall_features"))
    return (
        decisions.groupBy(*keys)
        .agg(*feature_lists)
        .withColumn("all_features", all_features)
    )


def _count_filled(sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_null_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in SHEET_METRICS
    )
    return sheets.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.expr(f"max({non_null_count_sql}) AS n_filled")
    )


def blank_sheets(sheets: DataFrame, key: str) -> DataFrame:
    """Return the sheets whose metrics are all null, with their row counts."""
    return _count_filled(sheets, [key]).filter("n_filled = 0").drop("n_filled")


def check_completeness(
    experiments: DataFrame, sheets: DataFrame, key: str
) -> DataFrame:
    """Report metric completeness for every combination of experiment, candidate and objective."""
    join_keys = [key, "candidate", "objective"]
    expected = (
        experiments.select(key)
        .withColumn("candidate", F.explode(F.lit(list(CANDIDATE_FEATURES))))
        .withColumn("objective", F.explode(F.lit(list(OBJECTIVES))))
    )
    counts = expected.join(_count_filled(sheets, join_keys), join_keys, "left").fillna(
        0, ["n_rows", "n_filled"]
    )
    status_sql = f"""CASE WHEN n_rows = 0 THEN 'absent' WHEN n_filled = 0 THEN 'blank'
                      WHEN n_filled = {len(SHEET_METRICS)} THEN 'complete' ELSE 'partial' END"""
    return counts.withColumns(
        {
            "status": F.expr(status_sql),
            "sheet_is_blank": F.max("n_filled").over(Window.partitionBy(key)) == 0,
        }
    )


def candidate_catalogue(spark: SparkSession) -> DataFrame:
    rows = [(name, *candidate) for name, candidate in CANDIDATE_FEATURES.items()]
    return create_local_table(
        spark, rows, "feature string, definition string, purpose string"
    )


def create_sheet_template(spark: SparkSession) -> DataFrame:
    """Create a blank sheet with one row per candidate and objective, and null metrics."""
    rows = [
        (candidate, objective)
        for candidate in CANDIDATE_FEATURES
        for objective in OBJECTIVES
    ]
    grid = create_local_table(spark, rows, "candidate string, objective string")
    return grid.selectExpr("*", *(f"double(NULL) AS {name}" for name in SHEET_METRICS))
