"""Compare every job that has an exact result with its DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.plans import (
    audit,
    audit_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
)
from holdfast.sources.storage import shared_folder
from holdfast.streaming import feeds, feeds_sql, predictions, predictions_sql
from tests.support import assert_matches_sql
from tests.test_worked_examples import EXAMPLES

SQL_BY_JOB = {
    ingest.raw_export_ingest: ingest_sql.ACCEPTED_LINES,
    ingest.export_header_check: ingest_sql.HEADER_ERRORS,
    ingest.export_quarantine: ingest_sql.REJECTED_LINES,
    ingest.export_type_profile: ingest_sql.FIELD_TYPES,
    ingest.delivery_reconciliation: ingest_sql.LINE_RECONCILIATION,
    ingest.default_validation_run: ingest_sql.VALIDATION_SUMMARY,
    ingest.record_table_merge: ingest_sql.MERGED_RECORDS,
    audit.missing_summary: audit_sql.MISSING_SUMMARY,
    audit.cardinality_check: audit_sql.CARDINALITY_RANKS,
    audit.duplicate_counts: audit_sql.DUPLICATE_COUNTS,
    audit.target_balance: audit_sql.TARGET_BALANCE,
    audit.numeric_describe: audit_sql.COLUMN_DESCRIPTIONS,
    audit.pair_redundancy: audit_sql.PAIR_REDUNDANCY,
    audit.correlation_matrix: audit_sql.CORRELATION_MATRIX,
    audit.phone_conflicts: audit_sql.PHONE_CONFLICTS,
    audit.zero_and_extreme_values: audit_sql.EXTREME_VALUES,
    audit.churn_rate_by_category: audit_sql.CHURN_RATES,
    audit.data_audit_run: audit_sql.CLEANING_DECISIONS,
    preparation.model_base: preparation_sql.MODEL_BASE,
    preparation.derived_features: preparation_sql.DERIVED_FEATURES,
    preparation.requested_features: preparation_sql.REQUESTED_FEATURES,
    preparation.ready_tables: preparation_sql.MODEL_READY_ROWS,
    preparation.split_leakage_checks: preparation_sql.LEAKAGE_CHECKS,
    preparation.leaked_records: preparation_sql.LEAKED_RECORDS,
    preparation.split_class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.split_feature_balance: preparation_sql.TEST_SET_BALANCE,
    preparation.preprocessing_statistics: preparation_sql.PREPROCESSING_STATISTICS,
    preparation.encoded_feature_names: preparation_sql.ENCODED_FEATURES,
    preparation.linear_design_matrix: preparation_sql.LINEAR_DESIGN_MATRIX,
    preparation.tree_design_matrix: preparation_sql.TREE_DESIGN_MATRIX,
    experiments.sheet_decision_run: experiments_sql.SHEET_DECISIONS,
    experiments.sheet_completeness: experiments_sql.SHEET_COMPLETENESS,
    experiments.decision_counts: experiments_sql.DECISION_COUNTS,
    experiments.decision_deltas: experiments_sql.DECISION_DELTAS,
    experiments.accepted_features: experiments_sql.ACCEPTED_FEATURES,
    experiments.search_leaderboard: experiments_sql.SEARCH_LEADERBOARD,
    experiments.settings_tried_and_chosen: experiments_sql.HYPERPARAMETER_SUMMARY,
    experiments.model_adoption: experiments_sql.MODEL_ADOPTION,
    evaluation.metrics_at_threshold: evaluation_sql.METRICS_AT_THRESHOLD,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.precision_recall_curve: evaluation_sql.CURVE_POINTS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.accuracy_threshold: evaluation_sql.ACCURACY_THRESHOLDS,
    evaluation.recall_threshold: evaluation_sql.RECALL_THRESHOLDS,
    evaluation.guardrail_check: evaluation_sql.GUARDRAIL_VIOLATIONS,
    evaluation.guardrail_sensitivity: evaluation_sql.GUARDRAIL_SENSITIVITY,
    evaluation.fold_metric_summary: evaluation_sql.FOLD_SUMMARY,
    evaluation.locked_test_comparison: evaluation_sql.LOCKED_TEST_COMPARISON,
    evaluation.rerun_comparison: evaluation_sql.RERUN_DIFFERENCES,
    monitoring.support_model_coverage: monitoring_sql.SUPPORT_COVERAGE,
    monitoring.blended_model_ranking: monitoring_sql.BLEND_RANKING,
    monitoring.state_performance: monitoring_sql.STATE_PERFORMANCE,
    monitoring.threshold_recalibration: monitoring_sql.MONTHLY_THRESHOLDS,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    feeds.stream_export_dedup: feeds_sql.DISTINCT_DELIVERED_RECORDS,
    feeds.stream_account_upsert: feeds_sql.CURRENT_ACCOUNTS,
    feeds.stream_quality_monitor: feeds_sql.DAILY_QUALITY,
    predictions.stream_outcome_join: predictions_sql.MATCHED_OUTCOMES,
    predictions.stream_performance_monitor: predictions_sql.WEEKLY_PERFORMANCE,
    predictions.stream_alert_volume: predictions_sql.ALERT_VOLUME,
}

# Skip the sample tables for jobs that have a worked example: they are the slowest and add little coverage there.
CASES = [
    pytest.param(job, tables, id=f"{job.__name__}-{tables}")
    for job in SQL_BY_JOB
    for tables in ("sample", "awkward", "empty")
    if tables != "sample" or job not in EXAMPLES
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, as each is a sequence of small jobs that leaves most cores idle."""

    def compare(job, data_dir):
        assert_matches_sql(job(spark.newSession(), data_dir), data_dir, SQL_BY_JOB[job])

    shared_folder(spark)
    selected_cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        tables: request.getfixturevalue(f"{tables}_dir") for _, tables in selected_cases
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, tables): pool.submit(compare, job, data_dirs[tables])
            for job, tables in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
