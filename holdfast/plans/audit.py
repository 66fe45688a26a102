"""Data quality audit of the raw export, run before any split."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import REDUNDANCY_THRESHOLD
from holdfast.functions.numbers import total
from holdfast.operators import correlation, profiling, records
from holdfast.plans.inputs import labelled_base, read_subscribers
from holdfast.schema import (
    BINARY,
    COSTS,
    LABEL,
    MEASURES,
    MINUTES,
    NOMINAL,
    PHONE,
    RECORD,
)
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_local_table

MINUTE_COST_PAIRS = tuple(zip(MINUTES, COSTS, strict=True))
NUMERIC_COLUMNS = tuple(name for name in RECORD if name not in (*NOMINAL, PHONE))
SEGMENT_COLUMNS = (*NOMINAL, *BINARY, "v20")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and distinct values of every raw column, and rank the columns by missing count."""
    return profiling.rank_missing(
        profiling.column_counts(read_subscribers(spark, data_dir), RECORD), RECORD
    )


def cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by cardinality to detect identifiers and constant columns."""
    return profiling.rank_cardinality(
        profiling.column_counts(read_subscribers(spark, data_dir), RECORD), RECORD
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by full record, by record excluding the phone number, and by modelling columns.

    A large increase between counts means that customers are repeated with different phone numbers or costs.
    """
    return records.count_duplicates(read_subscribers(spark, data_dir))


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class balance before and after deduplication to show whether duplicates come from oversampling."""
    return profiling.class_balance(
        records.distinct_records(read_subscribers(spark, data_dir)), LABEL
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of every raw column."""
    return profiling.describe(read_subscribers(spark, data_dir), RECORD)


def pair_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate minutes with cost in each time slot, and flag redundant cost columns.

    The decision uses deduplicated records so that oversampled customers are not overweighted.
    """
    raw_df = read_subscribers(spark, data_dir)
    return correlation.redundancy_decisions(
        raw_df, records.distinct_records(raw_df), MINUTE_COST_PAIRS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and the label over deduplicated labelled records."""
    base_df = records.distinct_records(
        records.filter_labelled(read_subscribers(spark, data_dir))
    )
    return correlation.compute_correlations(
        base_df, list(combinations(NUMERIC_COLUMNS, 2))
    )


def phone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that map to multiple distinct records and so cannot serve as a unique key."""
    return records.conflicting_phones(read_subscribers(spark, data_dir))


def zero_and_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zeros, negative values and outliers in each discrete and continuous column, after deduplication.

    A value is an outlier if it is more than 1.5 IQR below the first quartile or above the third.
    """
    return profiling.count_extreme_values(
        records.distinct_records(read_subscribers(spark, data_dir)), MEASURES
    )


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rate of each state, area, plan and number of service calls with the overall rate."""
    return profiling.rate_by_category(
        labelled_base(spark, data_dir), SEGMENT_COLUMNS, LABEL
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for every column and for full records, for a quick audit of a very large export."""
    return profiling.estimate_cardinality(read_subscribers(spark, data_dir), RECORD)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each discrete and continuous column per class, for a quick profile.

    Each estimate is an observed value with a rank error of at most 0.1% of the row count. Counts and ranges are exact.
    """
    return profiling.estimate_quartiles(
        records.filter_labelled(read_subscribers(spark, data_dir)), MEASURES, LABEL
    )


def _decision_log(distinct_df: DataFrame, redundancy_df: DataFrame) -> DataFrame:
    """Build the log of cleaning decisions, in Spanish and using the CSV export's column names."""
    n_rows, n_records = distinct_df.agg(total("n_copies"), F.count("*")).first()
    dropped_columns = sorted(
        row.dropped_if_applied.upper()
        for row in redundancy_df.collect()
        if row.drop_cost_variable
    )
    n_columns = len(RECORD)
    shapes = [
        (n_rows, n_columns),
        (n_records, n_columns),
        (n_records, n_columns - 1 - len(dropped_columns)),
    ]
    dropped_message = (
        f"Variables eliminadas: {dropped_columns}"
        if dropped_columns
        else "Sin eliminaciones"
    )
    log_entries = [
        (
            "deduplicate_before_split",
            "True",
            f"{n_rows - n_records} duplicados eliminados",
        ),
        ("exclude_V4_by_design", "True", "V4 excluida"),
        ("redundancy_rule", f"abs(corr) > {REDUNDANCY_THRESHOLD}", dropped_message),
        (
            "dataset_shape_transition",
            " -> ".join(map(str, shapes)),
            "Original -> deduplicado -> modelado",
        ),
    ]
    return create_local_table(
        distinct_df.sparkSession,
        log_entries,
        "decision string, value string, detail string",
    )


def data_audit_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Phase 1: write the six audit tables as CSV, and return the log of cleaning decisions."""
    raw_df = read_subscribers(spark, data_dir)
    distinct_df = materialize(records.distinct_records(raw_df))
    counts = materialize(
        profiling.column_counts(distinct_df, RECORD, weight="n_copies")
    )
    redundancy_df = materialize(
        correlation.redundancy_decisions(raw_df, distinct_df, MINUTE_COST_PAIRS)
    )
    log_df = _decision_log(distinct_df, redundancy_df)

    output = OutputFolder(spark, output_dir, "audit")
    output.write_csv("target_distribution", profiling.class_balance(distinct_df, LABEL))
    output.write_reports(
        {
            "quality_summary": profiling.rank_missing(counts, RECORD),
            "identifier_check": profiling.rank_cardinality(counts, RECORD).orderBy(
                "id_rank"
            ),
            "pair_correlations": redundancy_df.selectExpr(
                "pair", "raw_corr AS pearson_corr"
            ),
            "redundancy_decisions": redundancy_df.drop("raw_corr"),
            "decision_log": log_df,
        }
    )
    return log_df
