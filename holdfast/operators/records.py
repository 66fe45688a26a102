"""Deduplicate raw export rows and build the modelling dataset.

A record is a distinct combination of all 21 export columns, treating nulls as equal. Each record keeps the lowest
``row_idx`` among its duplicates. Deduplication runs before any column is dropped and before any split: the export
oversamples churners, so duplicates would otherwise leak across the split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import total
from holdfast.schema import ATTRIBUTES, LABEL, PHONE, PREDICTORS, RECORD, ROW_ID


def distinct_records(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the lowest ``row_idx`` and adding ``n_copies``. Uses map-side partial aggregation."""
    return df.groupBy(*RECORD).agg(
        F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("n_copies")
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.filter(f"{LABEL} IN (0, 1)")


def select_model_columns(df: DataFrame) -> DataFrame:
    """Select the modelling columns, excluding the phone number (an identifier) and costs (redundant with minutes)."""
    return df.selectExpr(ROW_ID, *PREDICTORS, LABEL)


def labelled_base(df: DataFrame) -> DataFrame:
    """Return the modelling columns of the deduplicated records that have a valid label."""
    return select_model_columns(distinct_records(filter_labelled(df)))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row of duplicate counts: over all columns, without the phone number, and over the modelling columns.

    Each aggregation rolls up the previous one, so the table is scanned once.
    """
    records = df.groupBy(*RECORD).agg(F.count("*").alias("n_rows"))
    rollup_sums = [
        F.sum(name).alias(name) for name in ("n_rows", "n_records", "n_repeated")
    ]
    without_phone = records.groupBy(*(name for name in RECORD if name != PHONE)).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_records"),
        F.expr("count_if(n_rows > 1) AS n_repeated"),
        F.max("n_rows").alias("max_copies"),
    )
    by_model_columns = without_phone.groupBy(*PREDICTORS, LABEL).agg(
        *rollup_sums,
        F.count("*").alias("n_without_phone"),
        F.max("max_copies").alias("max_copies"),
    )
    return by_model_columns.agg(
        total("n_rows").alias("n_rows"),
        (total("n_rows") - total("n_records")).alias("exact_duplicates"),
        (total("n_rows") - total("n_without_phone")).alias("duplicates_without_v4"),
        (total("n_rows") - F.count("*")).alias("duplicates_in_model_columns"),
        total("n_repeated").alias("n_repeated_records"),
        F.coalesce(F.max("max_copies"), F.lit(0)).alias("max_copies"),
    )


def conflicting_phones(df: DataFrame) -> DataFrame:
    """Find phone numbers with multiple distinct records, and count their labels and contradictions.

    A contradiction is a set of attributes that occurs with both labels 0 and 1, so those two labels share a group and
    every other label gets its own. Each step is an aggregation, so a heavily shared number does not cause task skew.
    """
    attribute_groups = (
        df.filter(F.col(PHONE).isNotNull())
        .groupBy(
            *ATTRIBUTES, F.expr(f"IF({LABEL} IN (0, 1), 0, {LABEL}) AS label_group")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min(ROW_ID).alias(ROW_ID),
            F.expr(f"bool_or({LABEL} <=> 0) AS stayed"),
            F.expr(f"bool_or({LABEL} <=> 1) AS churned"),
        )
    )
    per_label_group = attribute_groups.groupBy(PHONE, "label_group").agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr("sum(IF(stayed AND churned, 2, 1)) AS n_records"),
        F.expr(
            "IF(bool_or(stayed) AND bool_or(churned), 2, int(label_group IS NOT NULL)) AS n_labels"
        ),
        F.expr("count_if(stayed AND churned) AS n_contradictions"),
        F.min(ROW_ID).alias(ROW_ID),
    )
    counts = [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_records", "n_labels", "n_contradictions")
    ]
    return (
        per_label_group.groupBy(PHONE)
        .agg(*counts, F.min(ROW_ID).alias("first_row_idx"))
        .filter("n_records > 1")
    )
