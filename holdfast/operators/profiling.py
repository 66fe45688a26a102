"""Column profiling: missing values, cardinality, ranges, outliers and outcome rates.

Each profile unpivots the columns and aggregates once, instead of scanning the table for each column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import position_in, row_hash_sql, total
from holdfast.operators.distributions import (
    QUARTILES,
    add_cumulative_counts,
    melt,
    moments,
    quantiles,
    value_counts,
)
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_local_table

_COLUMN_KEYS = ["column_name"]

# Tukey's fences lie this many interquartile ranges beyond the quartiles; the tolerance absorbs floating-point error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# A HyperLogLog sketch has 2 ** SKETCH_BITS registers, which gives a relative standard error of 0.8%.
SKETCH_BITS = 14


def fill_missing_profile_rows(
    profile: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Ensure every column has a profile row, even for an empty table, defaulting ``count_columns`` to 0."""
    columns_df = create_local_table(
        profile.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(profile, _COLUMN_KEYS, "left").fillna(0, list(count_columns))


def _rank_columns(columns: Sequence[str], order_by: Column) -> Column:
    """Rank the profile rows (one per column), breaking ties by the order of ``columns``."""
    return F.row_number().over(
        Window.orderBy(order_by, position_in(columns, "column_name"))
    )


def column_counts(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return ``n_rows``, ``missing_count``, exact ``n_unique`` and ``dtype`` for each numeric column.

    Each row counts as ``weight`` rows. Integers are not cast to double, which would make large phone numbers collide.
    """
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        (
            f"{i}, bigint(NULL), {name}"
            if dtypes[name] == "double"
            else f"{i}, bigint({name}), double(NULL)"
        )
        for i, name in enumerate(columns)
    )
    long_df = df.selectExpr(
        f"{weight} AS weight",
        f"stack({len(columns)}, {stack_args}) AS (position, whole, real)",
    )
    counts = long_df.groupBy("position", "whole", "real").agg(
        F.sum("weight").alias("frequency")
    )
    is_missing = F.expr("whole IS NULL AND real IS NULL")
    profile = counts.groupBy("position").agg(
        F.sum("frequency").alias("n_rows"),
        total("frequency", is_missing).alias("missing_count"),
        F.count_if(~is_missing).alias("n_unique"),
    )
    column_metadata = [(i, name, dtypes[name]) for i, name in enumerate(columns)]
    columns_df = create_local_table(
        df.sparkSession,
        column_metadata,
        "position int, column_name string, dtype string",
    )
    return columns_df.join(profile, "position", "left").drop("position").fillna(0)


def rank_missing(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank the output of ``column_counts`` by missing count and add the missing percentage."""
    return counts.select(
        "column_name",
        "missing_count",
        F.expr("bround(try_divide(100 * missing_count, n_rows), 4) AS missing_pct"),
        "n_unique",
        "dtype",
        _rank_columns(columns, F.desc("missing_count")).alias("missing_rank"),
    )


def rank_cardinality(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank the output of ``column_counts`` by cardinality, counting null as a distinct value."""
    cardinality_df = counts.selectExpr(
        "column_name", "n_rows", "n_unique + int(missing_count > 0) AS n_unique"
    )
    return cardinality_df.select(
        "column_name",
        "n_unique",
        F.expr("bround(try_divide(n_unique, n_rows), 4) AS unique_ratio"),
        F.expr("n_unique <= 1 AS is_constant"),
        _rank_columns(columns, F.desc("n_unique")).alias("id_rank"),
        _rank_columns(columns, F.asc("n_unique")).alias("low_variability_rank"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    summary = (
        add_cumulative_counts(value_counts(df, columns), _COLUMN_KEYS)
        .groupBy(_COLUMN_KEYS)
        .agg(
            *moments(),
            F.min("value").alias("min_value"),
            *quantiles(QUARTILES),
            F.max("value").alias("max_value"),
        )
    )
    stddev_sql = "IF(n > 1, sqrt(squares / (n - 1)), NULL) AS std"
    profile = summary.selectExpr(
        "column_name", "n", "mean", stddev_sql, "min_value", *QUARTILES, "max_value"
    )
    return fill_missing_profile_rows(profile, columns, ["n"])


def count_extreme_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count zeros, negative values and outliers beyond Tukey's fences in each column."""
    cumulative_counts = add_cumulative_counts(value_counts(df, columns), _COLUMN_KEYS)
    quartiles_df = cumulative_counts.groupBy(_COLUMN_KEYS).agg(
        *quantiles({"q25": 0.25, "q75": 0.75})
    )
    fence_offset = f"double({IQR_MULTIPLIER}) * (q75 - q25)"
    profile = (
        cumulative_counts.select("column_name", "value", "present")
        .join(quartiles_df, _COLUMN_KEYS)
        .groupBy(_COLUMN_KEYS)
        .agg(
            total("present").alias("n"),
            total("present", F.expr("value = 0")).alias("n_zero"),
            total("present", F.expr("value < 0")).alias("n_negative"),
            F.first("q25").alias("q25"),
            F.first("q75").alias("q75"),
            total(
                "present", F.expr(f"value < q25 - {fence_offset} - {FENCE_TOLERANCE}")
            ).alias("n_low"),
            total(
                "present", F.expr(f"value > q75 + {fence_offset} + {FENCE_TOLERANCE}")
            ).alias("n_high"),
        )
    )
    return fill_missing_profile_rows(
        profile, columns, ["n", "n_zero", "n_negative", "n_low", "n_high"]
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts with HyperLogLog for each column and for whole rows (reported as ``record``).

    The table is scanned once, and only the sketches are shuffled.
    """
    hashes = {name: f"IF({name} IS NULL, NULL, xxhash64({name}))" for name in columns}
    hashes["record"] = row_hash_sql(columns)
    sketches = df.selectExpr(
        *(f"{hash_sql} AS {name}" for name, hash_sql in hashes.items())
    ).selectExpr(
        *(
            f"""struct('{name}' AS column_name, count({name}) AS n_present,
                       hll_sketch_agg({name}, {SKETCH_BITS}) AS sketch) AS {name}"""
            for name in hashes
        )
    )
    # Union each sketch with itself: an unmerged sketch's estimate depends on insertion order, a merged one's does not.
    estimate_sql = "hll_sketch_estimate(hll_union(sketch, sketch)) AS approx_unique"
    return sketches.selectExpr("inline(array(*))").selectExpr(
        "column_name", "n_present", estimate_sql
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], group_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles per column and group from mergeable sketches, with relative rank error <= ``rank_error``."""
    # Merging sketches can add error, so use twice the requested accuracy.
    accuracy = int(2 / rank_error)
    probabilities = ", ".join(map(str, QUARTILES.values()))
    summary_exprs = [
        f"""struct('{name}' AS column_name, count({name}) AS n, double(min({name})) AS min_value,
                   percentile_approx(double({name}), array({probabilities}), {accuracy}) AS quartiles,
                   double(max({name})) AS max_value)"""
        for name in columns
    ]
    profile = df.groupBy(group_col).agg(
        F.expr(f"array({', '.join(summary_exprs)}) AS summaries")
    )
    quartile_exprs = [f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)]
    return profile.selectExpr(group_col, "inline(summaries)").selectExpr(
        "column_name", group_col, "n", "min_value", *quartile_exprs, "max_value"
    )


def class_balance(records: DataFrame, label_col: str) -> DataFrame:
    """Compute class counts and percentages before and after deduplication, from distinct records with ``n_copies``."""
    class_counts = materialize(
        records.groupBy(label_col).agg(
            F.sum("n_copies").alias("n_raw"), F.count("*").alias("n_distinct")
        )
    )

    def percent_of_total(count_col: str) -> Column:
        return F.bround(
            100 * F.col(count_col) / class_counts.agg(F.sum(count_col)).scalar(), 2
        )

    return class_counts.select(
        label_col,
        "n_raw",
        percent_of_total("n_raw").alias("pct_raw"),
        "n_distinct",
        percent_of_total("n_distinct").alias("pct_distinct"),
        F.expr("n_raw / n_distinct AS copies_per_record"),
    )


def rate_by_category(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute a 0/1 label's positive rate for each value of each integer column, and its lift over the overall rate."""
    category_stats = (
        melt(df, columns, [label_col])
        .groupBy("column_name", F.col("value").cast("int").alias("category"))
        .agg(F.count("*").alias("n"), F.sum(label_col).alias("n_churned"))
    )
    category_stats = materialize(
        category_stats.withColumn("churn_rate", F.expr("n_churned / n"))
    )
    overall_rate = category_stats.agg(F.expr("sum(n_churned) / sum(n)")).scalar()
    return category_stats.withColumn("lift", F.try_divide("churn_rate", overall_rate))
