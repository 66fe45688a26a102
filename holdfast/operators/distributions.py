"""Exact quantiles and moments, computed from value counts.

Spark's exact ``percentile`` collects all distinct values of a group in one task. These operators count the values,
compute distributed running totals over the counts, and derive the quantiles from those totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.running import running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_columns``, ``column_name`` and ``value`` cast to double."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in columns)
    return df.selectExpr(
        *id_columns, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``frequency`` of each value, including null, in each column, grouped by ``keys``."""
    return (
        melt(df, columns, keys)
        .groupBy(*keys, "column_name", "value")
        .agg(F.count("*").alias("frequency"))
    )


def add_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add running totals of ``present`` (non-null rows), ``levels`` (distinct values) and ``mass`` (sum of values)."""
    weighted_df = counts_df.selectExpr(
        "*",
        "IF(value IS NULL, 0, frequency) AS present",
        "int(value IS NOT NULL) AS levels",
        "coalesce(frequency * value, 0) AS mass",
    )
    return running_totals(weighted_df, keys, ["value"], ["present", "levels", "mass"])


def quantile(probability: float) -> Column:
    """Return an aggregate over cumulative counts for the linearly interpolated value at position p(n - 1)."""
    position = f"double({probability}) * (present_total - 1)"
    lower = f"min(IF(present_running > floor({position}), value, NULL))"
    upper = f"min(IF(present_running > ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def moments() -> list[Column]:
    """Return aggregates over cumulative counts: ``n`` (non-null), ``mean`` and ``squares`` (sum of squared deviations).

    Values are first centered on an approximate mean, for numerical stability with values as large as phone numbers.
    """
    approx_mean = "try_divide(mass_total, present_total)"
    sum_dev = f"sum(present * (value - {approx_mean}))"
    sum_sq_dev = f"sum(present * pow(value - {approx_mean}, 2))"
    has_variance = "sum(levels) > 1"
    return [
        F.sum("present").alias("n"),
        F.expr(
            f"IF({has_variance}, max({approx_mean}) + {sum_dev} / sum(present), max(value)) AS mean"
        ),
        F.expr(
            f"IF({has_variance}, abs({sum_sq_dev} - pow({sum_dev}, 2) / sum(present)), 0) AS squares"
        ),
    ]
