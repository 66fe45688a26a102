"""Numeric expression helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null_sql(expression: str) -> str:
    """Build SQL that replaces NaN and infinite values with null.

    Spark orders NaN above infinity, so a single comparison covers both.
    """
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"


def row_hash_sql(columns: Sequence[str]) -> str:
    """Build SQL that hashes the given columns. Spark's hash skips nulls, so null indicators are hashed as well."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum ``column``, optionally filtered by ``condition``. Return 0 instead of null if there are no values."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, column)), F.lit(0)
    )


def _array_mean_sql(array: str) -> str:
    return f"aggregate(sort_array({array}), 0D, (total, item) -> total + item) / size({array})"


def array_mean(array: str) -> Column:
    """Return the mean of a small array.

    Elements are summed in ascending order, so the floating-point result does not depend on their input order.
    """
    return F.expr(_array_mean_sql(array))


def array_stddev_pop(array: str) -> Column:
    """Return the population standard deviation of a small array."""
    means = f"array_repeat({_array_mean_sql(array)}, size({array}))"
    return F.sqrt(
        array_mean(
            f"zip_with({array}, {means}, (value, mean) -> (value - mean) * (value - mean))"
        )
    )


def position_in(ordered_values: Sequence[str], column: str) -> Column:
    """Return the 1-based position of the column's value in ``ordered_values``, for use as a custom sort key."""
    return F.find_in_set(column, F.lit(",".join(ordered_values)))
