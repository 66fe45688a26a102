"""Exact running totals and ranks over groups of any size.

A standard window processes each group in a single task. Here rows are range-partitioned by group and sort keys, so a
large group spans many tasks and each partition only needs the totals of the preceding partitions as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.sources.storage import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_running`` (inclusive cumulative sum) and ``<column>_total`` (group total) for each value column.

    ``order_by`` must be unique within a group, and values must not be null. Null keys are grouped like any other key.
    """
    # Materialize because the result is read twice and both reads must see the same partition boundaries.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct(*keys, "_slice").alias("_piece")

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned_df.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    offsets = subtotals.select(
        join_key,
        F.count("*").over(full_group_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_earlier")
            for name in value_columns
        ),
        *(
            F.sum(name).over(full_group_window).alias(f"_{name}_group")
            for name in value_columns
        ),
    ).filter("_pieces > 1")

    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Use one task per range partition. Hash partitioning would give some tasks several ranges and others none.
    local_sums = partitioned_df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), "_slice"
    ).select(
        "*",
        join_key,
        *(
            F.sum(name).over(running_window).alias(f"_{name}_so_far")
            for name in value_columns
        ),
        *(
            F.sum(name).over(full_local_window).alias(f"_{name}_piece")
            for name in value_columns
        ),
    )
    # Only a partition's first and last groups can cross its boundaries, so at most two rows each are broadcast.
    return local_sums.join(F.broadcast(offsets), "_piece", "left").selectExpr(
        *df.columns,
        *(
            f"coalesce(_{name}_earlier, 0) + _{name}_so_far AS {name}_running"
            for name in value_columns
        ),
        *(
            f"coalesce(_{name}_group, _{name}_piece) AS {name}_total"
            for name in value_columns
        ),
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    numbered_df = running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return numbered_df.selectExpr(*df.columns, f"_row_running AS {output_col}")
