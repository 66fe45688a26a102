"""Exact prefix sums within groups of any size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.scratch import materialize_table


def with_prefix_sum(
    df: DataFrame, group_key: Column, order_by: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per ``group_key``, ordered by ``order_by``.

    Rows are range-partitioned, so a large group is spread across many tasks. Each partition computes a local prefix sum
    and adds the group's total from preceding partitions. Null keys form their own group.
    """
    keyed_df = df.withColumns({"_group": group_key, "_amount": amount.cast("long")})
    partitioned_df = keyed_df.repartitionByRange("_group", *order_by)
    partition_key = F.struct("_group", F.spark_partition_id().alias("slice"))
    staged_df = materialize_table(
        partitioned_df.withColumn("_piece", partition_key).drop("_group"), "slices"
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1))

    totals_df = staged_df.groupBy("_piece").agg(F.sum("_amount").alias("_amount"))
    offsets_df = totals_df.select(
        "_piece",
        sum_preceding(
            Window.partitionBy("_piece._group").orderBy("_piece.slice")
        ).alias("_in"),
    )
    local_sums_df = staged_df.withColumn(
        "_own", sum_preceding(Window.partitionBy("_piece").orderBy(*order_by))
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined_df = local_sums_df.join(
        F.broadcast(offsets_df.filter("_in IS NOT NULL")), "_piece", "left"
    )
    return joined_df.select(
        *df.columns, F.expr("coalesce(_in, 0) + coalesce(_own, 0)").alias("before")
    )
