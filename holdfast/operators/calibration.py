"""Isotonic calibration: the non-decreasing mapping from scores to probabilities that minimizes squared error.

MLlib fits one mapping at a time. This module fits all groups together and exactly by running pool adjacent violators
(PAVA) within each score range partition, then again over the remaining pools, whose count is O(n^(2/3)).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.sources.storage import broadcast_if_small

# Number of equal-width bins over [0, 1]. The bin is a join key for matching scores to calibration segments.
N_CELLS = 1024


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools (low, high, positives, n) until their positive rates are strictly increasing."""
    pools = pools.sort_by("low")
    merged: list[tuple[int, int, int]] = []
    for start, (positives, n) in enumerate(
        zip(pools["positives"].to_pylist(), pools["n"].to_pylist(), strict=True)
    ):
        while merged and merged[-1][1] * n >= positives * merged[-1][2]:
            start, prev_positives, prev_n = merged.pop()
            positives = positives + prev_positives
            n = n + prev_n
        merged.append((start, positives, n))
    starts, positives, n = np.array(merged).T.copy()
    updates = {
        "high": pools["high"].take(np.append(starts[1:], pools.num_rows) - 1),
        "positives": positives,
        "n": n,
    }
    return pa.table(
        {name: pools[name].take(starts) for name in pools.column_names} | updates
    )


def fit_isotonic(scored_df: DataFrame, key: str) -> DataFrame:
    """Fit each group's calibration from ``score`` and a 0/1 ``label``, returning knots (key, score, probability)."""
    points_df = scored_df.groupBy(key, F.col("score").alias("low")).agg(
        F.expr("sum(label) positives"), F.expr("count(*) n")
    )
    partitioned_df = points_df.repartitionByRange(key, "low").withColumns(
        {"high": F.col("low"), "slice": F.spark_partition_id()}
    )
    pools_df = partitioned_df.groupBy(key, "slice").applyInArrow(
        _pool_adjacent_violators, partitioned_df.schema.toNullable()
    )
    pools_df = pools_df.groupBy(key).applyInArrow(
        _pool_adjacent_violators, pools_df.schema
    )
    return pools_df.selectExpr(
        key,
        "explode(array_distinct(array(low, high))) AS score",
        "positives / n AS probability",
    )


def with_calibrated(scored_df: DataFrame, knots_df: DataFrame, key: str) -> DataFrame:
    """Add ``calibrated`` by linear interpolation, clamped at the outer knots. Groups without knots are dropped."""
    window = Window.partitionBy(key).orderBy("score")
    knots_df = knots_df.withColumns(
        {f"next_{name}": F.lead(name).over(window) for name in ("score", "probability")}
    )
    knot_segments_df = knots_df.selectExpr(
        key,
        "score AS low",
        "coalesce(next_score, 2) AS high",
        "probability",
        "coalesce(next_probability - probability, 0) AS rise",
    )
    lower_tail_df = knots_df.groupBy(key).agg(
        F.lit(0.0), F.min("score"), F.min("probability"), F.lit(0.0)
    )
    bins_sql = f"explode(sequence(floor(low * {N_CELLS}), floor(least(high, 1) * {N_CELLS}))) AS cell"
    segments_df = broadcast_if_small(
        knot_segments_df.union(lower_tail_df).selectExpr("*", bins_sql)
    )
    joined_df = scored_df.withColumn("cell", F.floor(F.col("score") * N_CELLS)).join(
        segments_df, [key, "cell"]
    )
    calibrated_sql = "probability + rise * ((score - low) / (high - low)) AS calibrated"
    return joined_df.filter("low <= score AND score < high").selectExpr(
        *scored_df.columns, calibrated_sql
    )
