"""Pearson correlations between columns, using pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import REDUNDANCY_THRESHOLD
from holdfast.sources.tables import create_local_table


def compute_correlations(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Return one row per column pair. The correlation is null with fewer than two rows or a constant column."""
    columns = sorted({name for pair in pairs for name in pair})
    indices_sql = ", ".join(
        f"named_struct('i', {columns.index(a)}, 'j', {columns.index(b)})"
        for a, b in pairs
    )
    # One aggregate grouped by pair compiles to a tight loop; one aggregate per pair would not compile at all.
    pair_values_df = (
        df.selectExpr(
            f"array({', '.join(f'double({name})' for name in columns)}) AS cells"
        )
        .selectExpr("cells", f"inline(array({indices_sql}))")
        .selectExpr("i", "j", "cells[i] AS a", "cells[j] AS b")
        .dropna()
    )
    stats_df = pair_values_df.groupBy("i", "j").agg(
        F.count("*").alias("n_pairs"),
        F.expr("min(a) < max(a) AND min(b) < max(b) AS varies"),
        F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS ratio"),
    )
    pairs_df = create_local_table(
        df.sparkSession,
        [(a, b, columns.index(a), columns.index(b)) for a, b in pairs],
        "column_a string, column_b string, i int, j int",
    )
    correlations_df = pairs_df.join(stats_df, ["i", "j"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        "IF(varies, IF(abs(ratio) > 1, sign(ratio), ratio), NULL) AS pearson_corr",
    )
    return correlations_df.withColumn(
        "is_redundant", F.coalesce(F.abs("pearson_corr") > threshold, F.lit(False))
    )


def redundancy_decisions(
    raw_df: DataFrame,
    deduped_df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Flag whether each pair's second column is redundant in ``deduped_df``; ``raw_df`` is used only for reporting."""
    raw_corr_df = compute_correlations(raw_df, pairs).selectExpr(
        "column_a", "column_b", "pearson_corr AS raw_corr"
    )
    return (
        compute_correlations(deduped_df, pairs, threshold)
        .join(raw_corr_df, ["column_a", "column_b"])
        .selectExpr(
            "concat(column_a, '-', column_b) AS pair",
            "raw_corr",
            "pearson_corr AS corr",
            "n_pairs",
            f"double({threshold}) AS threshold",
            "is_redundant AS drop_cost_variable",
            "column_a AS kept",
            "IF(is_redundant, column_b, '') AS dropped_if_applied",
        )
    )
