"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.scratch import materialize_table, materialize_lookup


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize_lookup(
        edges_df.groupBy("high").agg(F.min("low").alias("lowest")), "lowest-neighbours"
    )


def connected_components(df: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in the edge list ``df`` (node, other).

    The root is the smallest node in its component. The algorithm takes a roughly logarithmic number of joins and
    aggregations, and no task collects a whole component or a node's adjacency list.
    """
    oriented_df = df.filter("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges_df = materialize_table(oriented_df.distinct(), "edges")
    while not _is_star_forest(edges_df):
        large_star_df = edges_df.join(
            _find_min_neighbours(edges_df).withColumnRenamed("high", "low"),
            "low",
            "left",
        )
        edges_df = materialize_table(
            large_star_df.selectExpr("high", "coalesce(lowest, low) AS low"), "edges"
        )
        small_star_df = edges_df.join(
            _find_min_neighbours(edges_df), "high"
        ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        edges_df = materialize_table(small_star_df.distinct(), "edges")
    return edges_df.selectExpr("high AS node", "low AS root")
