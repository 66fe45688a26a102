"""Per-column distribution drift between incoming samples and a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.distributions import add_cumulative_counts, value_counts
from holdfast.operators.running import running_totals
from holdfast.sources.storage import materialize


def _align_with_baseline(counts_df: DataFrame, sample_col: str) -> DataFrame:
    """Return one row per column and value, with its ``base`` frequency, running totals and frequencies in ``samples``.

    The baseline is sorted once, together with the values of all samples, rather than replicated per sample.
    """
    values_df = counts_df.groupBy("column_name", "value").agg(
        F.expr(
            f"sum(IF({sample_col} IS NULL AND value IS NOT NULL, frequency, 0)) AS base"
        ),
        F.expr(
            f"collect_list(struct({sample_col}, frequency)) FILTER (WHERE {sample_col} IS NOT NULL) AS samples"
        ),
    )
    weighted_df = values_df.withColumn("base_mass", F.expr("coalesce(base * value, 0)"))
    return running_totals(
        weighted_df, ["column_name"], ["value"], ["base", "base_mass"]
    )


def measure_drift(
    baseline_df: DataFrame,
    incoming_df: DataFrame,
    sample_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compute the null rate, standardised mean shift and exact Kolmogorov-Smirnov distance per sample and column.

    ``sample_col`` must be a non-null, low-cardinality column of ``incoming_df``, such as the month.
    """
    combined_df = baseline_df.select(*columns).unionByName(
        incoming_df.select(sample_col, *columns), allowMissingColumns=True
    )
    aligned_df = materialize(
        _align_with_baseline(
            value_counts(combined_df, columns, [sample_col]), sample_col
        )
    )

    mean_sql = "try_divide(base_mass_total, base_total)"
    stddev_sql = f"IF(count(*) > 1, sqrt(sum(base * pow(value - {mean_sql}, 2)) / sum(base)), 1) AS scale"
    scales_df = (
        aligned_df.filter("base > 0").groupBy("column_name").agg(F.expr(stddev_sql))
    )

    # The maximum difference between the two empirical CDFs occurs at a sample value or just below one.
    cdf_diff_at = "try_divide(present_running, present_total) - try_divide(base_running, base_total)"
    cdf_diff_below = "try_divide(present_running - present, present_total) - try_divide(base_running - base, base_total)"
    sample_counts_df = aligned_df.selectExpr(
        "column_name",
        "value",
        "base",
        "base_running",
        "base_total",
        f"{mean_sql} AS center",
        "inline(samples)",
    )
    metrics_df = (
        add_cumulative_counts(sample_counts_df, [sample_col, "column_name"])
        .groupBy(sample_col, "column_name")
        .agg(
            F.sum("frequency").alias("n"),
            F.expr("sum(frequency - present) / sum(frequency) AS missing_rate"),
            F.expr(
                "try_divide(sum(present * (value - center)), sum(present)) AS shift"
            ),
            F.expr(
                f"max(greatest(abs({cdf_diff_at}), abs({cdf_diff_below}))) AS ks_distance"
            ),
        )
    )
    return metrics_df.join(scales_df, "column_name", "left").selectExpr(
        sample_col,
        "column_name",
        "n",
        "missing_rate",
        "try_divide(shift, scale) AS mean_shift",
        "ks_distance",
    )
