"""Binary classification metrics per group: confusion metrics, ROC AUC and average precision.

Input rows have a 0/1 ``label`` and a ``score``. MLlib's evaluator handles one group at a time and interpolates the
precision-recall curve; these operators handle any number of groups of any size, without interpolation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.metrics import (
    DEFAULT_PREDICTION_SQL,
    confusion_counts,
    confusion_metrics,
)
from holdfast.functions.numbers import safe_divide
from holdfast.operators.running import running_totals
from holdfast.operators.score_runs import slice_sums
from holdfast.sources.storage import broadcast_if_small

# The quantile sketch for approximate AUC splits a group's positives into 2 ** SKETCH_DEPTH equal-frequency buckets.
SKETCH_DEPTH = 11
SKETCH_ACCURACY = 10_000
MAX_BROADCAST_SKETCHES = 2_000  # 16 kB per sketch


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1]."""
    return scores.filter("label IN (0, 1) AND score >= 0 AND score <= 1")


def class_counts() -> list[Column]:
    return [F.expr("sum(label) AS positives"), F.expr("sum(1 - label) AS negatives")]


def cumulative_class_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and score, with running totals in descending score order."""
    counts = scores.groupBy(*keys, "score").agg(*class_counts())
    return running_totals(counts, keys, [F.desc("score")], ["positives", "negatives"])


def auc_partial_sums() -> list[Column]:
    """Return additive aggregates over cumulative class counts, to be normalised by ``auc_metrics``."""
    return [
        F.expr("sum(negatives * (positives_running - positives / 2)) AS ordered_pairs"),
        F.expr(
            "sum(positives * (positives_running / (positives_running + negatives_running))) AS precision_sum"
        ),
    ]


def auc_metrics(
    positives: str = "tp + fn", negatives: str = "tn + fp"
) -> dict[str, Column]:
    """Return ROC AUC (ties count half; null with one class) and average precision (0 without positives)."""
    return {
        "roc_auc": F.expr(
            f"try_divide(ordered_pairs, double({positives}) * ({negatives}))"
        ),
        "pr_auc": safe_divide("precision_sum", F.expr(positives)),
    }


def confusion(scores: DataFrame, keys: Sequence[str], prediction_sql: str) -> DataFrame:
    """Compute confusion counts and metrics per group, predicting 1 where ``prediction_sql`` is true."""
    return (
        scores.groupBy(*keys)
        .agg(*confusion_counts(prediction_sql))
        .withColumns(confusion_metrics())
    )


def evaluate(
    scores: DataFrame,
    keys: Sequence[str],
    prediction_sql: str = DEFAULT_PREDICTION_SQL,
    *,
    packed: bool = False,
) -> DataFrame:
    """Compute the ``confusion`` columns, exact ROC AUC, average precision and ``n_scores`` per group.

    ``prediction_sql`` may reference the score and the keys. ``packed`` computes the same result from sorted runs of
    scores, which is faster for large groups of mostly distinct scores but requires non-null labels and scores.
    """
    if packed:
        partials = slice_sums(scores, keys, prediction_sql)
        aggs = [F.sum(name).alias(name) for name in partials.columns[len(keys) :]]
    else:
        partials = cumulative_class_counts(scores, keys)
        aggs = [
            *confusion_counts(prediction_sql, "positives", "negatives"),
            *auc_partial_sums(),
            F.count("*").alias("n_scores"),
        ]
    metrics = (
        partials.groupBy(*keys)
        .agg(*aggs)
        .withColumns({**confusion_metrics(), **auc_metrics()})
    )
    return metrics.drop("ordered_pairs", "precision_sum")


def curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct score."""
    points = cumulative_class_counts(scores, keys).withColumnsRenamed(
        {"positives_running": "tp", "negatives_running": "fp"}
    )
    return points.select(
        *keys,
        "score",
        "tp",
        "fp",
        F.expr("tp / (tp + fp) AS precision"),
        safe_divide("tp", "positives_total").alias("recall"),
        safe_divide("fp", "negatives_total").alias("false_positive_rate"),
    )


def summarize_folds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute unweighted means of accuracy, recall, precision and average precision across folds.

    Also reports the sample standard deviations of accuracy and recall. The means use decimal arithmetic so that they
    are independent of fold order and floating-point error cannot decide a later comparison between them.
    """
    metrics_by_prefix = {
        "acc": "accuracy",
        "recall": "recall",
        "precision": "precision",
        "prauc": "pr_auc",
    }
    return (
        evaluate(scores, [*keys, "fold"])
        .groupBy(*keys)
        .agg(
            F.expr("int(count(*)) AS n_folds"),
            *(
                F.expr(
                    f"double(round(avg(CAST({metric} AS decimal(20, 18))), 14)) AS {prefix}_mean"
                )
                for prefix, metric in metrics_by_prefix.items()
            ),
            F.expr("round(stddev_samp(accuracy), 14) AS acc_std"),
            F.expr("round(stddev_samp(recall), 14) AS recall_std"),
        )
    )


def estimate_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC and average precision to within 0.005, in two scans and without sorting the scores.

    Bin edges come from a quantile sketch of each group's positives. Each edge gets its own bin, so ties stay exact,
    and the interval between two edges holds under 0.07% of the positives regardless of the score distribution. Only
    the ordering within those intervals is lost.
    """
    n_buckets = 2**SKETCH_DEPTH
    probabilities = ", ".join(f"{i / n_buckets}D" for i in range(1, n_buckets))
    sketch = F.expr(
        f"percentile_approx(IF(label = 1, score, NULL), array({probabilities}), {SKETCH_ACCURACY})"
    )
    edges = broadcast_if_small(
        scores.groupBy(*keys).agg(sketch.alias("edges")), MAX_BROADCAST_SKETCHES
    )

    indexed = scores.join(edges, list(keys)).withColumn("below", F.lit(0))
    for power in reversed(
        range(SKETCH_DEPTH)
    ):  # binary search for the number of edges below the score
        step = 2**power
        indexed = indexed.withColumn(
            "below",
            F.expr(f"IF(edges[below + {step - 1}] < score, below + {step}, below)"),
        )
    bins = indexed.groupBy(
        *keys, F.expr("2 * below + int(get(edges, below) <=> score) AS bin")
    ).agg(*class_counts())

    window = Window.partitionBy(*keys).orderBy(F.desc("bin"))
    running_df = bins.withColumns(
        {
            f"{name}_running": F.sum(name).over(window)
            for name in ("positives", "negatives")
        }
    )
    sums = running_df.groupBy(*keys).agg(
        F.expr("sum(positives + negatives) AS n"),
        F.sum("positives").alias("n_positive"),
        *auc_partial_sums(),
    )
    estimates = auc_metrics("n_positive", "n - n_positive")
    return sums.select(
        *keys,
        "n",
        "n_positive",
        *(auc.alias(f"approx_{name}") for name, auc in estimates.items()),
    )
