"""Classification metric expressions over a 0/1 ``label``, a ``score`` and the confusion matrix counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
REPORTED_METRICS = (
    "accuracy",
    "recall",
    "precision",
    "f1",
    "roc_auc",
    "pr_auc",
    "tn_fp_fn_tp",
)

# Churn prediction conditions for a tuned threshold and for the classifier's default threshold.
THRESHOLD_PREDICTION_SQL = "score >= threshold"
DEFAULT_PREDICTION_SQL = "score > 0.5D"

OBJECTIVE_METRIC_SQL = "IF(objective = 'accuracy', accuracy, recall)"


def confusion_counts(
    prediction: str, positives: str = "label", negatives: str = "1 - label"
) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``.

    All arguments are SQL expressions. ``positives`` and ``negatives`` are per-row class counts, so the input may be
    pre-aggregated.
    """
    return [
        F.expr(f"sum(IF({prediction}, 0, {negatives})) AS tn"),
        F.expr(f"sum(IF({prediction}, {negatives}, 0)) AS fp"),
        F.expr(f"sum(IF({prediction}, 0, {positives})) AS fn"),
        F.expr(f"sum(IF({prediction}, {positives}, 0)) AS tp"),
    ]


def confusion_metrics() -> dict[str, Column]:
    """Return metrics derived from the confusion matrix, with class 1 as positive. A zero denominator yields 0."""
    ratios = {
        "accuracy": ("tn + tp", "tn + fp + fn + tp"),
        "recall": ("tp", "tp + fn"),
        "precision": ("tp", "tp + fp"),
        "f1": ("2 * tp", "2 * tp + fp + fn"),
    }
    return {
        "n": F.expr("tn + fp + fn + tp"),
        **{
            name: F.expr(f"coalesce(try_divide({num}, {denom}), 0)")
            for name, (num, denom) in ratios.items()
        },
        "tn_fp_fn_tp": F.array(*CONFUSION_COLUMNS),
    }
