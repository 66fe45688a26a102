"""Decision thresholds: metric sweeps over a threshold grid, threshold selection and guardrail checks."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import ACCURACY_RULE, RECALL_RULE, Guardrails, ThresholdRule
from holdfast.functions.metrics import confusion_metrics
from holdfast.operators.ranking import (
    auc_partial_sums,
    auc_metrics,
    class_counts,
    cumulative_class_counts,
)
from holdfast.sources.tables import create_local_table

RULE_COLUMNS = ("objective", "min_precision", "min_prauc")

STANDARD_RULES = {rule.objective: rule for rule in (ACCURACY_RULE, RECALL_RULE)}


def _threshold_bucket_sql(rules: Mapping[str, ThresholdRule]) -> str:
    """Build a SQL binary search that rounds ``score`` down to the nearest threshold of any rule, or to 0."""

    def build_search(bounds: Sequence[float]) -> str:
        if not (mid := len(bounds) // 2):
            return f"{bounds[0]!r}D"
        return f"IF(score < {bounds[mid]!r}D, {build_search(bounds[:mid])}, {build_search(bounds[mid:])})"

    return build_search(
        sorted(
            {
                0.0,
                *(
                    float(threshold)
                    for rule in rules.values()
                    for threshold in rule.thresholds
                ),
            }
        )
    )


def sweep(
    scored_df: DataFrame,
    keys: Sequence[str],
    *,
    rule_key: str = "objective",
    rules: Mapping[str, ThresholdRule] = STANDARD_RULES,
    with_areas: bool = True,
) -> DataFrame:
    """Compute each group's metrics at every threshold of its ``rule_key`` rule. Groups with no rule are dropped.

    Rows are aggregated once into threshold buckets rather than exploded per threshold. The AUC metrics do not depend
    on the threshold but require sorting the distinct scores; pass ``with_areas=False`` to skip them.
    """
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    bucket = F.expr(_threshold_bucket_sql(rules)).alias("step")
    if with_areas:
        buckets = (
            cumulative_class_counts(scored_df, keys)
            .groupBy(*keys, bucket)
            .agg(*sums, *auc_partial_sums())
        )
        sums += [F.sum(name).alias(name) for name in ("ordered_pairs", "precision_sum")]
    else:
        buckets = scored_df.groupBy(*keys, bucket).agg(*class_counts())
    groups = buckets.groupBy(*keys).agg(
        F.collect_list(F.struct("step", "positives", "negatives")).alias("steps"), *sums
    )

    def thresholds_for_rule(name: str, rule: ThresholdRule) -> Column:
        values = ", ".join(
            f"{threshold!r}D" for threshold in sorted(set(map(float, rule.thresholds)))
        )
        return F.when(F.col(rule_key) == name, F.expr(f"array({values})"))

    def sum_at_or_above_threshold(field: str) -> Column:
        return F.expr(
            f"aggregate(steps, 0L, (total, at) -> total + IF(at.step >= threshold, at.{field}, 0))"
        )

    sweep_df = (
        groups.withColumn(
            "threshold",
            F.explode(F.coalesce(*map(thresholds_for_rule, rules, rules.values()))),
        )
        .withColumns(
            {
                "tp": sum_at_or_above_threshold("positives"),
                "fp": sum_at_or_above_threshold("negatives"),
            }
        )
        .withColumns({"fn": F.expr("positives - tp"), "tn": F.expr("negatives - fp")})
        .withColumns({**confusion_metrics(), **(auc_metrics() if with_areas else {})})
    )
    return sweep_df.drop(
        "steps", "positives", "negatives", "ordered_pairs", "precision_sum"
    )


def sweep_by_rule(
    scored_df: DataFrame, key: str, rules: Mapping[str, ThresholdRule]
) -> DataFrame:
    """Run ``sweep`` with a separate rule for each group, looked up by the ``key`` column."""
    rows = [
        (name, rule.objective, *astuple(rule.guardrails))
        for name, rule in rules.items()
    ]
    schema = f"{key} string, objective string, min_precision double, min_prauc double"
    rules_df = create_local_table(scored_df.sparkSession, rows, schema)
    return sweep(
        scored_df.join(F.broadcast(rules_df), key),
        rules_df.columns,
        rule_key=key,
        rules=rules,
    )


def within_guardrails() -> Column:
    """Check that a sweep row meets its ``min_precision`` and ``min_prauc``. Both apply only to the recall objective."""
    return F.expr(
        "objective != 'recall' OR (coalesce(precision >= min_precision, true) AND coalesce(pr_auc >= min_prauc, true))"
    )


def select_best_rows(
    sweep_df: DataFrame, keys: Sequence[str], qualifies: Column | None = None
) -> DataFrame:
    """Select each group's best sweep row for its objective, breaking ties by lowest threshold.

    Qualifying rows take priority; if there are none, all rows are considered. Adds ``n_qualifying`` and ``n_tied``,
    the number of thresholds tied for the top rank. Expects one row per group and threshold.
    """
    candidates = sweep_df.withColumns(
        {
            "_qualifies": F.lit(True) if qualifies is None else qualifies,
            "_hits": F.expr("IF(objective = 'accuracy', tn + tp, tp)"),
        }
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("_qualifies"), F.desc("_hits")
    )
    group_window = rank_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked_df = candidates.withColumns(
        {
            "n_qualifying": F.count_if("_qualifies").over(group_window).cast("int"),
            "n_tied": F.count("*").over(tie_window).cast("int"),
            "_place": F.rank().over(rank_window),
            "_lowest": F.min("threshold").over(tie_window),
        }
    )
    return ranked_df.filter("_place = 1 AND threshold = _lowest").drop(
        "_qualifies", "_hits", "_place", "_lowest"
    )


def best_thresholds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's best threshold and confusion metrics, given its ``objective`` and guardrails.

    Only an average precision guardrail needs exact scores. Scores in other groups are rounded down to a threshold,
    which preserves the counts and avoids sorting the exact values.
    """
    needs_exact_scores = "objective = 'recall' AND min_prauc IS NOT NULL"
    rounded_df = scored_df.withColumn(
        "score",
        F.expr(
            f"IF({needs_exact_scores}, score, {_threshold_bucket_sql(STANDARD_RULES)})"
        ),
    )
    sweep_df = sweep(rounded_df, [*keys, *RULE_COLUMNS])
    return select_best_rows(sweep_df, keys, within_guardrails()).drop(
        "roc_auc", "pr_auc"
    )


def check_guardrails(metrics: DataFrame, guardrails: Guardrails) -> DataFrame:
    """Add ``violations``, such as ``precision<0.28``, and ``is_valid``. A value equal to its minimum passes."""
    minima = {"precision": guardrails.min_precision, "pr_auc": guardrails.min_prauc}
    checks = [
        F.when(F.col(name) < bound, f"{name}<{bound}")
        for name, bound in minima.items()
        if bound is not None
    ]
    violations = F.array_compact(F.array(*checks).cast("array<string>"))
    return metrics.withColumns(
        {"is_valid": F.size(violations) == 0, "violations": violations}
    )
