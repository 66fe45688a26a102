"""Shared DuckDB SQL fragments: cleaned tables, the model base, and classification metrics."""

from collections.abc import Iterable, Sequence

from holdfast.schema import RECORD, TABLES

RECORD_COLUMNS = ", ".join(RECORD)


def clean_non_finite(table: str) -> str:
    """Build a subquery that replaces the table's NaN and infinite values with null."""
    columns = [
        (
            f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in TABLES[table].items()
    ]
    return f"(SELECT {', '.join(columns)} FROM {table})"


def unpivot(source: str, columns: Sequence[str], id_columns: Iterable[str] = ()) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name``, ``place`` (position) and ``x`` (value)."""
    id_columns_sql = "".join(f"{name}, " for name in id_columns)
    selects = [
        f"SELECT {id_columns_sql}'{name}' AS column_name, {position} AS place, {name}::DOUBLE AS x FROM {source}"
        for position, name in enumerate(columns)
    ]
    return f"({' UNION ALL '.join(selects)})"


def pad_with_null_row(source: str) -> str:
    """Build a subquery that appends an all-null row, so that unpivoting an empty source still yields every column."""
    return f"(FROM {source} UNION ALL BY NAME SELECT NULL AS y)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_metrics(
    source: str, keys: str, prediction: str = "score >= threshold"
) -> str:
    """Build a subquery that computes confusion matrix counts and derived metrics per group."""
    return f"""(
    SELECT *, [tn, fp, fn, tp] AS tn_fp_fn_tp, (tn + tp) / n AS accuracy, {safe_divide("tp", "tp + fn")} AS recall,
           {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM (SELECT {keys}, count(*) AS n,
                 count(*) FILTER (label = 0 AND NOT {prediction}) AS tn, count(*) FILTER (label = 0 AND {prediction}) AS fp,
                 count(*) FILTER (label = 1 AND NOT {prediction}) AS fn, count(*) FILTER (label = 1 AND {prediction}) AS tp
          FROM {source} GROUP BY ALL))"""


def auc_metrics(source: str, keys: str) -> str:
    """Build a subquery that computes ROC AUC (from mid-ranks) and PR AUC (as average precision) per group."""
    return f"""(
    SELECT {keys},
           (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
           coalesce(avg(precision_here) FILTER (label = 1), 0) AS pr_auc
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                 avg(label) OVER falling AS precision_here
          FROM {source}
          WINDOW rising AS (PARTITION BY {keys} ORDER BY score), falling AS (PARTITION BY {keys} ORDER BY score DESC))
    GROUP BY ALL)"""


def sweep(source: str, keys: str) -> str:
    """Build a subquery with all metrics per group and threshold. ``source`` must have the ``churn_models`` columns."""
    steps = "unnest(CASE objective WHEN 'accuracy' THEN range(10, 91) WHEN 'recall' THEN range(5, 71) END)"
    candidates = f"(SELECT * REPLACE ({steps} / 100 AS threshold) FROM {source})"
    return f"""(
    SELECT *, CASE objective WHEN 'accuracy' THEN accuracy ELSE recall END AS metric
    FROM {confusion_metrics(candidates, f"{keys}, objective, min_precision, min_prauc, threshold")}
    JOIN {auc_metrics(source, keys)} USING ({keys}))"""


def best_threshold(table: str, keys: str) -> str:
    """Build a subquery that selects the best threshold row per group from a ``sweep`` result."""
    return f"""(
    SELECT *, count(*) FILTER (qualifies) OVER (PARTITION BY {keys})::INT AS n_qualifying,
           count(*) OVER (PARTITION BY {keys}, metric)::INT AS n_tied
    FROM (SELECT *, objective = 'accuracy' OR ("precision" >= coalesce(min_precision, 0)
                                               AND pr_auc >= coalesce(min_prauc, 0)) AS qualifies FROM {table})
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY qualifies DESC, metric DESC, threshold) = 1)"""


def drift(baseline: str, incoming: str, group_key: str, columns: Sequence[str]) -> str:
    """Build a subquery that measures per-column drift from the baseline for each group of incoming rows."""
    return f"""(
    WITH repeated AS (
        SELECT {", ".join(columns)}, unnest((SELECT list(DISTINCT {group_key}) FROM {incoming})) AS {group_key}
        FROM {baseline}),
    pooled AS (
        SELECT *, true AS is_new FROM {unpivot(incoming, columns, [group_key])}
        UNION ALL SELECT *, false FROM {unpivot("repeated", columns, [group_key])}),
    sides AS (SELECT *, if(is_new, x, NULL) AS fresh, if(is_new, NULL, x) AS usual FROM pooled),
    gaps AS (
        SELECT *, count(fresh) OVER up_to / nullif(count(fresh) OVER whole, 0)
                  - count(usual) OVER up_to / nullif(count(usual) OVER whole, 0) AS gap
        FROM sides
        WINDOW whole AS (PARTITION BY {group_key}, column_name), up_to AS (PARTITION BY {group_key}, column_name ORDER BY x))
    SELECT {group_key}, column_name, count(*) FILTER (is_new) AS n, 1 - count(fresh) / n AS missing_rate,
           (avg(fresh) - avg(usual)) / if(min(usual) = max(usual), 1, stddev_pop(usual)) AS mean_shift,
           max(abs(gap)) AS ks_distance
    FROM gaps GROUP BY {group_key}, column_name)"""


WITH_RECORDS = f"""
WITH raw AS {clean_non_finite("subscribers")},
records AS (SELECT min(row_idx) AS row_idx, {RECORD_COLUMNS}, count(*) AS n_copies FROM raw GROUP BY ALL),
base AS (SELECT * FROM records WHERE y IN (0, 1))"""

WITH_SPLIT = f"""{WITH_RECORDS},
placed AS (SELECT row_idx, min(split_set) AS split_set FROM saved_split WHERE split_set IN ('train_val', 'test')
           GROUP BY row_idx HAVING count(DISTINCT split_set) = 1),
split AS (SELECT * FROM base JOIN placed USING (row_idx)),
training AS (SELECT * FROM split WHERE split_set = 'train_val')"""

WITH_PREDICTIONS = f"""
WITH predictions AS (SELECT * FROM (SELECT DISTINCT * FROM live_scores WHERE score BETWEEN 0 AND 1)
                     JOIN {clean_non_finite("churn_models")} USING (model_id)),
case_labels AS (SELECT case_id, churned AS label FROM churn_outcomes WHERE churned IN (0, 1)
                QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY observed_at DESC, outcome_id DESC) = 1)"""

DISTINCT_UPDATES = f"(SELECT DISTINCT * FROM {clean_non_finite('account_updates')})"
