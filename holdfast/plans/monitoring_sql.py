"""DuckDB SQL equivalents of the ``monitoring`` jobs."""

from holdfast.plans import inputs_sql
from holdfast.plans.inputs_sql import (
    WITH_PREDICTIONS,
    auc_metrics,
    best_threshold,
    confusion_metrics,
    safe_divide,
    sweep,
)
from holdfast.schema import NUMERIC

SUPPORT_COVERAGE = f"""{WITH_PREDICTIONS},
cases AS (
    SELECT case_id, date_trunc('month', min(scored_at))::DATE AS month_start,
           list(objective) FILTER (score >= threshold) AS flagged_for
    FROM predictions GROUP BY case_id),
tiers AS (
    SELECT month_start, CASE WHEN list_contains(flagged_for, 'accuracy') THEN 'main'
                             WHEN list_contains(flagged_for, 'recall') THEN 'support' ELSE 'none' END AS tier,
           count(*) AS n_cases, count(label) AS n_labelled, count(*) FILTER (label = 1) AS n_churned
    FROM cases LEFT JOIN case_labels USING (case_id) GROUP BY ALL)
SELECT *, {safe_divide("n_churned", "n_labelled")} AS "precision",
       {safe_divide("n_churned", "sum(n_churned) OVER (PARTITION BY month_start)")} AS share_of_churners
FROM tiers"""

BLEND_RANKING = f"""{WITH_PREDICTIONS},
latest AS (
    FROM predictions QUALIFY row_number() OVER (PARTITION BY case_id, objective ORDER BY prediction_id DESC) = 1),
variants AS (
    SELECT label, unnest(['main', 'support', 'blend']) AS variant,
           unnest([a.score, r.score, (a.score + r.score) / 2]) AS score
    FROM (FROM latest WHERE objective = 'accuracy') a JOIN (FROM latest WHERE objective = 'recall') r USING (case_id)
    JOIN case_labels USING (case_id))
SELECT variant, (SELECT count(*) // 3 FROM variants) AS n, roc_auc, pr_auc FROM {auc_metrics("variants", "variant")}"""

STATE_PERFORMANCE = f"""{WITH_PREDICTIONS},
labelled AS (FROM predictions JOIN case_labels USING (case_id))
SELECT c.model_id, c.state_code, n, accuracy, recall, "precision", f1, roc_auc, pr_auc
FROM {confusion_metrics("labelled", "model_id, state_code")} c JOIN {auc_metrics("labelled", "model_id, state_code")} a
  ON c.model_id = a.model_id AND c.state_code IS NOT DISTINCT FROM a.state_code"""

MONTHLY_THRESHOLDS = f"""{WITH_PREDICTIONS},
labelled AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM predictions JOIN case_labels USING (case_id)),
swept AS {sweep("labelled", "model_id, month_start")}
SELECT model_id, month_start, best.n, best.threshold AS new_threshold,
       if(objective = 'accuracy', in_use.accuracy, in_use.recall) AS current_metric, metric AS new_metric,
       best."precision" AS new_precision
FROM {best_threshold("swept", "model_id, month_start")} best
JOIN {confusion_metrics("labelled", "model_id, month_start")} in_use USING (model_id, month_start)"""

FEATURE_DRIFT = f"""{inputs_sql.WITH_RECORDS},
updates AS (SELECT *, date_trunc('month', updated_at)::DATE AS month_start FROM {inputs_sql.DISTINCT_UPDATES})
SELECT * RENAME (n AS n_updates) FROM {inputs_sql.drift("base", "updates", "month_start", NUMERIC)}"""
