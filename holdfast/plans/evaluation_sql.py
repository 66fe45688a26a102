"""DuckDB SQL equivalents of the exact computations in ``evaluation``."""

from holdfast.plans.inputs_sql import (
    auc_metrics,
    best_threshold,
    clean_non_finite,
    confusion_metrics,
    safe_divide,
    sweep,
)

_WITH_SCORES = f"""
WITH usable AS (
    FROM validation_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND split_set IN ('train_val', 'test')),
registered AS (FROM usable JOIN {clean_non_finite("churn_models")} USING (model_id)),
out_of_fold AS (FROM registered WHERE split_set = 'train_val'),
held_out AS (FROM registered WHERE split_set = 'test'),
swept AS {sweep("out_of_fold", "model_id")},
chosen AS {best_threshold("swept", "model_id")}"""

METRICS_AT_THRESHOLD = f"""{_WITH_SCORES}
SELECT model_id, split_set, threshold, n, accuracy, recall, "precision", f1, tn_fp_fn_tp
FROM {confusion_metrics("registered", "model_id, split_set, threshold")}"""

RANKING_METRICS = f"""{_WITH_SCORES}
SELECT model_id, split_set, count(*) AS n, sum(label)::BIGINT AS n_positive, count(DISTINCT score) AS n_scores,
       roc_auc, pr_auc
FROM usable JOIN {auc_metrics("usable", "model_id, split_set")} USING (model_id, split_set) GROUP BY ALL"""

CURVE_POINTS = f"""{_WITH_SCORES}
SELECT DISTINCT model_id, score, (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
       avg(label) OVER above AS "precision", {safe_divide("sum(label) OVER above", "sum(label) OVER model")} AS recall,
       {safe_divide("sum(1 - label) OVER above", "sum(1 - label) OVER model")} AS false_positive_rate
FROM usable WHERE split_set = 'train_val'
WINDOW model AS (PARTITION BY model_id), above AS (PARTITION BY model_id ORDER BY score DESC)"""

THRESHOLD_SWEEP = f"""{_WITH_SCORES}
SELECT model_id, threshold, accuracy, recall, "precision", f1, roc_auc, pr_auc, tn_fp_fn_tp FROM swept"""

ACCURACY_THRESHOLDS = f"""{_WITH_SCORES}
SELECT model_id, threshold, n_tied, accuracy, recall, "precision", f1 FROM chosen WHERE objective = 'accuracy'"""

RECALL_THRESHOLDS = f"""{_WITH_SCORES}
SELECT model_id, threshold, NOT qualifies AS used_fallback, recall, "precision", pr_auc, fp AS false_positives
FROM chosen WHERE objective = 'recall'"""

GUARDRAIL_VIOLATIONS = f"""{_WITH_SCORES}
SELECT model_id, "precision", pr_auc, "precision" >= 0.28 AND pr_auc >= 0.35 AS is_valid,
       if("precision" < 0.28, ['precision<0.28'], []) || if(pr_auc < 0.35, ['pr_auc<0.35'], []) AS violations
FROM {confusion_metrics("held_out", "model_id")} JOIN {auc_metrics("held_out", "model_id")} USING (model_id)"""

GUARDRAIL_SENSITIVITY = f"""{_WITH_SCORES},
varied AS (
    SELECT * REPLACE (unnest([0.28, 0.45, 0.25]::DOUBLE[]) AS min_precision,
                      unnest([0.35, 0.5, 0.8]::DOUBLE[]) AS min_prauc)
    FROM swept WHERE objective = 'recall')
SELECT model_id, min_precision, min_prauc, n_qualifying, threshold, recall, "precision", fp AS false_positives,
       fn AS false_negatives
FROM {best_threshold("varied", "model_id, min_precision, min_prauc")}"""

FOLD_SUMMARY = f"""{_WITH_SCORES},
folded AS (FROM usable WHERE split_set = 'train_val' AND fold IS NOT NULL)
SELECT model_id, count(*)::INT AS n_folds, avg(accuracy) AS acc_mean, avg(recall) AS recall_mean,
       avg("precision") AS precision_mean, avg(pr_auc) AS prauc_mean, stddev_samp(accuracy) AS acc_std,
       stddev_samp(recall) AS recall_std
FROM {confusion_metrics("folded", "model_id, fold", "score > 0.5")}
JOIN {auc_metrics("folded", "model_id, fold")} USING (model_id, fold) GROUP BY model_id"""

LOCKED_TEST_COMPARISON = f"""{_WITH_SCORES},
cut AS (SELECT model_id, model_name, chosen.threshold, label, score FROM held_out JOIN chosen USING (model_id))
SELECT model_id, model_name AS model, threshold, accuracy, recall, "precision", f1, roc_auc, pr_auc, tn_fp_fn_tp
FROM {confusion_metrics("cut", "model_id, model_name, threshold")} JOIN {auc_metrics("cut", "model_id")} USING (model_id)"""

RERUN_DIFFERENCES = """
WITH pairs AS (SELECT model_id, rerun_of AS original_id FROM churn_models WHERE rerun_of IS NOT NULL),
best AS (SELECT model_id, sample_id, max(score) AS score FROM validation_scores
         WHERE score BETWEEN 0 AND 1 GROUP BY ALL),
reruns AS (SELECT model_id, sample_id, score AS a FROM pairs JOIN best USING (model_id)),
originals AS (SELECT pairs.model_id, sample_id, score AS b FROM pairs JOIN best ON best.model_id = original_id)
SELECT model_id, original_id, count(a + b) AS n_shared, count(b) - count(a + b) AS n_only_original,
       count(a) - count(a + b) AS n_only_rerun, count(*) FILTER (abs(a - b) > 1e-8) AS n_different,
       max(abs(a - b)) AS max_abs_diff,
       n_shared > 0 AND n_only_original = 0 AND n_only_rerun = 0 AND n_different = 0 AS is_reproduced
FROM pairs LEFT JOIN (FROM reruns FULL JOIN originals USING (model_id, sample_id)) USING (model_id)
GROUP BY model_id, original_id"""
