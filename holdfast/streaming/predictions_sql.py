"""DuckDB reference queries for the results of the ``predictions`` jobs, once all input has been processed."""

from holdfast.plans.inputs_sql import WITH_PREDICTIONS, confusion_metrics

MATCHED_OUTCOMES = """
SELECT DISTINCT prediction_id, outcome_id, case_id, model_id, score, churned,
       ((epoch_us(observed_at) - epoch_us(scored_at)) // 86400000000)::INT AS lag_days
FROM live_scores JOIN churn_outcomes USING (case_id)
WHERE score BETWEEN 0 AND 1 AND churned IN (0, 1) AND observed_at BETWEEN scored_at AND scored_at + INTERVAL 60 DAYS"""

WEEKLY_PERFORMANCE = f"""{WITH_PREDICTIONS},
weekly AS (
    SELECT *, date_trunc('week', scored_at)::DATE AS week_start FROM predictions LEFT JOIN case_labels USING (case_id))
SELECT model_id, week_start, n AS n_predictions, tn, fp, fn, tp, (tn + tp) / n_labelled AS accuracy,
       if(n_labelled > 0, recall, NULL) AS recall, if(n_labelled > 0, "precision", NULL) AS "precision"
FROM (SELECT *, nullif(tn + fp + fn + tp, 0) AS n_labelled FROM {confusion_metrics("weekly", "model_id, week_start")})"""

ALERT_VOLUME = f"""{WITH_PREDICTIONS}
SELECT model_id, window_start, count(*) AS n_predictions, count(*) FILTER (score >= threshold) AS n_flagged,
       n_flagged / n_predictions AS flag_rate, avg(score) AS mean_score
FROM (SELECT *, scored_at::DATE - unnest(range(7))::INT AS window_start FROM predictions)
GROUP BY model_id, window_start"""
