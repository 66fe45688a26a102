"""DuckDB SQL equivalents of the computations in ``experiments``."""

from holdfast.functions.features import CANDIDATE_FEATURES
from holdfast.operators import sheets
from holdfast.plans.inputs_sql import clean_non_finite
from holdfast.schema import SHEET_METRICS

_METRICS = ", ".join(SHEET_METRICS)

_WITH_DECISIONS = f"""
WITH tested AS (
    SELECT *, list_count([{_METRICS}]) AS filled,
           concat_ws('; ',
               CASE WHEN (objective = 'accuracy' AND acc_ext_mean <= acc_base_mean)
                      OR (objective = 'recall' AND recall_ext_mean <= recall_base_mean) THEN '{sheets.NO_IMPROVEMENT}' END,
               CASE WHEN (objective = 'accuracy' AND recall_base_mean - recall_ext_mean > 0.02)
                      OR (objective = 'recall' AND greatest(precision_base_mean - precision_ext_mean,
                                                            prauc_base_mean - prauc_ext_mean) > 0.02)
                    THEN '{sheets.GUARDRAILS_VIOLATED}' END,
               CASE WHEN primary_std_base <= 0 OR primary_std_ext / primary_std_base > 1.2
                    THEN '{sheets.UNSTABLE}' END) AS failures
    FROM {clean_non_finite("candidate_sheets")}),
decisions AS (
    SELECT *, CASE WHEN objective IS NULL OR filled < 10 THEN ['{sheets.PENDING}', '{sheets.METRICS_MISSING}']
                   WHEN objective NOT IN ('accuracy', 'recall') THEN ['{sheets.PENDING}', '{sheets.UNKNOWN_OBJECTIVE}']
                   WHEN failures = '' THEN ['{sheets.ACCEPT}', '{sheets.ALL_TESTS_PASSED}']
                   ELSE ['{sheets.REJECT}', failures] END AS verdict,
           verdict[1] AS decision, verdict[2] AS reason
    FROM tested)"""

SHEET_DECISIONS = f"""{_WITH_DECISIONS}
SELECT experiment_id, candidate, objective, {_METRICS}, decision, reason FROM decisions"""

SHEET_COMPLETENESS = f"""{_WITH_DECISIONS},
grid AS (SELECT *, unnest(['accuracy', 'recall']) AS objective
         FROM (SELECT experiment_id, unnest({list(CANDIDATE_FEATURES)}) AS candidate FROM experiments))
SELECT *, CASE WHEN n_rows = 0 THEN 'absent' WHEN n_filled = 0 THEN 'blank' WHEN n_filled = 10 THEN 'complete'
               ELSE 'partial' END AS status,
       bool_and(n_filled = 0) OVER (PARTITION BY experiment_id) AS sheet_is_blank
FROM (SELECT experiment_id, candidate, objective, count(filled) AS n_rows, coalesce(max(filled), 0)::INT AS n_filled
      FROM grid LEFT JOIN tested USING (experiment_id, candidate, objective) GROUP BY ALL)"""

DECISION_COUNTS = f"""{_WITH_DECISIONS}
SELECT experiment_id, objective, decision, count(candidate) AS n_candidates
FROM decisions WHERE objective IS NOT NULL GROUP BY ALL"""

DECISION_DELTAS = f"""{_WITH_DECISIONS}
SELECT experiment_id, candidate, objective, decision, acc_ext_mean - acc_base_mean AS delta_acc,
       recall_ext_mean - recall_base_mean AS delta_recall, precision_ext_mean - precision_base_mean AS delta_precision,
       prauc_ext_mean - prauc_base_mean AS delta_prauc
FROM decisions"""


def _accepted_candidates_sql(condition: str) -> str:
    predicate = (
        f"decision = '{sheets.ACCEPT}' AND candidate IS NOT NULL AND {condition}"
    )
    return f"coalesce(list(DISTINCT candidate ORDER BY candidate) FILTER ({predicate}), [])"


ACCEPTED_FEATURES = f"""{_WITH_DECISIONS}
SELECT experiment_id, {_accepted_candidates_sql("objective = 'accuracy'")} AS accuracy_features,
       {_accepted_candidates_sql("objective = 'recall'")} AS recall_features, {_accepted_candidates_sql("true")} AS all_features
FROM decisions GROUP BY experiment_id"""

_WITH_TRIALS = """
WITH complete AS (
    SELECT * REPLACE (CASE WHEN isfinite(oof_precision) THEN oof_precision END AS oof_precision),
           round(list_avg(fold_scores), 9) AS cv_mean, list_stddev_pop(fold_scores) AS cv_std
    FROM search_trials WHERE len(fold_scores) = 5 AND len([s FOR s IN fold_scores IF isfinite(s)]) = 5),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY experiment_id, objective, family ORDER BY cv_mean DESC, trial_id) AS in_family,
        row_number() OVER (PARTITION BY experiment_id, objective ORDER BY cv_mean DESC, trial_id) AS overall
    FROM complete)"""

SEARCH_LEADERBOARD = f"""{_WITH_TRIALS}
SELECT trial_id, experiment_id, objective, family, cv_mean, cv_std, in_family::INT AS family_rank,
       overall::INT AS overall_rank
FROM ranked"""

HYPERPARAMETER_SUMMARY = f"""{_WITH_TRIALS}
SELECT objective, family, param.name AS param_name, param.setting AS setting, count(*) AS n_trials,
       count(*) FILTER (in_family = 1) AS n_chosen, avg(cv_mean) AS mean_cv, max(cv_mean) AS best_cv
FROM (SELECT DISTINCT trial_id, objective, family, cv_mean, in_family, unnest(params) AS param FROM ranked)
WHERE param.name IS NOT NULL GROUP BY ALL"""

MODEL_ADOPTION = f"""{_WITH_TRIALS},
winners AS (FROM ranked WHERE in_family = 1 AND objective IN ('accuracy', 'recall')),
contests AS (
    SELECT experiment_id, objective, mlp.trial_id AS baseline_trial_id, mlp.cv_mean AS baseline_mean,
           CASE WHEN rf.trial_id IS NULL OR et.cv_mean > rf.cv_mean THEN et.trial_id
                WHEN objective = 'recall' AND abs(et.cv_mean - rf.cv_mean) <= 1e-8 + 1e-5 * abs(rf.cv_mean)
                     AND et.oof_precision > rf.oof_precision THEN et.trial_id
                ELSE rf.trial_id END AS challenger_trial_id
    FROM (FROM winners WHERE family = 'mlp') mlp
    FULL JOIN (FROM winners WHERE family = 'rf') rf USING (experiment_id, objective)
    FULL JOIN (FROM winners WHERE family = 'et') et USING (experiment_id, objective))
SELECT c.experiment_id, c.objective, baseline_trial_id, challenger_trial_id,
       challenger_trial_id IS NOT NULL AND (baseline_trial_id IS NULL OR coalesce(
           if(c.objective = 'accuracy', cv_mean > baseline_mean, cv_mean >= baseline_mean AND oof_precision >= 0.28),
           false)) AS adopted,
       if(adopted, challenger_trial_id, baseline_trial_id) AS chosen_trial_id
FROM contests c LEFT JOIN winners ON trial_id = challenger_trial_id"""
