"""DuckDB SQL queries that reproduce the exact results of ``preparation``."""

from holdfast.functions.features import CANDIDATE_FEATURES
from holdfast.plans.inputs_sql import (
    DISTINCT_UPDATES,
    RECORD_COLUMNS,
    WITH_RECORDS,
    WITH_SPLIT,
    unpivot,
    drift,
)
from holdfast.schema import NOMINAL, NUMERIC, PREDICTORS

_PREDICTORS = ", ".join(PREDICTORS)

_DERIVED_FEATURES_SUBQUERY = """(
    SELECT *, v8 + v11 + v14 + v17 AS total_minutes, v9::BIGINT + v12 + v15 + v18 AS total_calls,
           CASE WHEN total_calls > 0 THEN total_minutes / total_calls END AS minutes_per_call,
           CASE WHEN total_minutes > 0 THEN v17 / total_minutes ELSE 0 END AS international_share_minutes,
           CASE WHEN v2 IS NOT NULL THEN ln(1.0 + greatest(v2, 0)) END AS log1p_v2,
           CASE WHEN total_minutes IS NOT NULL THEN ln(1 + greatest(total_minutes, 0)) END AS log1p_total_minutes,
           v20 AS customer_service_intensity
    FROM records)"""

MODEL_BASE = f"{WITH_RECORDS} SELECT row_idx, {_PREDICTORS}, y FROM records"

DERIVED_FEATURES = f"{WITH_RECORDS} SELECT row_idx, y, {', '.join(CANDIDATE_FEATURES)} FROM {_DERIVED_FEATURES_SUBQUERY}"

MODEL_READY_ROWS = f"""{WITH_SPLIT}
SELECT row_idx, split_set, {_PREDICTORS}, international_share_minutes, log1p_total_minutes, minutes_per_call,
       total_calls, total_minutes, y
FROM {_DERIVED_FEATURES_SUBQUERY} JOIN placed USING (row_idx)"""

REQUESTED_FEATURES = f"""
WITH documents AS (SELECT *, try_cast(feature_json AS JSON) AS document FROM experiments),
lists AS (
    SELECT *, json_extract(document, '$.accuracy[*]') || json_extract(document, '$.recall[*]') AS items,
           coalesce(json_type(document) = 'OBJECT'
                    AND coalesce(json_type(document, '$.accuracy'), 'NULL') IN ('NULL', 'ARRAY')
                    AND coalesce(json_type(document, '$.recall'), 'NULL') IN ('NULL', 'ARRAY')
                    AND len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'VARCHAR']) = 0, false) AS sound
    FROM documents),
named AS (SELECT *, if(sound, list_sort(list_distinct([item ->> '$' FOR item IN items])), []) AS names FROM lists),
sorted AS (
    SELECT *, [n FOR n IN names IF list_contains({list(CANDIDATE_FEATURES)}, n)] AS features,
           [n FOR n IN names IF NOT list_contains({list(CANDIDATE_FEATURES)}, n)] AS unknown_names
    FROM named)
SELECT experiment_id,
       CASE WHEN feature_json IS NULL THEN 'absent' WHEN NOT sound THEN 'malformed'
            WHEN len(unknown_names) > 0 THEN 'unsupported' ELSE 'ok' END AS status,
       features, unknown_names
FROM sorted"""

_WITH_LEAKS = f"""{WITH_RECORDS},
train_ids AS (SELECT row_idx FROM saved_split WHERE split_set = 'train_val'),
test_ids AS (SELECT row_idx FROM saved_split WHERE split_set = 'test'),
leaks AS (
    SELECT min(row_idx) AS first_row_idx, y, count(*) AS n_copies,
           count(*) FILTER (row_idx IN (FROM train_ids)) AS n_train_val,
           count(*) FILTER (row_idx IN (FROM test_ids)) AS n_test
    FROM raw GROUP BY {RECORD_COLUMNS} HAVING n_train_val > 0 AND n_test > 0)"""

LEAKED_RECORDS = f"{_WITH_LEAKS} SELECT * FROM leaks"

LEAKAGE_CHECKS = f"""{_WITH_LEAKS},
checks (check_name, n_violations) AS (
    SELECT 'train_test_disjoint', count(*) FROM (FROM train_ids INTERSECT FROM test_ids)
    UNION ALL SELECT 'all_rows_listed', count(*) FROM raw WHERE row_idx NOT IN (FROM train_ids UNION FROM test_ids)
    UNION ALL SELECT 'no_unknown_rows', count(DISTINCT row_idx) FROM saved_split ANTI JOIN raw USING (row_idx)
    UNION ALL SELECT 'no_repeated_entries', count(*) - count(DISTINCT (row_idx, split_set)) FROM saved_split
    UNION ALL SELECT 'set_names_valid', count(*) FROM saved_split
              WHERE split_set IS NULL OR split_set NOT IN ('train_val', 'test')
    UNION ALL SELECT 'records_disjoint', count(*) FROM leaks
    UNION ALL SELECT 'thresholds_valid', count(*) FROM churn_models WHERE threshold NOT BETWEEN 0 AND 1)
SELECT *, n_violations = 0 AS passed FROM checks"""

CLASS_WEIGHTS = f"""{WITH_SPLIT}
SELECT *, n / sum(n) OVER w AS share,
       CASE WHEN split_set = 'train_val' THEN sum(n) OVER w / (count(*) OVER w * n) END AS class_weight
FROM (SELECT split_set, y, count(*) AS n FROM split GROUP BY ALL) WINDOW w AS (PARTITION BY split_set)"""

TEST_SET_BALANCE = f"""{WITH_SPLIT},
held_out AS (FROM split WHERE split_set = 'test')
SELECT * EXCLUDE (split_set) RENAME (n AS n_test) FROM {drift("training", "held_out", "split_set", NUMERIC)}"""


def _statistics_ctes(source: str) -> str:
    """Return CTEs to append to a WITH clause: ``cells`` (unpivoted source), ``filled`` (imputed) and ``statistics``."""
    return f"""
cells AS {unpivot(source, NOMINAL + NUMERIC)},
modes AS (SELECT column_name, x AS mode FROM cells WHERE x IS NOT NULL GROUP BY column_name, x
          QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x) = 1),
fills AS (SELECT column_name, column_name IN {NOMINAL} AS nominal, if(nominal, min(mode), median(x)) AS fill_value
          FROM cells LEFT JOIN modes USING (column_name) GROUP BY column_name),
filled AS (SELECT *, coalesce(x, fill_value) AS value FROM cells JOIN fills USING (column_name)),
statistics AS (
    SELECT column_name, count(*) - count(x) AS n_missing, fill_value,
           if(nominal, count(DISTINCT x), NULL) AS n_categories, if(nominal, NULL, favg(value)) AS center,
           CASE WHEN nominal THEN NULL WHEN count(DISTINCT x) = 1 THEN 1 ELSE stddev_pop(value) END AS scale
    FROM filled GROUP BY column_name, nominal, fill_value)"""


def _statistic_sql(statistic: str, column: str) -> str:
    return f"(SELECT {statistic} FROM statistics WHERE column_name = '{column}')"


def _impute_sql(column: str) -> str:
    return f"coalesce({column}, {_statistic_sql('fill_value', column)})"


_INDICATORS = ", ".join(
    f"""CASE WHEN {_impute_sql(name)} IN (SELECT x FROM cells WHERE column_name = '{name}')
             THEN 'nominal__{name}_' || {_impute_sql(name)}::INT END AS {name}_feature"""
    for name in NOMINAL
)

PREPROCESSING_STATISTICS = f"""{WITH_SPLIT}, {_statistics_ctes("training")}
SELECT * REPLACE (coalesce(n_missing, 0) AS n_missing)
FROM (SELECT unnest({list(PREDICTORS)}) AS column_name) LEFT JOIN statistics USING (column_name)"""

ENCODED_FEATURES = f"""{WITH_SPLIT}, {_statistics_ctes("training")}
SELECT if(nominal, 'nominal__' || column_name || '_' || category, 'numeric__' || column_name) AS feature_name,
       (row_number() OVER (ORDER BY place, category) - 1)::INT AS feature_index, column_name AS source_column,
       category, if(nominal, count(*), count(x)) AS n_rows
FROM (SELECT *, if(nominal, value, NULL)::INT AS category FROM filled WHERE value IS NOT NULL)
GROUP BY column_name, place, nominal, category"""

_STANDARDISED = ", ".join(
    f"({_impute_sql(name)} - {_statistic_sql('center', name)}) / {_statistic_sql('scale', name)} AS {name}"
    for name in NUMERIC
)

LINEAR_DESIGN_MATRIX = f"""{WITH_SPLIT}, {_statistics_ctes("training")}
SELECT row_idx, split_set, y, {_INDICATORS}, {_STANDARDISED} FROM split"""

TREE_DESIGN_MATRIX = f"""{WITH_RECORDS}, {_statistics_ctes("base")}
SELECT update_id, {_INDICATORS}, {", ".join(f"{_impute_sql(name)} AS {name}" for name in NUMERIC)},
       (15 - list_count([{_PREDICTORS}]))::INT AS n_imputed
FROM {DISTINCT_UPDATES}"""
