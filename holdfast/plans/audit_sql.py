"""DuckDB reference queries for the exact (non-approximate) jobs in ``audit``."""

from collections.abc import Iterable
from itertools import combinations

from holdfast.plans.audit import MINUTE_COST_PAIRS, NUMERIC_COLUMNS, SEGMENT_COLUMNS
from holdfast.plans.inputs_sql import WITH_RECORDS, unpivot, pad_with_null_row
from holdfast.schema import ATTRIBUTES, MEASURES, RECORD


def _correlations(source: str, pairs: Iterable[tuple[str, str]]) -> str:
    queries = [
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
                   if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS pearson_corr
            FROM {source} WHERE {a} IS NOT NULL AND {b} IS NOT NULL""" for a, b in pairs
    ]
    return f"(SELECT *, coalesce(abs(pearson_corr) > 0.999, false) AS is_redundant FROM ({' UNION ALL '.join(queries)}))"


_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS place, count(*) AS n_rows, count(*) - count({name}) AS missing_count,
               count(DISTINCT {name}) AS n_values, replace(lower(typeof(any_value({name}))), 'integer', 'int') AS dtype
        FROM raw"""
    for position, name in enumerate(RECORD)
)

MISSING_SUMMARY = f"""{WITH_RECORDS}
SELECT column_name, missing_count, round_even(1000000 * missing_count / nullif(n_rows, 0), 0) / 10000 AS missing_pct,
       n_values AS n_unique, dtype, row_number() OVER (ORDER BY missing_count DESC, place)::INT AS missing_rank
FROM ({_COLUMN_COUNTS})"""

CARDINALITY_RANKS = f"""{WITH_RECORDS}
SELECT column_name, n_unique, round_even(10000 * n_unique / nullif(n_rows, 0), 0) / 10000 AS unique_ratio,
       n_unique <= 1 AS is_constant, row_number() OVER (ORDER BY n_unique DESC, place)::INT AS id_rank,
       row_number() OVER (ORDER BY n_unique, place)::INT AS low_variability_rank
FROM (SELECT *, n_values + (missing_count > 0)::INT AS n_unique FROM ({_COLUMN_COUNTS}))"""

DUPLICATE_COUNTS = f"""{WITH_RECORDS}
SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM records) AS exact_duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_idx, v4) FROM raw)) AS duplicates_without_v4,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_idx, v4, v10, v13, v16, v19) FROM raw))
           AS duplicates_in_model_columns,
       (SELECT count(*) FROM records WHERE n_copies > 1) AS n_repeated_records,
       (SELECT coalesce(max(n_copies), 0) FROM records) AS max_copies
FROM raw"""

TARGET_BALANCE = f"""{WITH_RECORDS}
SELECT y, n_raw, round_even(10000 * n_raw / sum(n_raw) OVER (), 0) / 100 AS pct_raw, n_distinct,
       round_even(10000 * n_distinct / sum(n_distinct) OVER (), 0) / 100 AS pct_distinct,
       n_raw / n_distinct AS copies_per_record
FROM (SELECT y, sum(n_copies)::BIGINT AS n_raw, count(*) AS n_distinct FROM records GROUP BY y)"""

COLUMN_DESCRIPTIONS = f"""{WITH_RECORDS}
SELECT column_name, count(x) AS n, favg(x) AS mean, stddev_samp(x - lowest) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT *, min(x) OVER (PARTITION BY column_name) AS lowest FROM {unpivot(pad_with_null_row("raw"), RECORD)})
GROUP BY column_name"""

PAIR_REDUNDANCY = f"""{WITH_RECORDS}
SELECT column_a || '-' || column_b AS pair, r.pearson_corr AS raw_corr, d.pearson_corr AS corr, d.n_pairs,
       0.999::DOUBLE AS threshold, d.is_redundant AS drop_cost_variable, column_a AS kept,
       if(d.is_redundant, column_b, '') AS dropped_if_applied
FROM {_correlations("raw", MINUTE_COST_PAIRS)} r
JOIN {_correlations("records", MINUTE_COST_PAIRS)} d USING (column_a, column_b)"""

CORRELATION_MATRIX = f"{WITH_RECORDS} SELECT * FROM {_correlations('base', combinations(NUMERIC_COLUMNS, 2))}"

PHONE_CONFLICTS = f"""{WITH_RECORDS}
SELECT v4, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_records, count(DISTINCT y) AS n_labels,
       count(*) FILTER (y = 1 AND also_stayed) AS n_contradictions, min(row_idx) AS first_row_idx
FROM (SELECT *, bool_or(y = 0) OVER (PARTITION BY {", ".join(ATTRIBUTES)}) AS also_stayed FROM records)
WHERE v4 IS NOT NULL GROUP BY v4 HAVING count(*) > 1"""

EXTREME_VALUES = f"""{WITH_RECORDS},
cells AS {unpivot(pad_with_null_row("records"), MEASURES)},
hinges AS (SELECT column_name, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM cells GROUP BY ALL)
SELECT column_name, count(x) AS n, count(*) FILTER (x = 0) AS n_zero, count(*) FILTER (x < 0) AS n_negative, q25, q75,
       count(*) FILTER (q25 - 1.5 * (q75 - q25) - x > 1e-9) AS n_low,
       count(*) FILTER (x - (q75 + 1.5 * (q75 - q25)) > 1e-9) AS n_high
FROM cells JOIN hinges USING (column_name) GROUP BY ALL"""

CHURN_RATES = f"""{WITH_RECORDS}
SELECT column_name, x::INT AS category, count(*) AS n, sum(y)::BIGINT AS n_churned, avg(y) AS churn_rate,
       avg(y) / (SELECT nullif(avg(y), 0) FROM base) AS lift
FROM {unpivot("base", SEGMENT_COLUMNS, ["y"])} GROUP BY column_name, x"""

CLEANING_DECISIONS = f"""{WITH_RECORDS},
facts AS (
    SELECT (SELECT count(*) FROM raw) AS n, (SELECT count(*) FROM records) AS m, 20 - count(*) AS k,
           string_agg('''' || upper(column_b) || '''', ', ' ORDER BY column_b) AS dropped
    FROM {_correlations("records", MINUTE_COST_PAIRS)} WHERE is_redundant)
SELECT 'deduplicate_before_split' AS decision, 'True' AS value, (n - m) || ' duplicados eliminados' AS detail FROM facts
UNION ALL SELECT 'exclude_V4_by_design', 'True', 'V4 excluida'
UNION ALL SELECT 'redundancy_rule', 'abs(corr) > 0.999',
                 coalesce('Variables eliminadas: [' || dropped || ']', 'Sin eliminaciones') FROM facts
UNION ALL SELECT 'dataset_shape_transition', printf('(%d, 21) -> (%d, 21) -> (%d, %d)', n, m, m, k),
                 'Original -> deduplicado -> modelado' FROM facts"""
