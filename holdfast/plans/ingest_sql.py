"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from holdfast import schema
from holdfast.plans.inputs_sql import (
    RECORD_COLUMNS,
    unpivot,
    clean_non_finite,
    pad_with_null_row,
)
from holdfast.schema import RECORD, RECORD_TYPES

_EXPECTED_HEADER = sorted(name.upper() for name in RECORD)
_TYPES = ", ".join(
    f"('{name}', {position}, '{dtype}')"
    for position, (name, dtype) in enumerate(RECORD_TYPES.items())
)
_PIVOTED_VALUES = ", ".join(
    f"max({'number' if dtype == 'double' else 'whole'}) FILTER (column_name = '{name}')::{dtype} AS {name}"
    for name, dtype in RECORD_TYPES.items()
)

WITH_ACCEPTED_LINES = rf"""
WITH bare AS (
    SELECT *, rtrim(if(line_no = 1 AND line[1] = chr(65279), line[2:], line), chr(13)) AS content FROM export_lines),
split AS (
    SELECT *, [trim(regexp_replace(trim(f), '^"(.*)"$', '\1'))
               FOR f IN regexp_extract_all(',' || content, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)] AS fields
    FROM bare WHERE trim(content) <> ''),
headers AS (SELECT file_id, fields AS names FROM split WHERE line_no = 1),
lines AS (
    SELECT *, CASE WHEN list_sort(names) IS DISTINCT FROM {_EXPECTED_HEADER} THEN 'bad_header'
                   WHEN len(fields) > 21 THEN 'too_many_fields' END AS fault
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 1),
texts AS (
    SELECT file_id, line_no, lower(unnest(names)) AS column_name, unnest(fields) AS field
    FROM lines WHERE fault IS NULL),
typed AS (
    SELECT *, coalesce(field IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), true) AS is_missing,
           if(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) AS number,
           if(number = floor(number), try_cast(field AS BIGINT), NULL) AS whole,
           NOT is_missing AND CASE kind WHEN 'double' THEN number IS NULL WHEN 'bigint' THEN whole IS NULL
                                        ELSE try_cast(whole AS INT) IS NULL END AS is_bad
    FROM texts JOIN (VALUES {_TYPES}) types (column_name, place, kind) USING (column_name)),
offences AS (SELECT file_id, line_no, list(column_name ORDER BY place) AS bad FROM typed WHERE is_bad GROUP BY ALL),
accepted AS (SELECT file_id, line_no, {_PIVOTED_VALUES} FROM typed ANTI JOIN offences USING (file_id, line_no) GROUP BY ALL)"""

ACCEPTED_LINES = f"{WITH_ACCEPTED_LINES} SELECT * FROM accepted"

HEADER_ERRORS = f"""{WITH_ACCEPTED_LINES},
files AS (
    SELECT file_id, n_lines, coalesce(names, []) AS found
    FROM (SELECT file_id, count(*) FILTER (line_no <> 1) AS n_lines FROM export_lines GROUP BY ALL)
    LEFT JOIN headers USING (file_id))
SELECT file_id, list_sort(found) = {_EXPECTED_HEADER} AS is_valid,
       [n FOR n IN {_EXPECTED_HEADER} IF NOT list_contains(found, n)] AS missing_columns,
       list_sort(list_distinct([n FOR n IN found IF NOT list_contains({_EXPECTED_HEADER}, n)])) AS extra_columns,
       list_sort(list_distinct([n FOR n, i IN found IF list_position(found, n) < i])) AS repeated_columns, n_lines
FROM files"""

REJECTED_LINES = f"""{WITH_ACCEPTED_LINES}
SELECT file_id, line_no, coalesce(fault, 'bad_value') AS reason, coalesce(bad, []) AS bad_columns, line
FROM lines LEFT JOIN offences USING (file_id, line_no) WHERE fault IS NOT NULL OR bad IS NOT NULL"""

FIELD_TYPES = f"""{WITH_ACCEPTED_LINES},
kinds AS (
    SELECT file_id, column_name,
           CASE WHEN is_missing THEN 'missing' WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN 'integer'
                WHEN number IS NOT NULL THEN 'decimal' ELSE 'text' END AS form
    FROM typed)
SELECT file_id, column_name, count(*) FILTER (form = 'missing') AS n_missing,
       count(*) FILTER (form = 'integer') AS n_integer, count(*) FILTER (form = 'decimal') AS n_decimal,
       count(*) FILTER (form = 'text') AS n_text,
       CASE WHEN n_text > 0 THEN 'text' WHEN n_decimal + n_missing > 0 THEN 'float64' ELSE 'int64' END AS dtype
FROM kinds GROUP BY file_id, column_name"""

LINE_RECONCILIATION = f"""{WITH_ACCEPTED_LINES},
fates AS (
    SELECT file_id, line_no, coalesce(fault, if(bad IS NULL, 'accepted', 'bad_value')) AS fate
    FROM lines LEFT JOIN offences USING (file_id, line_no)),
records AS (SELECT file_id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM accepted) GROUP BY ALL)
SELECT file_id, count(*) FILTER (line_no <> 1) AS n_lines, count(*) FILTER (line_no <> 1 AND fate IS NULL) AS n_blank,
       count(*) FILTER (fate = 'accepted') AS n_accepted, count(*) FILTER (fate = 'bad_header') AS n_bad_header,
       count(*) FILTER (fate = 'too_many_fields') AS n_too_many_fields,
       count(*) FILTER (fate = 'bad_value') AS n_bad_value, coalesce(max(n), 0) AS n_records
FROM export_lines LEFT JOIN fates USING (file_id, line_no) LEFT JOIN records USING (file_id) GROUP BY file_id"""

VALIDATION_SUMMARY = f"""{WITH_ACCEPTED_LINES},
gaps AS (SELECT column_name, place, count(*) - count(x) AS n FROM {unpivot(pad_with_null_row("accepted"), RECORD)} GROUP BY ALL)
SELECT (SELECT count(*) FROM accepted) AS n_rows_raw, count(*) AS n_rows_model_base,
       (SELECT count(*) FROM accepted) - count(*) AS duplicates_removed,
       {list(schema.NEVER_PREDICTORS)} AS dropped_columns, avg((y = 1)::INT) AS churn_share,
       (SELECT list(column_name ORDER BY n DESC, place)[:5] FROM gaps) AS top_missing,
       {list(schema.NOMINAL)} AS nominal_columns, {list(schema.BINARY)} AS binary_columns,
       {list(schema.DISCRETE)} AS discrete_columns, {list(schema.CONTINUOUS)} AS continuous_columns
FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM accepted)"""

MERGED_RECORDS = f"""{WITH_ACCEPTED_LINES}
SELECT {RECORD_COLUMNS}, count(row_idx) AS n_stored, count(line_no) AS n_delivered,
       CASE WHEN n_stored = 0 THEN 'inserted' WHEN n_delivered = 0 THEN 'untouched' ELSE 'matched' END AS merge_action
FROM (FROM {clean_non_finite("subscribers")} UNION ALL BY NAME FROM accepted) GROUP BY {RECORD_COLUMNS}"""
