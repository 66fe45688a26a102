"""DuckDB reference queries for the ``feeds`` jobs with exact results, once all input has been processed."""

from holdfast.plans.ingest_sql import WITH_ACCEPTED_LINES
from holdfast.plans.inputs_sql import DISTINCT_UPDATES, RECORD_COLUMNS, unpivot
from holdfast.schema import ATTRIBUTES

DISTINCT_DELIVERED_RECORDS = (
    f"{WITH_ACCEPTED_LINES} SELECT DISTINCT {RECORD_COLUMNS} FROM accepted"
)

CURRENT_ACCOUNTS = f"""
SELECT * EXCLUDE (updated_at, received_at) FROM {DISTINCT_UPDATES} WHERE v4 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v4 ORDER BY updated_at DESC, update_id DESC) = 1"""

DAILY_QUALITY = f"""
WITH updates AS {DISTINCT_UPDATES}
SELECT updated_at::DATE AS event_day, column_name, count(*) AS n_updates,
       count(*) FILTER (received_at - updated_at > INTERVAL 24 HOURS) AS n_late,
       count(*) - count(x) AS missing_count, avg((x IS NULL)::INT) AS missing_rate
FROM {unpivot("updates", ATTRIBUTES, ["updated_at", "received_at"])} GROUP BY ALL"""
