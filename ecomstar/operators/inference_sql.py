"""Reference SQL (DuckDB dialect) for inference and coercion of the order export lines."""

from __future__ import annotations

from ecomstar.operators.parsing_sql import missing_sql, number_sql, timestamp_sql

TEXT_COLUMNS = (
    "order_id",
    "user_name",
    "order_status",
    "order_date",
    "order_approved_date",
    "pickup_date",
    "delivered_date",
    "estimated_time_delivery",
)
DATE_COLUMNS = TEXT_COLUMNS[3:]


def _profile(c: str) -> str:
    v = missing_sql(c)
    num = number_sql(v)
    dbl = f"try_cast({v} AS DOUBLE)"
    return f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {num}) AS n,
       count(*) FILTER (WHERE {num} AND NOT (isfinite({dbl}) AND {dbl} = floor({dbl}))) AS f,
       count(*) FILTER (WHERE ({timestamp_sql(v)}) IS NOT NULL) AS t
FROM order_batch_text"""


INFER_SCHEMA_SQL = f"""
SELECT column_name,
       CASE WHEN n > 0 THEN CASE WHEN f > 0 THEN 'double' ELSE 'bigint' END
            WHEN t > 0 THEN 'timestamp_ntz' ELSE 'string' END AS inferred_type
FROM ({" UNION ALL ".join(_profile(c) for c in TEXT_COLUMNS)})
"""

# The export lines with dates as timestamps and the rest as text, which is what inference gives
# on these exports; missing text becomes ''.
COERCE_AND_FILL_SQL = f"""
SELECT source_file, line_no,
       {", ".join(f"coalesce({missing_sql(c)}, '') AS {c}" for c in TEXT_COLUMNS[:3])},
       {", ".join(f"{timestamp_sql(missing_sql(c))} AS {c}" for c in DATE_COLUMNS)}
FROM order_batch_text
"""

FULL_LOAD_SQL = COERCE_AND_FILL_SQL

COERCE_DATE_COLUMNS_SQL = f"""
SELECT source_file, line_no, order_id, user_name, order_status,
       {", ".join(f"{timestamp_sql(c)} AS {c}" for c in DATE_COLUMNS[:-1])},
       estimated_time_delivery
FROM order_batch_text
"""

TABLE_SCAN_SQL = "SELECT * FROM order_dataset"
TABLE_REPLACE_SQL = TABLE_SCAN_SQL

TABLE_APPEND_SQL = f"""
SELECT * FROM order_dataset
UNION ALL
SELECT order_id, user_name, order_status, order_date, order_approved_date, pickup_date, delivered_date,
       estimated_time_delivery, CAST(NULL AS TIMESTAMP) AS ingested_at
FROM ({COERCE_AND_FILL_SQL})
"""
