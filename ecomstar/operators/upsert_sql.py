"""Reference SQL (DuckDB dialect) for merging the order export lines into the order table."""

from __future__ import annotations

from ecomstar.operators.parsing_sql import timestamp_sql

_FIELDS = ("user_name", "order_status")
_DATES = ("order_date", "order_approved_date", "pickup_date", "delivered_date", "estimated_time_delivery")

ORDER_BATCH_UPSERT_SQL = f"""
WITH t AS (
  SELECT DISTINCT order_id, {", ".join(_FIELDS + _DATES)} FROM order_dataset
), l AS (
  SELECT trim(order_id) AS order_id, {", ".join(_FIELDS)},
         {", ".join(f"{timestamp_sql(c)} AS {c}" for c in _DATES)},
         source_file, line_no
  FROM order_batch_text
  WHERE order_id IS NOT NULL AND trim(order_id) <> ''
), latest AS (
  SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT coalesce(latest.order_id, t.order_id) AS order_id,
       {", ".join(f"CASE WHEN latest.order_id IS NOT NULL THEN latest.{c} ELSE t.{c} END AS {c}" for c in _FIELDS + _DATES)},
       CASE WHEN latest.order_id IS NOT NULL THEN latest.source_file ELSE 'table' END AS source
FROM t FULL OUTER JOIN latest ON t.order_id = latest.order_id
"""

STREAM_ORDER_BATCH_MERGE_SQL = ORDER_BATCH_UPSERT_SQL

STREAM_ORDERS_PER_DAY_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT order_id) AS orders
FROM order_dataset WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

OVERDUE_ORDERS_SQL = f"""
WITH merged AS ({ORDER_BATCH_UPSERT_SQL}), today AS (SELECT max(order_date)::DATE AS as_of FROM merged)
SELECT order_id, user_name, order_status, estimated_time_delivery, datediff('day', estimated_time_delivery::DATE, as_of)::INT AS days_overdue
FROM merged CROSS JOIN today
WHERE delivered_date IS NULL AND coalesce(lower(trim(order_status)) NOT IN ('delivered', 'canceled', 'unavailable'), true)
  AND estimated_time_delivery::DATE < as_of
"""
