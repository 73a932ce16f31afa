"""Reference SQL of the change drivers and pain points."""

from ecomstar.operators.analytics_sql import over_fact
from ecomstar.operators.cleaning_sql import DIM_PAYMENTS_SQL, DIM_PRODUCTS_SQL

_STATE, _CATEGORY = (f"coalesce(nullif({column}, ''), '(none)')" for column in ("f.UserState", "p.ProductCategory"))

ORDER_CHANGE_DRIVERS_SQL = over_fact(f"""
SELECT UserState, ProductCategory, PaymentMethod, orders_before, orders_after, orders_after - orders_before AS change,
       CASE WHEN whole <> 0 THEN (orders_after - orders_before)::DOUBLE / whole END AS share
FROM (
  SELECT UserState, ProductCategory, PaymentMethod, count(*) FILTER (m = 201807) AS orders_before, count(*) FILTER (m = 201809) AS orders_after
  FROM (SELECT {_STATE} AS UserState, {_CATEGORY} AS ProductCategory,
               CASE WHEN y.PaymentType IS NULL THEN '(none)' WHEN lower(y.PaymentType) = 'credit card' THEN 'Credit Card'
                    WHEN lower(y.PaymentType) = 'blipay' THEN 'Blipay' WHEN lower(y.PaymentType) = 'voucher' THEN 'Voucher' ELSE 'Others' END AS PaymentMethod,
               OrderDateKey // 100 AS m
        FROM fact f LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON f.ProductID = p.ProductID LEFT JOIN ({DIM_PAYMENTS_SQL}) y ON f.PaymentID = y.PaymentID
        WHERE OrderDateKey // 100 IN (201807, 201809))
  GROUP BY CUBE (UserState, ProductCategory, PaymentMethod))
CROSS JOIN (SELECT count(*) FILTER (OrderDateKey // 100 = 201809) - count(*) FILTER (OrderDateKey // 100 = 201807) AS whole FROM fact)
""")

CATEGORY_PAIN_POINTS_SQL = f"""
WITH review AS (SELECT feedback_id, order_id, arg_max(struct_pack(s := feedback_score), ingest_seq).s AS score FROM feedback_dataset GROUP BY 1, 2),
delivery AS (
  SELECT order_id, any_value(CASE WHEN delivered_date IS NULL THEN 'open' WHEN delivered_date::DATE > estimated_time_delivery::DATE THEN 'late' ELSE 'on time' END) AS kind
  FROM order_dataset GROUP BY 1),
category AS (
  SELECT DISTINCT i.order_id, p.ProductCategory FROM order_item_dataset i JOIN ({DIM_PRODUCTS_SQL}) p ON p.ProductID = i.product_id WHERE p.ProductCategory <> ''),
counted AS (SELECT ProductCategory, kind, score <= 2 AS low FROM review JOIN delivery USING (order_id) JOIN category USING (order_id) WHERE score BETWEEN 1 AND 5),
share AS (SELECT kind, avg(low::INT) AS expected FROM counted GROUP BY 1)
SELECT ProductCategory, count(*) AS reviews, count(*) FILTER (low) AS low_reviews, sum(expected) AS expected_low,
       CASE WHEN sum(expected) > 0 THEN count(*) FILTER (low) / sum(expected) END AS ratio
FROM counted JOIN share USING (kind) GROUP BY 1
"""
