"""Reference SQL of the order accounts."""

from ecomstar.operators.cleaning_sql import DIM_PRODUCTS_SQL

_AMOUNTS = """
WITH item AS (
  SELECT order_id, order_item_id, any_value(product_id) AS product_id,
         any_value(coalesce(price, 0)::DECIMAL(24,6) + coalesce(shipping_cost, 0)::DECIMAL(24,6)) AS amount
  FROM order_item_dataset GROUP BY 1, 2),
payment AS (
  SELECT order_id, payment_sequential, any_value(coalesce(payment_value, 0)::DECIMAL(24,6)) AS amount FROM payment_dataset GROUP BY 1, 2),
due AS (SELECT order_id, sum(amount) AS due, count(*) AS items FROM item GROUP BY 1),
paid AS (SELECT order_id, sum(amount) AS paid FROM payment GROUP BY 1),
months AS (SELECT order_id, any_value(strftime(order_date, '%Y-%m')) AS order_month FROM order_dataset GROUP BY 1)
"""

PAYMENT_RECONCILIATION_SQL = (
    _AMOUNTS
    + """
SELECT order_month,
       CASE WHEN due IS NULL AND paid IS NULL THEN 'empty' WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'unpaid'
            WHEN abs(due - paid) < 0.005 THEN 'settled' WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS outcome,
       count(*) AS orders, sum(coalesce(due, 0))::DOUBLE AS amount_due, sum(coalesce(paid, 0))::DOUBLE AS amount_paid
FROM months FULL JOIN due USING (order_id) FULL JOIN paid USING (order_id) GROUP BY 1, 2
"""
)

REVENUE_BY_CATEGORY_SQL = (
    _AMOUNTS
    + f"""
, share AS (
  SELECT order_id, product_id,
         coalesce(paid, 0)::DOUBLE * CASE WHEN items IS NULL THEN 1 WHEN due = 0 THEN 1.0 / items ELSE amount::DOUBLE / due::DOUBLE END AS share
  FROM item JOIN due USING (order_id) FULL JOIN paid USING (order_id))
SELECT order_month, ProductCategory, count(DISTINCT order_id) AS orders, sum(share) AS revenue
FROM share LEFT JOIN months USING (order_id) LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON p.ProductID = share.product_id GROUP BY 1, 2
"""
)
