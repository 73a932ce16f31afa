"""Reference SQL (DuckDB dialect) for the dashboard analytics, each over the ``fact`` CTE of
``fact_sql.warehouse_ctes`` (which joins the calendar, clock and dimensions the usual way)."""

from __future__ import annotations

from ecomstar.operators.cleaning_sql import DIM_PAYMENTS_SQL, DIM_PRODUCTS_SQL, DIM_SELLERS_SQL, DIM_USERS_SQL
from ecomstar.operators.fact_sql import over_fact

BUCKET = (
    "CASE lower(dp.PaymentType) WHEN 'credit card' THEN 'Credit Card' WHEN 'blipay' THEN 'Blipay' "
    "WHEN 'voucher' THEN 'Voucher' ELSE 'Others' END"
)

TOTAL_ORDERS_SQL = over_fact("SELECT count(DISTINCT OrderID) AS total_orders FROM fact")

TOTAL_REVENUE_SQL = over_fact(
    "SELECT coalesce(CAST(sum(CAST(PaymentValue AS DECIMAL(24,6))) AS DOUBLE), 0.0) AS total_revenue FROM fact"
)

AVERAGE_INSTALLMENTS_SQL = over_fact(
    "SELECT coalesce(avg(Quantity), 0.0)::DOUBLE AS average_installments FROM fact"
)

DELAYED_ORDERS_SQL = over_fact(
    "SELECT count(DISTINCT OrderID) AS delayed_orders_count FROM fact "
    "WHERE DeliveredDateKey > EstimatedDeliveryDateKey"
)

DASHBOARD_KPIS_SQL = over_fact(
    """SELECT count(DISTINCT OrderID) AS total_orders,
       coalesce(CAST(sum(CAST(PaymentValue AS DECIMAL(24,6))) AS DOUBLE), 0.0) AS total_revenue,
       coalesce(avg(Quantity), 0.0)::DOUBLE AS average_installments,
       count(DISTINCT OrderID) FILTER (WHERE DeliveredDateKey > EstimatedDeliveryDateKey) AS delayed_orders_count
FROM fact"""
)

REVENUE_PER_ORDER_SQL = over_fact(
    """SELECT coalesce(CAST(sum(CAST(v AS DECIMAL(24,6))) AS DOUBLE), 0.0) AS total_revenue,
       count(v) AS orders_paid
FROM (SELECT OrderID, max(PaymentValue) AS v FROM fact WHERE OrderID IS NOT NULL GROUP BY OrderID)"""
)

PAYMENT_DISTRIBUTION_SQL = over_fact(
    f"""SELECT PaymentMethod, Count,
       CAST(Count AS DOUBLE) * 100 / CAST(sum(Count) OVER () AS DOUBLE) AS Percentage
FROM (SELECT {BUCKET} AS PaymentMethod, count(*) AS Count
      FROM fact f JOIN ({DIM_PAYMENTS_SQL}) dp ON f.PaymentID = dp.PaymentID
      GROUP BY 1)"""
)

ORDERS_BY_MONTH_SQL = over_fact(
    """SELECT printf('%04d-%02d', d.Year, d.Month) AS YearMonth, count(*) AS OrderCount
FROM fact f JOIN date_d d ON f.OrderDateKey = d.DateKey
GROUP BY d.Year, d.Month
ORDER BY YearMonth"""
)

ORDERS_BY_HOUR_SQL = over_fact(
    """SELECT OrderTimeKey // 10000 AS OrderHour, count(*) AS OrderCount
FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST"""
)

ORDERS_BY_SEASON_SQL = over_fact(
    """SELECT d.Season, count(*) AS TotalOrders
FROM fact f JOIN date_d d ON f.OrderDateKey = d.DateKey
GROUP BY d.Season
ORDER BY CASE d.Season WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 ELSE 4 END"""
)

DELAY_BY_FEEDBACK_SQL = over_fact(
    """SELECT fb.feedback_score AS FeedbackScore, avg(f.DeliveryDelayDays)::DOUBLE AS AvgDeliveryDelayDays
FROM fact f JOIN feedback_d fb ON f.FeedbackID = fb.feedback_id
WHERE fb.feedback_score IS NOT NULL AND f.DeliveryDelayDays IS NOT NULL
GROUP BY 1 ORDER BY 1"""
)

ROUTE_LOGISTICS_SQL = over_fact(
    f"""SELECT s.SellerState, u.UserState, count(*) AS TotalOrders,
       count(*) FILTER (WHERE f.DeliveryDelayDays > 0) AS TotalOrdersDelayed,
       avg(f.DeliveryDelayDays)::DOUBLE AS AverageDeliveryDelay,
       avg(f.ShippingDays)::DOUBLE AS AvgShippingDays,
       CAST(count(*) FILTER (WHERE f.DeliveryDelayDays > 0) AS DOUBLE) * 100 / CAST(count(*) AS DOUBLE) AS DelayPercentage
FROM fact f
JOIN ({DIM_SELLERS_SQL}) s ON f.SellerID = s.SellerID
JOIN ({DIM_USERS_SQL}) u ON f.UserID = u.UserID
GROUP BY s.SellerState, u.UserState
HAVING count(*) >= 10
ORDER BY TotalOrders DESC, AverageDeliveryDelay DESC"""
)

_CATEGORY_METHOD = f"""SELECT p.ProductCategory, {BUCKET} AS PaymentMethod, count(*) AS TotalOrders
FROM fact f
JOIN ({DIM_PRODUCTS_SQL}) p ON f.ProductID = p.ProductID
JOIN ({DIM_PAYMENTS_SQL}) dp ON f.PaymentID = dp.PaymentID
WHERE p.ProductCategory IS NOT NULL AND p.ProductCategory <> ''
GROUP BY 1, 2"""

PAYMENT_BY_CATEGORY_SQL = over_fact(f"{_CATEGORY_METHOD}\nORDER BY ProductCategory, TotalOrders DESC")

PAYMENT_CATEGORY_ROLLUP_SQL = over_fact(
    f"""SELECT PaymentMethod, ProductCategory, 0 AS level, TotalOrders FROM ({_CATEGORY_METHOD})
UNION ALL
SELECT PaymentMethod, NULL, 1, sum(TotalOrders)::BIGINT FROM ({_CATEGORY_METHOD}) GROUP BY PaymentMethod"""
)

TOP_STATES_SQL = over_fact(
    """SELECT UserState AS State, count(*) AS PurchaseFrequency
FROM fact GROUP BY UserState
ORDER BY PurchaseFrequency DESC, State ASC NULLS FIRST
LIMIT 20"""
)

PEAK_MONTH_SQL = over_fact(
    """SELECT printf('%04d-%02d', d.Year, d.Month) AS YearMonth, count(*) AS OrderCount
FROM fact f JOIN date_d d ON f.OrderDateKey = d.DateKey
GROUP BY d.Year, d.Month
ORDER BY OrderCount DESC, YearMonth
LIMIT 1"""
)

SELLER_SCORECARD_SQL = over_fact(
    f"""SELECT f.SellerID, s.SellerState, count(*) AS TotalRows, count(DISTINCT f.OrderID) AS Orders,
       CAST(count(*) FILTER (WHERE o.late) AS DOUBLE) / count(*) AS LateShare,
       avg(f.ShippingDays)::DOUBLE AS AvgShippingDays,
       avg(fb.feedback_score)::DOUBLE AS AvgReviewScore
FROM fact f
LEFT JOIN feedback_d fb ON f.FeedbackID = fb.feedback_id AND fb.feedback_score IS NOT NULL
LEFT JOIN ({DIM_SELLERS_SQL}) s ON f.SellerID = s.SellerID
LEFT JOIN (SELECT order_id, bool_or(delivered_date::DATE > estimated_time_delivery::DATE) AS late
           FROM order_dataset GROUP BY order_id) o ON f.OrderID = o.order_id
WHERE f.SellerID IS NOT NULL
GROUP BY f.SellerID, s.SellerState"""
)

REPEAT_BUYERS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, user_name, order_date FROM order_dataset
  WHERE order_date IS NOT NULL AND coalesce(trim(user_name), '') <> ''
), r AS (
  SELECT user_name, order_date, row_number() OVER (PARTITION BY user_name ORDER BY order_date, order_id) AS rn FROM o
), b AS (
  SELECT user_name, max(order_date) FILTER (WHERE rn = 1) AS first_date, max(order_date) FILTER (WHERE rn = 2) AS second_date
  FROM r GROUP BY user_name
)
SELECT strftime(first_date, '%Y-%m') AS CohortMonth, count(*) AS NewBuyers,
       count(*) FILTER (WHERE second_date <= first_date + INTERVAL 90 DAY) AS RepeatBuyers,
       CAST(count(*) FILTER (WHERE second_date <= first_date + INTERVAL 90 DAY) AS DOUBLE) / count(*) AS RepeatShare
FROM b WHERE last_day(first_date::DATE) + 90 < (SELECT max(order_date)::DATE FROM o) GROUP BY 1 ORDER BY 1
"""
