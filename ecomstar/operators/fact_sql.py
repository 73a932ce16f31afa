"""Reference SQL (DuckDB dialect) for the calendar and clock keys, the delivery measures and the
order-item fact.  Unlike the Spark plan, the fact here looks every key up with joins, the way a
star schema is usually written, which cross-checks the computed-key shortcut."""

from __future__ import annotations

import datetime as dt

from ecomstar.operators.calendar import DEFAULT_END, DEFAULT_START
from ecomstar.operators.cleaning_sql import (
    CLEAN_FEEDBACK_SQL,
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_USERS_SQL,
    TIME_DIMENSION_SQL,
    date_dimension_sql,
)

ROLES = (
    ("order_date", "Order"),
    ("delivered_date", "Delivered"),
    ("estimated_time_delivery", "EstimatedDelivery"),
    ("order_approved_date", "OrderApproved"),
    ("pickup_date", "Pickup"),
)


def _key_joins(alias: str) -> tuple[list[str], list[str]]:
    """LEFT JOINs of the calendar and clock for each timestamp role, and the key columns."""
    joins, cols = [], []
    for ts, role in ROLES:
        d, t = f"d_{role}", f"t_{role}"
        joins.append(f"LEFT JOIN date_d {d} ON {d}.Date = CAST({alias}.{ts} AS DATE)")
        joins.append(
            f"LEFT JOIN times_d {t} ON {t}.Hour = hour({alias}.{ts}) AND {t}.Minute = minute({alias}.{ts})"
        )
        cols.append(f"{d}.DateKey AS {role}DateKey")
        cols.append(f"{t}.TimeKey AS {role}TimeKey")
    return joins, cols


MEASURE_EXPRS = {
    "DeliveryDelayCheck": "CASE WHEN d_Delivered.DateKey > d_EstimatedDelivery.DateKey THEN 'TRUE' ELSE 'FALSE' END",
    "DeliveryDelayDays": (
        "CAST(CASE WHEN d_Delivered.DateKey IS NULL OR d_EstimatedDelivery.DateKey IS NULL THEN NULL "
        "ELSE greatest(date_diff('day', d_EstimatedDelivery.Date, d_Delivered.Date), 0) END AS INTEGER)"
    ),
    "ShippingDays": "CAST(date_diff('day', CAST(o.pickup_date AS DATE), CAST(o.delivered_date AS DATE)) AS INTEGER)",
}
MEASURES = ",\n".join(f"{expr} AS {name}" for name, expr in MEASURE_EXPRS.items())


def calendar_ctes(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> str:
    return f"date_d AS ({date_dimension_sql(start, end)}), times_d AS ({TIME_DIMENSION_SQL})"


def _date_time_keys_sql() -> str:
    joins, cols = _key_joins("o")
    return f"""
WITH {calendar_ctes()}
SELECT o.order_id, {", ".join(cols)}
FROM order_dataset o
{chr(10).join(joins)}
"""


def _delivery_measures_sql() -> str:
    joins, _ = _key_joins("o")
    return f"""
WITH {calendar_ctes()}
SELECT o.order_id, {MEASURES}
FROM order_dataset o
{chr(10).join(joins)}
"""


DATE_TIME_KEYS_SQL = _date_time_keys_sql()
DELIVERY_MEASURES_SQL = _delivery_measures_sql()


def warehouse_ctes(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> str:
    """CTEs ``payment_d, feedback_d, users_d, orders_d, order_item_d, date_d, times_d, fact``."""
    joins, cols = _key_joins("o")
    key = {c.split(" AS ")[1]: c.split(" AS ")[0] for c in cols}
    fact = f"""
SELECT o.order_id AS OrderID, o.user_id AS UserID, i.product_id AS ProductID, i.seller_id AS SellerID,
       p.payment_id AS PaymentID, fb.feedback_id AS FeedbackID,
       {key['OrderDateKey']} AS OrderDateKey, {key['OrderTimeKey']} AS OrderTimeKey,
       p.payment_value AS PaymentValue, u.user_state AS UserState,
       {key['DeliveredDateKey']} AS DeliveredDateKey, {key['DeliveredTimeKey']} AS DeliveredTimeKey,
       {MEASURE_EXPRS['DeliveryDelayCheck']} AS DeliveryDelayCheck,
       {MEASURE_EXPRS['DeliveryDelayDays']} AS DeliveryDelayDays,
       {key['EstimatedDeliveryDateKey']} AS EstimatedDeliveryDateKey,
       {key['EstimatedDeliveryTimeKey']} AS EstimatedDeliveryTimeKey,
       {key['OrderApprovedDateKey']} AS OrderApprovedDateKey,
       {key['OrderApprovedTimeKey']} AS OrderApprovedTimeKey,
       o.order_status AS OrderStatus,
       {key['PickupDateKey']} AS PickupDateKey, {key['PickupTimeKey']} AS PickupTimeKey,
       CAST(i.quantity AS INTEGER) AS Quantity,
       {MEASURE_EXPRS['ShippingDays']} AS ShippingDays
FROM orders_d o
LEFT JOIN order_item_d i ON i.order_id = o.order_id
LEFT JOIN payment_d p ON p.payment_id = o.order_id
LEFT JOIN feedback_d fb ON fb.feedback_id = o.feedback_id
LEFT JOIN users_d u ON u.user_id = o.user_id
{chr(10).join(joins)}
"""
    return f"""payment_d AS ({CLEAN_PAYMENTS_SQL}),
feedback_d AS ({CLEAN_FEEDBACK_SQL}),
users_d AS ({CLEAN_USERS_SQL}),
orders_d AS ({CLEAN_ORDERS_SQL}),
order_item_d AS ({CLEAN_ORDER_ITEMS_SQL}),
{calendar_ctes(start, end)},
fact AS ({fact})"""


def over_fact(select: str) -> str:
    """A complete statement: the warehouse CTEs followed by ``select`` over them."""
    return f"WITH {warehouse_ctes()}\n{select}"


FACT_ORDER_ITEMS_SQL = over_fact("SELECT * FROM fact")
