"""Reference SQL (DuckDB dialect) for the key, width and staging checks."""

from __future__ import annotations

from ecomstar.operators.cleaning_sql import (
    DATE_DIMENSION_SQL,
    DIM_FEEDBACKS_SQL,
    DIM_PAYMENTS_SQL,
    DIM_PRODUCTS_SQL,
    DIM_SELLERS_SQL,
    DIM_USERS_SQL,
    TIME_DIMENSION_SQL,
)
from ecomstar.operators.fact_sql import over_fact

_KEYED = (
    ("dim_users", "UserID", DIM_USERS_SQL),
    ("dim_feedbacks", "FeedbackID", DIM_FEEDBACKS_SQL),
    ("dim_payments", "PaymentID", DIM_PAYMENTS_SQL),
    ("dim_products", "ProductID", DIM_PRODUCTS_SQL),
    ("dim_sellers", "SellerID", DIM_SELLERS_SQL),
    ("date_d", "DateKey", DATE_DIMENSION_SQL),
    ("times_d", "TimeKey", TIME_DIMENSION_SQL),
)

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences
FROM ({sql}) GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k, sql in _KEYED
)

_REFS = (
    ("UserID", "dim_users", "UserID"),
    ("ProductID", "dim_products", "ProductID"),
    ("SellerID", "dim_sellers", "SellerID"),
    ("PaymentID", "dim_payments", "PaymentID"),
    ("FeedbackID", "dim_feedbacks", "FeedbackID"),
    *[(f"{r}DateKey", "date_d", "DateKey") for r in ("Order", "Delivered", "EstimatedDelivery", "OrderApproved", "Pickup")],
    *[(f"{r}TimeKey", "times_d", "TimeKey") for r in ("Order", "Delivered", "EstimatedDelivery", "OrderApproved", "Pickup")],
)
_DIM_SQL = {t: sql for t, _, sql in _KEYED}

CHECK_FOREIGN_KEYS_SQL = over_fact(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS fact_column, CAST(f.{c} AS VARCHAR) AS missing_value, count(*) AS fact_rows
FROM fact f WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({_DIM_SQL[d]}) d WHERE d.{k} = f.{c})
GROUP BY f.{c}"""
        for c, d, k in _REFS
    )
)

_LIMITS = (
    ("OrderID", 255), ("UserID", 255), ("ProductID", 255), ("SellerID", 255), ("PaymentID", 255),
    ("FeedbackID", 255), ("UserState", 70), ("OrderStatus", 20), ("DeliveryDelayCheck", 6),
)

CHECK_COLUMN_LIMITS_SQL = over_fact(
    " UNION ALL ".join(
        f"SELECT 'fact_order_items' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS over_limit FROM fact"
        for c, n in _LIMITS
    )
    + f" UNION ALL SELECT 'dim_users', 'UserCity', CAST(255 AS INTEGER), count(*) FILTER (WHERE length(UserCity) > 255) FROM ({DIM_USERS_SQL})"
)

_KEYS = {
    "order_dataset": "order_id",
    "order_item_dataset": "order_id",
    "payment_dataset": "order_id",
    "feedback_dataset": "feedback_id",
    "user_dataset": "user_name",
    "seller_dataset": "seller_id",
    "products_dataset": "product_id",
}
_ORPHANS = (
    ("order_item_dataset", "orphan_order", "order_id", "order_dataset", "order_id"),
    ("payment_dataset", "orphan_order", "order_id", "order_dataset", "order_id"),
    ("feedback_dataset", "orphan_order", "order_id", "order_dataset", "order_id"),
    ("order_dataset", "orphan_user", "user_name", "user_dataset", "user_name"),
    ("order_item_dataset", "orphan_product", "product_id", "products_dataset", "product_id"),
    ("order_item_dataset", "orphan_seller", "seller_id", "seller_dataset", "seller_id"),
)

VALIDATE_STAGING_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, 'blank_key' AS rule, count(*) FILTER (WHERE {k} IS NULL OR trim(CAST({k} AS VARCHAR)) = '') AS violations FROM {t}"
        for t, k in _KEYS.items()
    ]
    + [
        f"SELECT '{t}', 'exact_repeat', (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
        for t in _KEYS
    ]
    + [
        f"SELECT '{c}', '{rule}', count(*) FROM {c} x WHERE NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{ck})"
        for c, rule, ck, p, pk in _ORPHANS
    ]
)
