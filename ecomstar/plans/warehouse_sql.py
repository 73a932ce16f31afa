"""Reference SQL (DuckDB dialect) for the rows the rebuild and refresh jobs report."""

from __future__ import annotations

from ecomstar.operators import analytics_sql as a
from ecomstar.operators import cleaning_sql as c
from ecomstar.operators import fact_sql as f


def _counts(pairs) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in pairs
    )


BUILD_INTERMEDIATE_LAYER_SQL = _counts(
    [
        ("payment_d", c.CLEAN_PAYMENTS_SQL),
        ("feedback_d", c.CLEAN_FEEDBACK_SQL),
        ("products_d", c.CLEAN_PRODUCTS_SQL),
        ("sellers_d", c.CLEAN_SELLERS_SQL),
        ("users_d", c.CLEAN_USERS_SQL),
        ("orders_d", c.CLEAN_ORDERS_SQL),
        ("order_item_d", c.CLEAN_ORDER_ITEMS_SQL),
        ("date_d", c.DATE_DIMENSION_SQL),
        ("times_d", c.TIME_DIMENSION_SQL),
    ]
)

BUILD_STAR_SCHEMA_SQL = _counts(
    [
        ("dim_users", c.DIM_USERS_SQL),
        ("dim_feedbacks", c.DIM_FEEDBACKS_SQL),
        ("dim_payments", c.DIM_PAYMENTS_SQL),
        ("dim_products", c.DIM_PRODUCTS_SQL),
        ("dim_sellers", c.DIM_SELLERS_SQL),
        ("fact_order_items", f.FACT_ORDER_ITEMS_SQL),
    ]
)

WAREHOUSE_REBUILD_SQL = f"{BUILD_INTERMEDIATE_LAYER_SQL} UNION ALL {BUILD_STAR_SCHEMA_SQL}"

DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS query_name, CAST(count(*) AS BIGINT) AS result_rows FROM ({sql})"
    for name, sql in [
        ("total_orders", a.TOTAL_ORDERS_SQL),
        ("total_revenue", a.TOTAL_REVENUE_SQL),
        ("average_installments", a.AVERAGE_INSTALLMENTS_SQL),
        ("delayed_orders", a.DELAYED_ORDERS_SQL),
        ("payment_distribution", a.PAYMENT_DISTRIBUTION_SQL),
        ("orders_by_month", a.ORDERS_BY_MONTH_SQL),
        ("orders_by_hour", a.ORDERS_BY_HOUR_SQL),
        ("orders_by_season", a.ORDERS_BY_SEASON_SQL),
        ("delay_by_feedback", a.DELAY_BY_FEEDBACK_SQL),
        ("route_logistics", a.ROUTE_LOGISTICS_SQL),
        ("payment_by_category", a.PAYMENT_BY_CATEGORY_SQL),
    ]
)

ERASE_BUYERS_SQL = "WITH inactive AS (SELECT user_name FROM order_dataset GROUP BY 1 HAVING max(order_date) < TIMESTAMP '2017-01-01') " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {buyer} IN (SELECT user_name FROM inactive WHERE user_name IS NOT NULL)) AS erased_rows FROM ({sql})"
    for name, buyer, sql in [
        ("order_dataset", "user_name", "SELECT * FROM order_dataset"),
        ("user_dataset", "user_name", "SELECT * FROM user_dataset"),
        ("orders_d", "user_id", c.CLEAN_ORDERS_SQL),
        ("users_d", "user_id", c.CLEAN_USERS_SQL),
        ("dim_users", "UserID", c.DIM_USERS_SQL),
        ("fact_order_items", "UserID", f.FACT_ORDER_ITEMS_SQL),
    ]
)
