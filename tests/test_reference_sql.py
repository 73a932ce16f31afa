"""Every query with reference SQL gives the same rows as DuckDB running that SQL, on the
regular tables and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from compare import assert_same_rows

from ecomstar import jobs
from ecomstar.operators import analytics_sql, cleaning_sql, fact_sql

CASES = {
    "clean_payments": cleaning_sql.CLEAN_PAYMENTS_SQL,
    "clean_feedback": cleaning_sql.CLEAN_FEEDBACK_SQL,
    "clean_products": cleaning_sql.CLEAN_PRODUCTS_SQL,
    "clean_sellers": cleaning_sql.CLEAN_SELLERS_SQL,
    "clean_users": cleaning_sql.CLEAN_USERS_SQL,
    "clean_orders": cleaning_sql.CLEAN_ORDERS_SQL,
    "clean_order_items": cleaning_sql.CLEAN_ORDER_ITEMS_SQL,
    "date_dimension": cleaning_sql.DATE_DIMENSION_SQL,
    "time_dimension": cleaning_sql.TIME_DIMENSION_SQL,
    "dim_users": cleaning_sql.DIM_USERS_SQL,
    "dim_feedbacks": cleaning_sql.DIM_FEEDBACKS_SQL,
    "dim_payments": cleaning_sql.DIM_PAYMENTS_SQL,
    "dim_products": cleaning_sql.DIM_PRODUCTS_SQL,
    "dim_sellers": cleaning_sql.DIM_SELLERS_SQL,
    "date_time_keys": fact_sql.DATE_TIME_KEYS_SQL,
    "delivery_measures": fact_sql.DELIVERY_MEASURES_SQL,
    "fact_order_items": fact_sql.FACT_ORDER_ITEMS_SQL,
    **{n[:-4].lower(): getattr(analytics_sql, n) for n in dir(analytics_sql) if n.endswith("_SQL")},
}

ORDERED = {"orders_by_month", "orders_by_hour", "orders_by_season", "delay_by_feedback", "top_states", "peak_month"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, CASES[name], ordered=name in ORDERED)
