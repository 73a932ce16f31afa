"""The demand forecast against the orders that followed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ecomstar import jobs
from ecomstar.operators import forecast
from ecomstar.sources import staging as st

CUTOFF = dt.date(2018, 9, 3)


def test_forecast_is_close_to_what_followed(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    weekly = forecast.weekly_orders(st.read_table(spark, folder, st.ORDERS), st.read_table(spark, folder, st.ORDER_ITEMS), jobs.clean_products(spark, folder))
    actual = {(r.ProductCategory, r.week_start): r.orders for r in weekly.where((F.col("week_start") >= CUTOFF) & (F.col("week_start") < CUTOFF + dt.timedelta(weeks=8))).collect()}
    expected = {(r.ProductCategory, r.week_start): r.expected_orders for r in jobs.category_demand_forecast(spark, folder).collect()}
    total = sum(actual.get(key, 0) for key in expected)
    assert total >= 3000 and {week for _, week in expected} == {CUTOFF + dt.timedelta(weeks=k) for k in range(8)}
    assert sum(abs(value - actual.get(key, 0)) for key, value in expected.items()) <= 0.25 * total


def test_later_orders_change_no_forecast(spark):
    def rows(extra):
        placed = [(f"o{i}", dt.datetime(2018, 8, 6) + dt.timedelta(days=i)) for i in range(28)] + extra
        orders = spark.createDataFrame(placed, "order_id string, order_date timestamp_ntz")
        items = spark.createDataFrame([(o, "p" if i % 4 else "q") for i, (o, _) in enumerate(placed)] * 2 + [("o1", "none")], "order_id string, product_id string")
        products = spark.createDataFrame([("p", "Toys"), ("q", "Art"), ("r", ""), ("none", None)], "product_id string, product_category string")
        return sorted(map(tuple, forecast.category_demand_forecast(orders, items, products).collect()))

    before = rows([])
    assert before == rows([(f"x{i}", dt.datetime(2018, 9, 3, 0, 0, 1)) for i in range(50)])
    assert [r[0] for r in before] == ["Art"] * 8 + ["Toys"] * 8 and all(r[2] >= 0 for r in before)


def test_cutoff_must_be_a_monday(spark):
    with pytest.raises(ValueError):
        forecast.category_demand_forecast(None, None, None, dt.date(2018, 9, 4))
