"""Accounts, buyers, baskets and drivers: reference SQL on the tables, hand-made cases beside it."""

import datetime as dt
import os
import random

import pytest
from compare import assert_same_rows

from ecomstar import jobs
from ecomstar.operators import baskets, buyers, drivers, drivers_sql, order_accounts, order_accounts_sql
from ecomstar.operators.ranks import values_at_ranks

CASES = {
    "payment_reconciliation": order_accounts_sql.PAYMENT_RECONCILIATION_SQL,
    "revenue_by_category": order_accounts_sql.REVENUE_BY_CATEGORY_SQL,
    "customer_value_scores": buyers.CUSTOMER_VALUE_SCORES_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_change_drivers": drivers_sql.ORDER_CHANGE_DRIVERS_SQL,
    "category_pain_points": drivers_sql.CATEGORY_PAIN_POINTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, CASES[name])


ITEMS = "order_id string, order_item_id long, product_id string, seller_id string, price double, shipping_cost double"
PAYMENTS = "order_id string, payment_sequential long, payment_value double"


def test_every_outcome_and_no_lost_money(spark):
    day = dt.datetime(2018, 1, 5)
    orders = spark.createDataFrame([(o, "u", day) for o in ("settled", "over", "under", "unpaid", "empty", "empty")], "order_id string, user_name string, order_date timestamp_ntz")
    items = spark.createDataFrame([(o, 1, "p", "s", 0.1, 0.2) for o in ("settled", "settled", "over", "under", "unpaid", "stray")], ITEMS)
    payments = spark.createDataFrame([("settled", 1, 0.3), ("settled", 1, 0.3), ("over", 1, 5.0), ("under", 1, None), ("cash", 1, 2.0)], PAYMENTS)
    rows = {r.order_id: (r.order_month, float(r.due), float(r.paid), r.outcome) for r in order_accounts.order_outcomes(orders, items, payments).collect()}
    assert rows == {
        "settled": ("2018-01", 0.3, 0.3, "settled"), "over": ("2018-01", 0.3, 5.0, "overpaid"), "under": ("2018-01", 0.3, 0.0, "underpaid"),
        "unpaid": ("2018-01", 0.3, 0.0, "unpaid"), "empty": ("2018-01", 0.0, 0.0, "empty"), "stray": (None, 0.3, 0.0, "unpaid"), "cash": (None, 0.0, 2.0, "no_items"),
    }


def test_payments_are_split_over_items_once(spark):
    items = spark.createDataFrame([("a", 1, "p", "s", 3.0, 0.0), ("a", 1, "p", "s", 3.0, 0.0), ("a", 2, "q", "s", 0.5, 0.5), ("b", 1, "p", "s", 0.0, None), ("b", 2, "q", "s", None, 0.0), ("c", 1, "p", "s", 1.0, 1.0)], ITEMS)
    payments = spark.createDataFrame([("a", 1, 6.0), ("a", 2, 2.0), ("b", 1, 4.0), ("d", 1, 9.0)], PAYMENTS)
    shares = {(r.order_id, r.order_item_id): r.share for r in order_accounts.revenue_shares(items, payments).collect()}
    assert shares == {("a", 1): 6.0, ("a", 2): 2.0, ("b", 1): 2.0, ("b", 2): 2.0, ("c", 1): 0.0, ("d", None): 9.0}


def test_values_at_ranks_match_sorting(spark):
    draw = random.Random(4)
    values = [draw.choice([7, draw.randrange(1000), None]) for _ in range(3000)]  # one value holds a third of the rows
    ranked = sorted(v for v in values if v is not None)
    ranks = [1, 2, 500, 1200, len(ranked), len(ranked) + 1]
    got = values_at_ranks(spark.createDataFrame([(v,) for v in values], "v int"), "v", ranks)
    assert got == [*(ranked[r - 1] for r in ranks[:-1]), None]


def test_pairs_of_a_hot_product(spark):
    rows = [(f"o{i}", "hot") for i in range(300)] + [(f"o{i}", f"p{i % 7}") for i in range(0, 300, 3)] + [("o0", "hot"), ("single", "z")]
    got = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()}
    assert set(got) == {("hot", f"p{k}") for k in range(7)}
    assert sum(r.orders_together for r in got.values()) == 100
    assert all(r.orders_a == 300 and r.lift == pytest.approx(r.orders_together * 301 / (300 * r.orders_b)) for r in got.values())


def test_segments_of_a_month_without_orders(spark):
    fact = spark.createDataFrame([("DE", "p", "y", 20180703), (None, "x", None, 20180704)], "UserState string, ProductID string, PaymentID string, OrderDateKey long")
    products, payments = spark.createDataFrame([("p", "")], "ProductID string, ProductCategory string"), spark.createDataFrame([("y", "Voucher")], "PaymentID string, PaymentType string")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in drivers.order_change_drivers(fact, products, payments).collect()}
    assert rows[None, None, None] == (2, 0, -2, 1.0)
    assert rows["(none)", None, None] == rows[None, None, "Voucher"] == (1, 0, -1, 0.5) and rows[None, "(none)", None] == (2, 0, -2, 1.0)
