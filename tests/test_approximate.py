"""Approximate queries on built rows, checked against exact answers computed here."""

import math


from ecomstar.operators import approximate
from ecomstar.operators.fact import FACT_SCHEMA


def _fact(spark, rows):
    names = [f.name for f in FACT_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_heavy_hitter_states_include_a_hot_state_and_null(spark):
    rows = [{"OrderID": f"o{i}", "UserState": "Hot"} for i in range(700)]
    rows += [{"OrderID": f"n{i}", "UserState": None} for i in range(300)]
    rows += [{"OrderID": f"c{i}", "UserState": f"S{i % 150}"} for i in range(1100)]
    rows += [{"OrderID": "x", "UserState": "Riau, Bali"}] * 25
    out = {r.State: r.approx_frequency for r in approximate.approx_top_states(_fact(spark, rows)).collect()}
    n = len(rows)
    exact = {}
    for r in rows:
        exact[r["UserState"]] = exact.get(r["UserState"], 0) + 1
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert abs(out[s] - c) <= 0.005 * n
    assert all(exact[s] >= 0.005 * n for s in out)
    assert "Hot" in out and None in out


def test_distinct_orders_per_month_within_two_percent(spark):
    rows = []
    for m in range(1, 4):
        for i in range(500 * m):
            rows.append({"OrderID": f"{m}-{i % (400 * m)}", "OrderDateKey": 20180000 + m * 100 + 1 + i % 28})
    rows.append({"OrderID": "lost", "OrderDateKey": None})
    out = {r.YearMonth: r.approx_orders for r in approximate.approx_orders_by_month(_fact(spark, rows)).collect()}
    assert set(out) == {"2018-01", "2018-02", "2018-03"}
    for m in range(1, 4):
        assert abs(out[f"2018-0{m}"] - 400 * m) <= 0.02 * 400 * m


def test_shipping_quantiles_rank_bounds(spark):
    days = [d % 37 - 3 for d in range(2000)] + [None] * 10
    rows = [{"OrderID": f"o{i}", "SellerID": "s1" if i % 3 else "s2", "ShippingDays": d} for i, d in enumerate(days)]
    sellers = spark.createDataFrame([("s1", "A"), ("s2", "B")], "SellerID string, SellerState string")
    got = {r.SellerState: r for r in approximate.shipping_days_quantiles(_fact(spark, rows), sellers).collect()}
    for seller, state in (("s1", "A"), ("s2", "B")):
        values = sorted(r["ShippingDays"] for r in rows if r["SellerID"] == seller and r["ShippingDays"] is not None)
        assert got[state].rows == len(values)
        for q, est in ((0.5, got[state].p50), (0.9, got[state].p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_category_delivery_days_rank_bounds(spark):
    rows = []
    for i in range(1500):
        rows.append({"OrderID": f"o{i}", "ProductID": "p1" if i % 4 else "p2", "OrderDateKey": 20180101,
                     "DeliveredDateKey": 20180102 + (i * 7) % 27})
    rows += [{"OrderID": "u", "ProductID": "p1", "OrderDateKey": 20180101, "DeliveredDateKey": None},
             {"OrderID": "v", "ProductID": "p3", "OrderDateKey": 20180101, "DeliveredDateKey": 20180105}]
    products = spark.createDataFrame([("p1", "Bed Bath"), ("p2", "Toys"), ("p3", "")], "ProductID string, ProductCategory string")
    got = {r.ProductCategory: r for r in approximate.category_delivery_days(_fact(spark, rows), products).collect()}
    assert set(got) == {"Bed Bath", "Toys"}
    for product, category in (("p1", "Bed Bath"), ("p2", "Toys")):
        values = sorted(r["DeliveredDateKey"] - 20180101 for r in rows if r["ProductID"] == product and r["DeliveredDateKey"])
        assert got[category].rows == len(values)
        for q, est in ((0.5, got[category].p50), (0.9, got[category].p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))
