"""Hand-built rows with answers worked out by hand, including odd and skewed inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ecomstar.functions import parse_timestamp, payment_bucket, title_case
from ecomstar.operators import analytics, calendar, cleaning, fact, inference
from ecomstar.operators.occurrence import occurrence_number

T = dt.datetime


def test_title_case_runs(spark):
    df = spark.createDataFrame([("KAB. TOLI-TOLI",), ("DKI JAKARTA",), ("são paulo",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Kab. Toli-Toli", "Dki Jakarta", "São Paulo", "", None]


def test_clean_payments_sorts_each_list_on_its_own(spark):
    rows = [("o1", 1, "voucher", 10, 5.0), ("o1", 2, "credit_card", 2, 7.5), ("o2", 1, "blipay", None, None)]
    df = spark.createDataFrame(rows, "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value double")
    got = {r.payment_id: r for r in cleaning.clean_payments(df).collect()}
    assert got["o1"].payment_sequential == "1, 2"
    assert got["o1"].payment_installments == "2, 10"
    assert got["o1"].payment_type == "Credit Card, Voucher"
    assert got["o1"].payment_value == 12.5
    assert got["o2"].payment_installments == "0" and got["o2"].payment_value == 0.0


def test_clean_feedback_prefixes_every_id_in_arrival_order(spark):
    rows = [("a", "o1", 5, 1), ("b", "o2", None, 2), ("a", "o3", 4, 3)]
    df = spark.createDataFrame(rows, "feedback_id string, order_id string, feedback_score long, ingest_seq long").withColumn(
        "feedback_form_sent_date", F.lit(None).cast("timestamp_ntz")
    ).withColumn("feedback_answer_date", F.lit(None).cast("timestamp_ntz"))
    got = {r.order_id: (r.feedback_id, r.feedback_score) for r in cleaning.clean_feedback(df).collect()}
    assert got == {"o1": ("0_a", 5), "o2": ("0_b", 0), "o3": ("1_a", 4)}


def test_occurrence_number_splits_a_hot_key_and_matches_brute_force(spark):
    # One key holds half the rows and spans many sequence blocks.
    rows = [("hot", i) for i in range(0, 4000, 3)] + [(f"k{i % 7}", i) for i in range(1, 4000, 3)]
    df = spark.createDataFrame(rows, "k string, seq long")
    got = {(r.k, r.seq): r.n for r in occurrence_number(df, ["k"], "seq", "n", block=100).collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        for n, s in enumerate(sorted(s for k, s in rows if k == key)):
            expected[(key, s)] = n
    assert got == expected


def test_clean_users_first_seen_distinct(spark):
    rows = [("u", 1, "x", "RIAU", 1), ("u", 2, "x", "BALI", 2), ("u", 1, "y", "riau", 3), ("u", None, None, " Riau", 4)]
    df = spark.createDataFrame(rows, "user_name string, customer_zip_code long, customer_city string, customer_state string, ingest_seq long")
    r = cleaning.clean_users(df).collect()[0]
    assert (r.user_zip_code, r.user_city, r.user_state) == ("1, 2, 0", "X, Y, ", "Riau, Bali,  Riau")


def test_clean_order_items_groups_and_keeps_hyphenated_ids(spark):
    rows = [("o", 10, "p-1", "s", 3.0, 1.0), ("o", 2, "p-1", "s", 3.0, None), ("o", 1, "p-2", "s", None, 0.5)]
    df = spark.createDataFrame(rows, "order_id string, order_item_id long, product_id string, seller_id string, price double, shipping_cost double")
    got = {r.product_id: r for r in cleaning.clean_order_items(df).collect()}
    assert (got["p-1"].order_item_id, got["p-1"].price, got["p-1"].shipping_cost, got["p-1"].quantity) == ("2, 10", 6.0, 1.0, 2)
    assert got["p-2"].price == 0.0


def test_calendar_and_clock_rows(spark):
    d = {r.DateKey: r for r in calendar.date_dimension(spark, dt.date(2018, 1, 1), dt.date(2018, 1, 31)).collect()}
    r = d[20180107]
    assert (r.DayName, r.DayOfWeek, r.IsWeekend, r.Season, r.MonthName, r.Quarter) == ("Sunday", 6, 1, "Winter", "January", 1)
    assert len(calendar.date_dimension(spark).collect()) == 922
    t = {r.TimeKey: r for r in calendar.time_dimension(spark).collect()}
    assert len(t) == 1440
    assert (t[100].TimeOfDay, t[60000].TimeOfDay, t[120000].AM_PM, t[120000].TimeOfDay) == ("Night", "Morning", "PM", "Afternoon")
    assert t[100].Time == "00:01:00"


def _orders(spark, rows):
    schema = (
        "order_id string, user_name string, order_status string, order_date timestamp_ntz, order_approved_date timestamp_ntz, "
        "pickup_date timestamp_ntz, delivered_date timestamp_ntz, estimated_time_delivery timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def test_keys_and_delivery_measures(spark):
    est = T(2018, 3, 10)
    rows = [
        ("early", "u", "delivered", T(2018, 3, 1, 9, 30, 59), None, T(2018, 3, 2), T(2018, 3, 8), est),
        ("sameday", "u", "delivered", T(2018, 3, 1), None, T(2018, 3, 12), T(2018, 3, 10, 23, 0), est),
        ("late", "u", "delivered", T(2018, 3, 1), None, T(2018, 3, 2), T(2018, 3, 13, 1, 0), est),
        ("never", "u", "shipped", T(2018, 3, 1), None, T(2018, 3, 2), None, est),
        ("outside", "u", "delivered", T(2015, 3, 1, 9, 30, 59), None, None, None, est),
    ]
    o = _orders(spark, rows)
    m = {r.order_id: (r.DeliveryDelayCheck, r.DeliveryDelayDays, r.ShippingDays) for r in fact.delivery_measures(o).collect()}
    assert m["early"] == ("FALSE", 0, 6)
    assert m["sameday"] == ("FALSE", 0, -2)
    assert m["late"] == ("TRUE", 3, 11)
    assert m["never"] == ("FALSE", None, None)
    k = {r.order_id: r for r in fact.date_time_keys(o).collect()}
    assert (k["outside"].OrderDateKey, k["outside"].OrderTimeKey) == (None, 93000)
    assert k["early"].OrderDateKey == 20180301


def test_fact_fan_out_and_revenue(spark):
    o = _orders(spark, [("o", "u", "delivered", T(2018, 3, 1), None, None, None, T(2018, 3, 10))])
    fb = spark.createDataFrame([("0_f1", "o"), ("0_f2", "o")], "feedback_id string, order_id string")
    orders_d = cleaning.clean_orders(o, fb)
    items = spark.createDataFrame([("o", "1", 1.0, 0.0, "p1", "s", 1), ("o", "2", 1.0, 0.0, "p2", "s", 1)],
                                  "order_id string, order_item_id string, price double, shipping_cost double, product_id string, seller_id string, quantity long")
    pay = spark.createDataFrame([("o", 100.0, "1", "1", "Voucher")], "PaymentID string, PaymentValue double, PaymentInstallments string, PaymentSequential string, PaymentType string")
    users = spark.createDataFrame([("u", "1", "C", "Riau")], "UserID string, UserZIPCode string, UserCity string, UserState string")
    f = fact.fact_order_items(orders_d, items, pay, users)
    assert f.count() == 4
    assert analytics.total_orders(f).first()[0] == 1
    assert analytics.total_revenue(f).first()[0] == 400.0
    assert analytics.revenue_per_order(f).first()[0] == 100.0
    assert f.schema == fact.FACT_SCHEMA or [x.name for x in f.schema] == [x.name for x in fact.FACT_SCHEMA]


def test_metrics_of_an_empty_fact_are_zero(spark):
    empty = spark.createDataFrame([], fact.FACT_SCHEMA)
    assert analytics.total_orders(empty).first()[0] == 0
    assert analytics.total_revenue(empty).first()[0] == 0.0
    assert analytics.average_installments(empty).first()[0] == 0.0
    assert analytics.delayed_orders(empty).first()[0] == 0
    assert tuple(analytics.dashboard_kpis(empty).first()) == (0, 0.0, 0.0, 0)


def test_payment_buckets(spark):
    df = spark.createDataFrame([("Blipay",), ("Debit Card",), ("Voucher, Voucher",), ("CREDIT CARD",), (" Credit Card",)], "t string")
    assert [r[0] for r in df.select(payment_bucket("t")).collect()] == ["Blipay", "Others", "Others", "Credit Card", "Others"]


def test_route_minimum_and_category_filter(spark):
    base = dict.fromkeys([f.name for f in fact.FACT_SCHEMA])
    rows = []
    for i in range(9):
        rows.append({**base, "OrderID": f"a{i}", "UserID": "u1", "SellerID": "s1", "DeliveryDelayDays": 0})
    for i in range(10):
        rows.append({**base, "OrderID": f"b{i}", "UserID": "u2", "SellerID": "s1", "DeliveryDelayDays": 2 if i < 5 else None, "ShippingDays": 4})
    f = spark.createDataFrame([tuple(r[k] for k in base) for r in rows], fact.FACT_SCHEMA)
    sellers = spark.createDataFrame([("s1", "C", "S", "1")], "SellerID string, SellerCity string, SellerState string, SellerZIPCode string")
    users = spark.createDataFrame([("u1", "1", "C", "A"), ("u2", "1", "C", "B")], "UserID string, UserZIPCode string, UserCity string, UserState string")
    r = analytics.route_logistics(f, sellers, users).collect()
    assert len(r) == 1 and r[0].UserState == "B"
    assert (r[0].TotalOrders, r[0].TotalOrdersDelayed, r[0].AverageDeliveryDelay, r[0].AvgShippingDays, r[0].DelayPercentage) == (10, 5, 2.0, 4.0, 50.0)


def test_timestamp_layouts(spark):
    vals = ["2017-01-05 10:00:00", "2017-01-05T10:00:00", "05/01/2017 10:07", "2017-13-45 10:00:00", "N/A", "-", "2017-01-05", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [T(2017, 1, 5, 10), T(2017, 1, 5, 10), T(2017, 1, 5, 10, 7), None, None, None, None, None]


def test_inference_any_value_decides(spark):
    rows = [("1.0", "1.5", "2018-01-02 03:04:05", None, "x"), ("007", "abc", "bad", None, "1"), (None, None, None, None, "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    types = inference.inferred_types(df)
    assert types == {"a": "bigint", "b": "double", "c": "timestamp_ntz", "d": "string", "e": "bigint"}
    out = inference.coerce_and_fill(df, types).collect()
    assert [r.a for r in out] == [1, 7, 0]
    assert [r.b for r in out] == [1.5, 0.0, 0.0]
    assert [r.c for r in out] == [T(2018, 1, 2, 3, 4, 5), None, None]
    assert [r.d for r in out] == ["", "", ""]
    assert [r.e for r in out] == [0, 1, 0]


def test_coerce_date_columns_only_touches_date_names(spark):
    df = spark.createDataFrame([("2018-01-02 03:04:05", "2018-01-02 03:04:05")], "Pickup_Date string, estimated_time_delivery string")
    r = inference.coerce_date_columns(df).first()
    assert r.Pickup_Date == T(2018, 1, 2, 3, 4, 5) and r.estimated_time_delivery == "2018-01-02 03:04:05"


def _responses(spark, rows):
    return spark.createDataFrame(rows, "request_id long, endpoint string, requested_at timestamp_ntz, status_code int, body string")


@pytest.mark.parametrize("month,expected", [(None, ("2018-02", 2)), ("2018-01", ("2018-01", 1)), ("2017-01", None)])
def test_peak_month(spark, month, expected):
    f = spark.createDataFrame([(20180101,), (20180201,), (20180202,), (None,)], "OrderDateKey long")
    rows = analytics.peak_month(f, month).collect()
    assert (tuple(rows[0]) if rows else None) == expected


def test_inference_modes_and_overrides(spark):
    rows = [("007", "12", "2018-01-02 03:04:05"), ("abc", "13", "soon"), (None, "14", None)]
    df = spark.createDataFrame(rows, "id string, n string, t string")
    assert inference.inferred_types(df) == {"id": "bigint", "n": "bigint", "t": "timestamp_ntz"}
    assert inference.inferred_types(df, mode="all") == {"id": "string", "n": "bigint", "t": "string"}
    assert inference.inferred_types(df, overrides={"id": "string"})["id"] == "string"


def test_revenue_per_order_option(spark):
    f = spark.createDataFrame([("o", 100.0), ("o", 100.0), ("p", 5.0)], "OrderID string, PaymentValue double")
    assert analytics.total_revenue(f).first()[0] == 205.0
    assert analytics.total_revenue(f, per_order=True).first()[0] == 105.0
