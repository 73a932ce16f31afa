import datetime as dt

from ecomstar.operators.approximate import seller_response_times


def test_every_seller_of_an_order_counts_once(spark):
    start = dt.datetime(2018, 1, 1)
    orders = [(f"o{i}", start, start + dt.timedelta(minutes=90 * i)) for i in range(10)]
    orders += [orders[3], ("early", start, start - dt.timedelta(hours=2)), ("open", start, None)]
    items = [(order[0], "s1") for order in orders] * 2 + [("o4", "s2"), ("o4", "gone"), ("gone", "s2")]
    rows = seller_response_times(
        spark.createDataFrame(orders, "order_id string, order_approved_date timestamp, pickup_date timestamp"),
        spark.createDataFrame(items, "order_id string, seller_id string"),
        spark.createDataFrame([("s1", "Sp"), ("s2", ""), ("s3", "Rj")], "seller_id string, seller_state string"),
    ).collect()
    assert sorted(map(tuple, rows)) == [("", 1, 6.0, 6.0), ("Sp", 11, 6.0, 12.0)]
