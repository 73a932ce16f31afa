"""A buyer with a third of all orders does not fill one task of the fact."""

import datetime as dt

from pyspark.sql import functions as F

from ecomstar.plans.layers import cleaned_layer, star_schema
from ecomstar.sources import staging as st


def test_rows_of_a_frequent_user_are_spread(spark):
    day = dt.datetime(2017, 5, 1)
    rows = {
        st.ORDERS: [(f"o{i}", "hot" if i % 3 == 0 else f"u{i}", "delivered", day, day, day, day, day, day) for i in range(3000)],
        st.ORDER_ITEMS: [(f"o{i}", 1, "p", "s", day, 1.0, 1.0) for i in range(3000)],
        st.PAYMENTS: [("o1", 1, "voucher", 1, 1.0)],
        st.FEEDBACK: [("f", "o1", 5, day, day, 1)],
        st.USERS: [("hot", 1, "x", "BALI", 1), ("hot", 1, "x", "RIAU", 2)] + [(f"u{i}", 1, "x", "BALI", i) for i in range(0, 3000, 2)],
    }
    inputs = {name: spark.createDataFrame(data, st.STAGED_SCHEMAS[name]) for name, data in rows.items()}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fact = star_schema(cleaned_layer(spark, inputs)).fact_order_items.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(fact) == 3000
    hot = [row for row in fact if row.UserID == "hot"]
    assert len(hot) == 1000 and {row.UserState for row in hot} == {"Bali, Riau"}
    assert all(row.UserState == ("Bali" if int(row.UserID[1:]) % 2 == 0 else None) for row in fact if row.UserID != "hot")
    assert max(sum(row.task == task for row in hot) for task in {row.task for row in hot}) < 250
