"""Calendar and clock keys, delivery measures and the order-item fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecomstar.functions.keys import in_calendar_date_key_sql, time_key_sql
from ecomstar.operators.calendar import DEFAULT_END, DEFAULT_START

# The five timestamps of an order and the role names of their keys.
TIMESTAMP_ROLES = (
    ("order_date", "Order"),
    ("delivered_date", "Delivered"),
    ("estimated_time_delivery", "EstimatedDelivery"),
    ("order_approved_date", "OrderApproved"),
    ("pickup_date", "Pickup"),
)

DATE_KEY_COLUMNS = tuple(f"{role}DateKey" for _, role in TIMESTAMP_ROLES)
TIME_KEY_COLUMNS = tuple(f"{role}TimeKey" for _, role in TIMESTAMP_ROLES)

# The fact's fixed schema, in column order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.StringType()),
        T.StructField("UserID", T.StringType()),
        T.StructField("ProductID", T.StringType()),
        T.StructField("SellerID", T.StringType()),
        T.StructField("PaymentID", T.StringType()),
        T.StructField("FeedbackID", T.StringType()),
        T.StructField("OrderDateKey", T.LongType()),
        T.StructField("OrderTimeKey", T.LongType()),
        T.StructField("PaymentValue", T.DoubleType()),
        T.StructField("UserState", T.StringType()),
        T.StructField("DeliveredDateKey", T.LongType()),
        T.StructField("DeliveredTimeKey", T.LongType()),
        T.StructField("DeliveryDelayCheck", T.StringType()),
        T.StructField("DeliveryDelayDays", T.IntegerType()),
        T.StructField("EstimatedDeliveryDateKey", T.LongType()),
        T.StructField("EstimatedDeliveryTimeKey", T.LongType()),
        T.StructField("OrderApprovedDateKey", T.LongType()),
        T.StructField("OrderApprovedTimeKey", T.LongType()),
        T.StructField("OrderStatus", T.StringType()),
        T.StructField("PickupDateKey", T.LongType()),
        T.StructField("PickupTimeKey", T.LongType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("ShippingDays", T.IntegerType()),
    ]
)


def key_sql(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> dict[str, str]:
    """The ten calendar and clock keys of an order row as SQL text, by fact column name.

    A date key is NULL when the date falls outside ``[start, end]``; the time key is always set
    for a non-NULL timestamp.
    """
    cols: dict[str, str] = {}
    for ts, role in TIMESTAMP_ROLES:
        cols[f"{role}DateKey"] = in_calendar_date_key_sql(ts, start, end)
        cols[f"{role}TimeKey"] = time_key_sql(ts)
    return cols


def measure_sql(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> dict[str, str]:
    """Late flag, days late floored at 0, and shipping days as SQL text, by fact column name."""
    keys = key_sql(start, end)
    delivered, estimated = keys["DeliveredDateKey"], keys["EstimatedDeliveryDateKey"]
    both = f"({delivered}) IS NOT NULL AND ({estimated}) IS NOT NULL"
    diff = "datediff(to_date(delivered_date), to_date(estimated_time_delivery))"
    return {
        "DeliveryDelayCheck": f"CASE WHEN {both} AND ({delivered}) > ({estimated}) THEN 'TRUE' ELSE 'FALSE' END",
        "DeliveryDelayDays": f"CAST(CASE WHEN {both} THEN CASE WHEN {diff} < 0 THEN 0 ELSE {diff} END END AS INT)",
        "ShippingDays": "CAST(datediff(to_date(delivered_date), to_date(pickup_date)) AS INT)",
    }


def key_columns(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> dict[str, Column]:
    """``key_sql`` as Columns."""
    return {n: F.expr(e) for n, e in key_sql(start, end).items()}


def measure_columns(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> dict[str, Column]:
    """``measure_sql`` as Columns."""
    return {n: F.expr(e) for n, e in measure_sql(start, end).items()}


def date_time_keys(orders: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per order row: ``order_id`` and its ten calendar and clock keys."""
    keys = key_sql(start, end)
    ordered = [name for pair in zip(DATE_KEY_COLUMNS, TIME_KEY_COLUMNS) for name in pair]
    return orders.selectExpr("order_id", *[f"{keys[n]} AS {n}" for n in ordered])


def delivery_measures(orders: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per order row: ``order_id``, the late flag, days late and shipping days."""
    return orders.selectExpr("order_id", *[f"{e} AS {n}" for n, e in measure_sql(start, end).items()])


def frequent_values(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values that more than ``share`` of the rows hold: at most ``1 / share`` rows, so safe to broadcast."""
    all_rows = df.agg(F.count("*")).scalar()
    return df.groupBy(column).agg(F.count("*").alias("_n")).where(F.col("_n") > share * all_rows).select(column)


def _with_user_state(rows: DataFrame, dim_users: DataFrame, frequent_users: DataFrame | None) -> DataFrame:
    """Look up ``UserState`` by ``user_id``.

    Frequent users are looked up by a broadcast.  In the shuffled lookup of all others, the rows of
    frequent users go by their order id, which is no user's id, so they spread over all tasks.
    """
    users = dim_users.select(F.col("UserID").alias("_uid"), "UserState")
    if frequent_users is None:
        return rows.join(users, rows["user_id"] == users["_uid"], "left").drop("_uid")
    few = users.join(F.broadcast(frequent_users.toDF("_uid")), "_uid", "left_semi").select(F.col("_uid").alias("_frequent"), F.col("UserState").alias("_frequent_state"))
    rows = rows.join(F.broadcast(few), F.col("user_id") == F.col("_frequent"), "left")
    key = F.when(F.col("_frequent").isNull(), F.col("user_id")).otherwise(F.concat(F.lit("order "), "order_id"))
    found = rows.join(users, key == F.col("_uid"), "left")
    return found.withColumn("UserState", F.when(F.col("_frequent").isNull(), F.col("UserState")).otherwise(F.col("_frequent_state")))


def fact_order_items(
    orders_d: DataFrame,
    order_item_d: DataFrame,
    dim_payments: DataFrame,
    dim_users: DataFrame,
    dim_feedbacks: DataFrame | None = None,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    frequent_users: DataFrame | None = None,
) -> DataFrame:
    """The order-item fact: each cleaned order row (one per feedback) times its item groups,
    with payment, feedback, user-state lookups, calendar and clock keys and delivery measures.

    Join plan: ``orders_d`` comes out of its feedback join partitioned by order id, and items
    and payments join on that same key, so the order rows are not shuffled again; only the
    user-state lookup re-partitions (by user id), once, at the end.  Without ``frequent_users`` the
    orders are stored ones, which have no partitioning to keep: their users are looked up first, while
    the rows are few and short.  An order without items keeps one row with NULL product, seller and
    quantity.

    ``FeedbackID`` is looked up in ``dim_feedbacks`` when it is given.  When ``orders_d`` and
    the feedback dimension come from the same ``clean_feedback`` result (as in the warehouse
    build) every attached id has its dimension row, so the lookup is skipped and the id is used
    as is.

    ``frequent_users`` (one column of user ids, see ``frequent_values``) keeps a buyer with very many
    orders from filling one task.  A stored ``dim_users`` does not need it: adaptive execution then
    splits that buyer's rows itself.
    """
    o = orders_d.select("order_id", "user_id", "order_status", "feedback_id", *[ts for ts, _ in TIMESTAMP_ROLES])
    if dim_feedbacks is not None:
        fb = dim_feedbacks.select(F.col("FeedbackID"))
        o = o.join(fb, o["feedback_id"] == fb["FeedbackID"], "left").drop("feedback_id")
    else:
        o = o.withColumnRenamed("feedback_id", "FeedbackID")
    if frequent_users is None:
        o = _with_user_state(o, dim_users, None)
    items = order_item_d.select(
        F.col("order_id").alias("_item_order"), "product_id", "seller_id", "quantity"
    )
    pay = dim_payments.select("PaymentID", "PaymentValue")
    f = o.join(items, o["order_id"] == items["_item_order"], "left")
    f = f.join(pay, f["order_id"] == pay["PaymentID"], "left")
    if frequent_users is not None:
        f = _with_user_state(f, dim_users, frequent_users)
    # The joins carry five timestamps instead of the thirteen columns derived from them.
    derived = {**key_columns(start, end), **measure_columns(start, end)}
    f = f.select("order_id", "user_id", "product_id", "seller_id", "PaymentID", "FeedbackID", "PaymentValue", "UserState", "order_status", "quantity", *[e.alias(n) for n, e in derived.items()])
    return f.select(
        F.col("order_id").alias("OrderID"),
        F.col("user_id").alias("UserID"),
        F.col("product_id").alias("ProductID"),
        F.col("seller_id").alias("SellerID"),
        "PaymentID",
        "FeedbackID",
        "OrderDateKey",
        "OrderTimeKey",
        "PaymentValue",
        "UserState",
        "DeliveredDateKey",
        "DeliveredTimeKey",
        "DeliveryDelayCheck",
        "DeliveryDelayDays",
        "EstimatedDeliveryDateKey",
        "EstimatedDeliveryTimeKey",
        "OrderApprovedDateKey",
        "OrderApprovedTimeKey",
        F.col("order_status").alias("OrderStatus"),
        "PickupDateKey",
        "PickupTimeKey",
        F.col("quantity").cast("int").alias("Quantity"),
        "ShippingDays",
    )
