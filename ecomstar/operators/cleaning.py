"""Cleaning transforms: staged tables to the intermediate (cleaned) layer.

Each function takes the staged DataFrame(s) and returns the cleaned table.  Lists are built with
explicit ordering (never relying on ``collect_list`` order) and groups are pre-aggregated on the
map side, so a skewed key costs one partial aggregate rather than one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomstar.functions import first_seen_join, snake_to_title, sorted_join, sorted_number_join
from ecomstar.functions.text import title_case_sql
from ecomstar.operators.occurrence import occurrence_number
from ecomstar.operators.staged import fill_staged, money_sum


def clean_payments(payments: DataFrame) -> DataFrame:
    """One row per order: sorted joined sequence numbers, instalments and title-cased types,
    and the summed value.  ``order_id`` becomes ``payment_id``; every row counts, repeats too."""
    p = fill_staged(payments)
    return (
        p.select("order_id", "payment_sequential", "payment_installments", "payment_value", snake_to_title("payment_type").alias("payment_type"))
        .groupBy(F.col("order_id").alias("payment_id"))
        .agg(
            sorted_number_join("payment_sequential").alias("payment_sequential"),
            sorted_number_join("payment_installments").alias("payment_installments"),
            sorted_join("payment_type").alias("payment_type"),
            money_sum("payment_value").alias("payment_value"),
        )
    )


def clean_feedback(feedback: DataFrame, seq: str = "ingest_seq") -> DataFrame:
    """Make feedback ids unique without dropping rows: ``<n>_<id>`` where ``n`` counts the
    earlier rows (by ``seq``) with the same id, from 0.  The score becomes an int."""
    f = fill_staged(feedback, keep=(seq,))
    numbered = occurrence_number(f, ["feedback_id"], seq, name="_n")
    return numbered.select(
        F.concat(F.col("_n").cast("string"), F.lit("_"), F.col("feedback_id")).alias("feedback_id"),
        "order_id",
        F.col("feedback_score").cast("int").alias("feedback_score"),
        "feedback_form_sent_date",
        "feedback_answer_date",
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Category from snake case to title-cased words; other columns pass through."""
    p = fill_staged(products)
    return p.withColumn("product_id", F.col("product_id").cast("string")).withColumn(
        "product_category", snake_to_title("product_category")
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Zip code to text, city and state to title case."""
    s = fill_staged(sellers)
    return s.selectExpr(
        "CAST(seller_id AS STRING) AS seller_id",
        "CAST(seller_zip_code AS STRING) AS seller_zip_code",
        f"{title_case_sql('seller_city')} AS seller_city",
        f"{title_case_sql('seller_state')} AS seller_state",
    )


def clean_users(users: DataFrame, seq: str = "ingest_seq") -> DataFrame:
    """One row per user: distinct zip codes, cities and states, each joined in order of first
    appearance (by ``seq``).

    Repeated addresses are reduced to their first ``seq``, so a user's many records don't meet in
    one task.  The users' addresses are then brought together once, stacked into (user, attribute,
    value) rows and reduced again, so a user's list holds only distinct values.
    """
    u = fill_staged(users, keep=(seq,)).selectExpr(
        "user_name AS user_id",
        f"`{seq}` AS seq",
        "CAST(customer_zip_code AS STRING) AS zip",
        f"{title_case_sql('customer_city')} AS city",
        f"{title_case_sql('customer_state')} AS state",
    )
    addresses = u.groupBy("user_id", "zip", "city", "state").agg(F.min("seq").alias("seq")).repartition("user_id")
    stacked = addresses.selectExpr(
        "user_id",
        "seq",
        "inline(array(named_struct('attr', 'zip', 'value', zip), named_struct('attr', 'city', 'value', city), named_struct('attr', 'state', 'value', state)))",
    )
    firsts = stacked.groupBy("user_id", "attr", "value").agg(F.min("seq").alias("seq"))

    def joined(attr: str) -> F.Column:
        return first_seen_join(f"CASE WHEN attr = '{attr}' THEN struct(seq, value) END")

    return firsts.groupBy("user_id").agg(
        joined("zip").alias("user_zip_code"),
        joined("city").alias("user_city"),
        joined("state").alias("user_state"),
    )


def clean_orders(orders: DataFrame, feedback_d: DataFrame) -> DataFrame:
    """Rename ``user_name`` to ``user_id`` and attach cleaned feedback ids: one row per
    (order row, matching feedback row); an order without feedback keeps one row."""
    o = fill_staged(orders).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("user_name").cast("string").alias("user_id"),
        F.col("order_status").cast("string").alias("order_status"),
        "order_date",
        "order_approved_date",
        "pickup_date",
        "delivered_date",
        "estimated_time_delivery",
    )
    fb = feedback_d.select("order_id", "feedback_id")
    return o.join(fb, "order_id", "left")


def clean_order_items(items: DataFrame) -> DataFrame:
    """One row per (order, product, seller): item numbers sorted and joined, price and shipping
    summed, ``quantity`` the number of lines.  ``pickup_limit_date`` is dropped."""
    i = fill_staged(items)
    return i.groupBy("order_id", "product_id", "seller_id").agg(
        sorted_number_join("order_item_id").alias("order_item_id"),
        money_sum("price").alias("price"),
        money_sum("shipping_cost").alias("shipping_cost"),
        F.count(F.lit(1)).alias("quantity"),
    ).select("order_id", "order_item_id", "price", "shipping_cost", "product_id", "seller_id", "quantity")
