"""What each order cost and what was paid for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomstar.operators.staged import MONEY


def _money(column: str) -> Column:
    return F.coalesce(F.col(column).cast(MONEY), F.lit(0).cast(MONEY))


def order_months(orders: DataFrame) -> DataFrame:
    """``order_id`` and ``order_month`` (yyyy-MM of the order date), one row per order."""
    return orders.groupBy("order_id").agg(F.date_format(F.max("order_date"), "yyyy-MM").alias("order_month"))


def item_amounts(items: DataFrame) -> DataFrame:
    """One row per order and item number (repeated rows are copies) with its ``amount``: price plus shipping."""
    amount = _money("price") + _money("shipping_cost")
    return items.groupBy("order_id", "order_item_id").agg(F.max("product_id").alias("product_id"), F.max("seller_id").alias("seller_id"), F.max(amount.cast(MONEY)).alias("amount"))


def payment_amounts(payments: DataFrame) -> DataFrame:
    """One row per order and payment number (repeated rows are copies) with its ``amount``."""
    return payments.groupBy("order_id", "payment_sequential").agg(F.max(_money("payment_value")).alias("amount"))


def order_outcomes(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id, order_month, due, paid, outcome`` of every order id in any of the tables.

    ``outcome`` is ``empty`` without items and payments, ``no_items`` or ``unpaid`` with only one of
    the two, else ``settled``, ``overpaid`` or ``underpaid``.  The month is NULL for ids that no
    order has.  The three tables are stacked and summed per order rather than joined, so each is
    shuffled as sums only.
    """
    nothing = F.lit(0).cast(MONEY)
    stack = lambda df, month, due, paid, item, payment: df.select("order_id", month.alias("month"), due.alias("due"), paid.alias("paid"), F.lit(item).alias("item"), F.lit(payment).alias("payment"))
    no_month, amount = F.lit(None).cast("string"), F.col("amount")
    summed = (
        stack(order_months(orders), F.col("order_month"), nothing, nothing, False, False)
        .unionByName(stack(item_amounts(items), no_month, amount, nothing, True, False))
        .unionByName(stack(payment_amounts(payments), no_month, nothing, amount, False, True))
        .groupBy("order_id")
        .agg(F.max("month").alias("order_month"), F.sum("due").alias("due"), F.sum("paid").alias("paid"), F.bool_or("item").alias("has_items"), F.bool_or("payment").alias("has_payments"))
    )
    outcome = (
        F.when(~F.col("has_items") & ~F.col("has_payments"), "empty")
        .when(~F.col("has_items"), "no_items")
        .when(~F.col("has_payments"), "unpaid")
        .when(F.abs(F.col("due") - F.col("paid")) < F.lit(0.005).cast("decimal(4,3)"), "settled")
        .when(F.col("paid") > F.col("due"), "overpaid")
        .otherwise("underpaid")
    )
    return summed.select("order_id", "order_month", "due", "paid", outcome.alias("outcome"))


def reconciliation_totals(outcomes: DataFrame) -> DataFrame:
    """Orders and amounts per month and outcome."""
    return outcomes.groupBy("order_month", "outcome").agg(
        F.count("*").alias("orders"), F.sum("due").cast("double").alias("amount_due"), F.sum("paid").cast("double").alias("amount_paid")
    )


def revenue_shares(items: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id, order_item_id, product_id, seller_id, share``: what was paid for each item.

    An order's payments are split in proportion to price plus shipping, or evenly where these are
    0.  Payments of orders without items have one row without item, product and seller; items of
    unpaid orders have share 0.
    """
    bought = item_amounts(items)
    sums = bought.groupBy("order_id").agg(F.sum("amount").alias("whole"), F.count("*").alias("items"))
    paid = payment_amounts(payments).groupBy("order_id").agg(F.sum("amount").cast("double").alias("paid"))
    split = bought.join(sums, "order_id").join(paid, "order_id", "full")
    part = F.when(F.col("items").isNull(), 1.0).when(F.col("whole") == 0, 1 / F.col("items")).otherwise(F.col("amount").cast("double") / F.nullif("whole", F.lit(0)).cast("double"))
    return split.select("order_id", "order_item_id", "product_id", "seller_id", (F.coalesce("paid", F.lit(0.0)) * part).alias("share"))


def revenue_by_category(shares: DataFrame, orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue and distinct orders per month and category from ``revenue_shares``.

    The category is NULL for items of unknown products and payments without items; an order counts
    in each of its categories.
    """
    category = dim_products.select(F.col("ProductID").alias("product_id"), "ProductCategory")
    per_order = shares.join(category, "product_id", "left").groupBy("order_id", "ProductCategory").agg(F.sum("share").alias("share"))
    return (
        per_order.join(order_months(orders), "order_id", "left")
        .groupBy("order_month", "ProductCategory")
        .agg(F.count("*").alias("orders"), F.sum("share").alias("revenue"))
    )
