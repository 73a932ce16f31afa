"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, how often, and the lift over chance.

    Returns ``product_a, product_b`` (the smaller id first), ``orders_together``, ``orders_a``,
    ``orders_b`` and ``lift``.  Only orders with several products enter the pairing, which joins
    them with themselves on the order id; the sides share one shuffle.
    """
    held = items.select("order_id", "product_id").distinct()
    several = held.groupBy("order_id").agg(F.count("product_id").alias("products")).where("products > 1")
    mixed = held.join(several, "order_id", "left_semi")
    a, b = (mixed.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    together = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    per_product = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    counts = {name: per_product.select(F.col("product_id").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}")) for name in "ab"}
    orders = items.agg(F.count_distinct("order_id").alias("all_orders"))
    lift = F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        together.join(counts["a"], "product_a").join(counts["b"], "product_b").crossJoin(F.broadcast(orders))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_item_dataset),
per_product AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(p.orders) AS orders_a, any_value(q.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_item_dataset) / (any_value(p.orders)::DOUBLE * any_value(q.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN per_product p ON p.product_id = a.product_id JOIN per_product q ON q.product_id = b.product_id
GROUP BY 1, 2
"""
