"""How valuable each buyer is: recency, frequency and spending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomstar.operators.order_accounts import payment_amounts
from ecomstar.operators.ranks import values_at_ranks
from ecomstar.session import shared_root

CENTS = "decimal(24,2)"


def buyer_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``user_id, recency_days, orders, spent`` of every buyer; repeated orders and payments count once."""
    placed = orders.groupBy("order_id").agg(F.max("user_name").alias("user_id"), F.max("order_date").alias("order_date"))
    paid = payment_amounts(payments).groupBy("order_id").agg(F.sum("amount").alias("paid"))
    latest = orders.agg(F.to_date(F.max("order_date")).alias("latest"))
    return (
        placed.join(paid, "order_id", "left")
        .groupBy("user_id")
        .agg(F.to_date(F.max("order_date")).alias("last"), F.count("*").alias("orders"), F.round(F.coalesce(F.sum("paid"), F.lit(0)), 2).cast(CENTS).alias("spent"))
        .crossJoin(F.broadcast(latest))
        .select("user_id", F.datediff("latest", "last").alias("recency_days"), "orders", "spent")
    )


def customer_value_scores(orders: DataFrame, payments: DataFrame, levels: int = 5) -> DataFrame:
    """``buyer_totals`` with a score from 1 to ``levels`` for recency, frequency and spending.

    A buyer's score is 1 + floor(levels * worse / buyers), where worse counts the buyers with a
    strictly worse value, so equal values score alike.  The score rises where the sorted values
    pass a few ranks; these values are looked up, and then every buyer is scored on its own.
    """
    shared_root(orders.sparkSession)
    totals = buyer_totals(orders, payments).withColumn("freshness", -F.col("recency_days")).checkpoint()
    buyers = totals.count()
    steps = [-(-buyers * step // levels) for step in range(1, levels)]

    def score(column: str):
        limits = [F.lit(value).cast(totals.schema[column].dataType) for value in values_at_ranks(totals, column, steps)]
        return sum((F.coalesce(F.col(column) > limit, F.lit(False)).cast("int") for limit in limits), F.lit(1))

    return totals.select(
        "user_id", "recency_days", "orders", F.col("spent").cast("double").alias("spent"),
        score("freshness").alias("recency_score"), score("orders").alias("frequency_score"), score("spent").alias("spending_score"),
    )


CUSTOMER_VALUE_SCORES_SQL = """
WITH placed AS (SELECT order_id, any_value(user_name) AS user_id, any_value(order_date) AS order_date FROM order_dataset GROUP BY 1),
payment AS (
  SELECT order_id, payment_sequential, any_value(coalesce(payment_value, 0)::DECIMAL(24,6)) AS amount FROM payment_dataset GROUP BY 1, 2),
paid AS (SELECT order_id, sum(amount) AS paid FROM payment GROUP BY 1),
buyer AS (
  SELECT user_id, datediff('day', max(order_date)::DATE, (SELECT max(order_date)::DATE FROM order_dataset))::INT AS recency_days,
         count(*) AS orders, round(coalesce(sum(paid), 0), 2)::DOUBLE AS spent
  FROM placed LEFT JOIN paid USING (order_id) GROUP BY 1),
ranked AS (
  SELECT *, count(*) OVER () AS buyers, rank() OVER (ORDER BY recency_days DESC) - 1 AS r,
         rank() OVER (ORDER BY orders) - 1 AS f, rank() OVER (ORDER BY spent) - 1 AS s
  FROM buyer)
SELECT user_id, recency_days, orders, spent, (1 + 5 * r // buyers)::INT AS recency_score,
       (1 + 5 * f // buyers)::INT AS frequency_score, (1 + 5 * s // buyers)::INT AS spending_score
FROM ranked
"""
