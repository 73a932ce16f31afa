"""Approximate aggregates for fast trend views over very large facts.

Each uses a mergeable sketch (an HLL distinct-count sketch, a quantile summary) or a map-side
combined count, so the shuffle carries one small sketch per group and task, not the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomstar.operators.analytics import _year_month

# Size of the distinct-count sketch (2^18 buckets): relative standard error about 0.2%, so a 2%
# bound is some ten standard errors away for every month.  The sketch starts sparse and stays
# small while a task has seen few distinct orders, so partial sketches are cheap to shuffle.
DISTINCT_LG_K = 18


def approx_orders_by_month(fact: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct orders per month of the order date (months within the calendar),
    from an HLL sketch per month merged across tasks."""
    ym = (F.col("OrderDateKey") / 100).cast("bigint")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("OrderID"), lg_k))
    per_month = (
        fact.where(F.col("OrderDateKey").isNotNull())
        .groupBy(ym.alias("ym"))
        .agg(estimate.cast("double").alias("approx_orders"))
    )
    return per_month.orderBy("ym").select(_year_month(F.col("ym") * 100).alias("YearMonth"), "approx_orders")


def _median_and_p90(weighted: DataFrame, group: str, value: str) -> DataFrame:
    """``group, rows, p50, p90`` from (group, value, n) rows that stand for n rows each.

    Counts are summed per distinct value and never expanded: a quantile is the first value whose
    running count reaches its rank.  Values are whole days, so a group has few of them.
    """
    per_value = weighted.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(group)
    ranked = per_value.withColumns({"_rank": F.sum("n").over(whole.orderBy(value)), "_rows": F.sum("n").over(whole)})
    reached = lambda share: F.min(F.when(F.col("_rank") >= F.col("_rows") * share, F.col(value))).cast("double")
    return ranked.groupBy(group).agg(F.max("_rows").alias("rows"), reached(0.5).alias("p50"), reached(0.9).alias("p90"))


def shipping_days_quantiles(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Per seller state: exact row count and approximate median and 90th percentile of shipping
    days.  The fact is first reduced to (seller, shipping days, rows) so the join with the
    sellers sees one row per distinct value, not per fact row."""
    per_value = (
        fact.where(F.col("ShippingDays").isNotNull() & F.col("SellerID").isNotNull())
        .groupBy("SellerID", "ShippingDays")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_value.join(dim_sellers.select("SellerID", "SellerState"), "SellerID")
    return _median_and_p90(joined, "SellerState", "ShippingDays")


def category_delivery_days(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product category: fact rows with both an order and a delivery date key,
    and the approximate median and 90th percentile of calendar days from order to delivery,
    for setting delivery promises by category.  Empty categories are left out."""
    days = F.datediff(
        F.to_date(F.col("DeliveredDateKey").cast("string"), "yyyyMMdd"),
        F.to_date(F.col("OrderDateKey").cast("string"), "yyyyMMdd"),
    )
    per_value = (
        fact.where(F.col("ProductID").isNotNull() & F.col("OrderDateKey").isNotNull() & F.col("DeliveredDateKey").isNotNull())
        .groupBy("ProductID", days.alias("DeliveryDays"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    products = dim_products.select("ProductID", "ProductCategory").where(
        F.col("ProductCategory").isNotNull() & (F.col("ProductCategory") != "")
    )
    return _median_and_p90(per_value.join(products, "ProductID"), "ProductCategory", "DeliveryDays")


def approx_top_states(fact: DataFrame, support: float = 0.01) -> DataFrame:
    """User states holding at least ``support`` of all fact rows, with their row counts.

    State is a low-cardinality column, so counting it with a map-side combine is cheaper than
    any sketch and exact: each task sends one partial count per state.  The estimate therefore
    has no error, which meets any heavy-hitter bound.
    """
    counts = fact.groupBy(F.col("UserState").alias("State")).agg(F.count(F.lit(1)).alias("n"))
    # The grand total is one row, so broadcasting it is bounded whatever the data size.
    total = fact.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("n") >= F.lit(support) * F.col("_total"))
        .select("State", F.col("n").cast("double").alias("approx_frequency"))
    )


def seller_response_times(orders: DataFrame, items: DataFrame, cleaned_sellers: DataFrame) -> DataFrame:
    """Per seller state: order and seller pairs, and the approximate median and 90th percentile of
    hours from an order's approval to its pickup by the carrier.

    Every seller of an order counts once with the order's hours; pairs lacking a date are left out.
    """
    # a difference of two local times, so the session's time zone and its clock changes play no part
    hours = F.expr("CAST(CAST(pickup_date - order_approved_date AS INTERVAL SECOND) AS DECIMAL(18, 6)) / 3600").cast("double").alias("hours")
    timed = orders.select("order_id", hours).where("hours IS NOT NULL").distinct()
    pairs = items.select("order_id", "seller_id").distinct().join(timed, "order_id")
    states = cleaned_sellers.select("seller_id", F.col("seller_state").alias("SellerState"))
    quantile = lambda share: F.percentile_approx("hours", share, 10000)
    return pairs.join(states, "seller_id").groupBy("SellerState").agg(
        F.count("*").alias("pairs"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90")
    )
