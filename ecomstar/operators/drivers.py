"""What lies behind a change in orders, and behind low review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomstar.functions import payment_bucket

TRAITS = ("UserState", "ProductCategory", "PaymentMethod")
NO_TRAIT = "(none)"


def order_change_drivers(fact: DataFrame, dim_products: DataFrame, dim_payments: DataFrame, month_before: str = "2018-07", month_after: str = "2018-09") -> DataFrame:
    """How fact rows changed between two months (yyyy-MM), by buyer state, category and payment method.

    One row per segment, which fixes none, some or all of the three traits (NULL where not fixed):
    ``orders_before``, ``orders_after``, ``change`` and its ``share`` of the whole change.  Rows
    without a trait count as ``(none)``.  The two months are counted per product, payment and state
    before the dimensions are joined, and per combination of traits before the segments are formed.
    """
    before, after = (int(month.replace("-", "")) for month in (month_before, month_after))
    month = F.floor(F.col("OrderDateKey") / 100)
    counts = (
        fact.where(month.isin(before, after))
        .groupBy("UserState", "ProductID", "PaymentID")
        .agg(F.count_if(month == before).alias("orders_before"), F.count_if(month == after).alias("orders_after"))
        .join(dim_products.select("ProductID", "ProductCategory"), "ProductID", "left")
        .join(dim_payments.select("PaymentID", payment_bucket("PaymentType").alias("PaymentMethod")), "PaymentID", "left")
    )
    named = [F.coalesce(F.nullif(F.col(trait), F.lit("")), F.lit(NO_TRAIT)).alias(trait) for trait in TRAITS]
    sums = [F.sum(c).alias(c) for c in ("orders_before", "orders_after")]
    segments = counts.groupBy(*named).agg(*sums).cube(*TRAITS).agg(*sums, F.grouping_id().alias("level")).withColumn("change", F.col("orders_after") - F.col("orders_before"))
    whole = segments.where(F.col("level") == (1 << len(TRAITS)) - 1).select(F.col("change").alias("whole"))  # one row
    return segments.crossJoin(F.broadcast(whole)).select(*TRAITS, "orders_before", "orders_after", "change", F.try_divide(F.col("change").cast("double"), F.col("whole")).alias("share"))


def category_pain_points(orders: DataFrame, items: DataFrame, feedback: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Low reviews per product category against what its deliveries alone would lead to expect.

    Returns ``ProductCategory, reviews, low_reviews, expected_low, ratio``.  A review counts once in
    each category of its order; of a review sent again the latest counts, and scores other than 1
    to 5 do not.  Each kind of delivery (on time, late, open) has its own share of low scores, so
    ``ratio`` above 1 points to the products rather than to the carrier.
    """
    reviews = feedback.groupBy("feedback_id", "order_id").agg(F.max_by("feedback_score", "ingest_seq").alias("score")).where(F.col("score").between(1, 5))
    late = F.to_date(F.max("delivered_date")) > F.to_date(F.max("estimated_time_delivery"))
    delivery = orders.groupBy("order_id").agg(F.when(F.max("delivered_date").isNull(), "open").when(late, "late").otherwise("on time").alias("delivery"))
    known = dim_products.select(F.col("ProductID").alias("product_id"), "ProductCategory").where("ProductCategory <> ''")
    categories = items.select("order_id", "product_id").distinct().join(known, "product_id").select("order_id", "ProductCategory").distinct()
    kinds = (
        reviews.join(delivery, "order_id").join(categories, "order_id")
        .groupBy("ProductCategory", "delivery").agg(F.count("*").alias("reviews"), F.count_if(F.col("score") <= 2).alias("low"))
    )
    kind = Window.partitionBy("delivery")  # over one row per category
    expected = F.col("reviews") * F.sum("low").over(kind) / F.sum("reviews").over(kind)
    summed = kinds.withColumn("expected", expected).groupBy("ProductCategory").agg(F.sum("reviews").alias("reviews"), F.sum("low").alias("low_reviews"), F.sum("expected").alias("expected_low"))
    return summed.withColumn("ratio", F.try_divide(F.col("low_reviews").cast("double"), F.col("expected_low")))
