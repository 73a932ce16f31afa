"""Dashboard analytics over the order-item fact.

Counts are of fact rows unless stated: an order appears once per item group and feedback, and
its whole payment is repeated on each of its rows.  Queries that join one dimension first
pre-aggregate the fact on the join key, so the join sees one row per key instead of every fact
row.  Those that join two do not: hardly any pair of ids repeats, so grouping by pairs would only
shuffle the rows once more.  Adaptive execution splits the rows of a hot key there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomstar.functions import payment_bucket
from ecomstar.operators.calendar import season_of_date_key
from ecomstar.operators.staged import MONEY

SEASON_ORDER = ("Spring", "Summer", "Fall", "Winter")


def _delayed() -> Column:
    d, e = F.col("DeliveredDateKey"), F.col("EstimatedDeliveryDateKey")
    return d.isNotNull() & e.isNotNull() & (d > e)


def total_orders(fact: DataFrame) -> DataFrame:
    """Number of distinct orders in the fact."""
    return fact.agg(F.count_distinct("OrderID").alias("total_orders"))


def total_revenue(fact: DataFrame, per_order: bool = False) -> DataFrame:
    """Sum of ``PaymentValue`` over all fact rows, as the dashboard shows it: an order's
    payment counts once per fact row.  ``per_order=True`` counts each order's payment once."""
    if per_order:
        return revenue_per_order(fact).select("total_revenue")
    total = F.sum(F.col("PaymentValue").cast(MONEY)).cast("double")
    return fact.agg(F.coalesce(total, F.lit(0.0)).alias("total_revenue"))


def average_installments(fact: DataFrame) -> DataFrame:
    """Mean item ``Quantity`` per fact row; the dashboard labels it average instalments."""
    return fact.agg(F.coalesce(F.avg("Quantity"), F.lit(0.0)).alias("average_installments"))


def delayed_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders delivered on a later calendar day than estimated (within the calendar)."""
    return fact.where(_delayed()).agg(F.count_distinct("OrderID").alias("delayed_orders_count"))


def dashboard_kpis(fact: DataFrame) -> DataFrame:
    """The four header metrics in one row, from a single aggregation per order."""
    per_order = fact.groupBy("OrderID").agg(
        F.sum(F.col("PaymentValue").cast(MONEY)).alias("rev"),
        F.sum("Quantity").alias("qty"),
        F.count("Quantity").alias("qty_rows"),
        F.max(_delayed().cast("int")).alias("late"),
    )
    return per_order.agg(
        F.count("OrderID").alias("total_orders"),
        F.coalesce(F.sum("rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("qty") / F.sum("qty_rows"), F.lit(0.0)).alias("average_installments"),
        F.coalesce(F.sum(F.when(F.col("OrderID").isNotNull(), F.col("late"))), F.lit(0)).cast("bigint").alias("delayed_orders_count"),
    )


def revenue_per_order(fact: DataFrame) -> DataFrame:
    """Revenue counting each order's payment once, and the number of paid orders."""
    per_order = fact.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.max("PaymentValue").alias("v")
    )
    return per_order.agg(
        F.coalesce(F.sum(F.col("v").cast(MONEY)).cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count("v").alias("orders_paid"),
    )


def _rows_per_payment(fact: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """Fact rows per matching payment, with the payment's bucket."""
    per_payment = fact.where(F.col("PaymentID").isNotNull()).groupBy("PaymentID").agg(
        F.count(F.lit(1)).alias("n")
    )
    pay = dim_payments.select("PaymentID", payment_bucket("PaymentType").alias("PaymentMethod"))
    return per_payment.join(pay, "PaymentID")


def payment_distribution(fact: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """Fact rows per payment bucket and the bucket's share of all rows with a payment."""
    counts = _rows_per_payment(fact, dim_payments).groupBy("PaymentMethod").agg(
        F.sum("n").alias("Count")
    )
    # At most four buckets, so the unpartitioned window runs over four rows.
    total = F.sum("Count").over(Window.partitionBy())
    return counts.select(
        "PaymentMethod",
        "Count",
        (F.col("Count").cast("double") * 100 / total.cast("double")).alias("Percentage"),
    )


def _year_month(key: Column) -> Column:
    return F.format_string("%04d-%02d", (key / 10000).cast("int"), ((key / 100).cast("bigint") % 100).cast("int"))


def orders_by_month(fact: DataFrame) -> DataFrame:
    """Fact rows per calendar month of the order date, in month order."""
    per_month = (
        fact.where(F.col("OrderDateKey").isNotNull())
        .groupBy((F.col("OrderDateKey") / 100).cast("bigint").alias("ym"))
        .agg(F.count(F.lit(1)).alias("OrderCount"))
    )
    return per_month.orderBy("ym").select(_year_month(F.col("ym") * 100).alias("YearMonth"), "OrderCount")


def orders_by_hour(fact: DataFrame) -> DataFrame:
    """Fact rows per hour of day the order was placed; NULL time keys form one group."""
    hour = (F.col("OrderTimeKey") / 10000).cast("bigint")
    return (
        fact.groupBy(hour.alias("OrderHour"))
        .agg(F.count(F.lit(1)).alias("OrderCount"))
        .orderBy(F.col("OrderHour").asc_nulls_first())
    )


def orders_by_season(fact: DataFrame) -> DataFrame:
    """Fact rows per season of the order date, in the order Spring, Summer, Fall, Winter."""
    rank = F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), F.col("Season"))
    return (
        fact.where(F.col("OrderDateKey").isNotNull())
        .groupBy(season_of_date_key(F.col("OrderDateKey")).alias("Season"))
        .agg(F.count(F.lit(1)).alias("TotalOrders"))
        .orderBy(rank)
    )


def delay_by_feedback(fact: DataFrame, dim_feedbacks: DataFrame) -> DataFrame:
    """Mean days late per feedback score; on-time rows count as 0."""
    per_fb = (
        fact.where(F.col("FeedbackID").isNotNull() & F.col("DeliveryDelayDays").isNotNull())
        .groupBy("FeedbackID")
        .agg(F.sum("DeliveryDelayDays").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    fb = dim_feedbacks.select("FeedbackID", "FeedbackScore").where(F.col("FeedbackScore").isNotNull())
    return (
        per_fb.join(fb, "FeedbackID")
        .groupBy("FeedbackScore")
        .agg((F.sum("s").cast("double") / F.sum("n")).alias("AvgDeliveryDelayDays"))
        .orderBy("FeedbackScore")
    )


def route_logistics(
    fact: DataFrame, dim_sellers: DataFrame, dim_users: DataFrame, min_rows: int = 10
) -> DataFrame:
    """Per seller-state and user-state route with at least ``min_rows`` fact rows: volume,
    late rows (NULL delay counts as not late), mean delay, mean shipping days, late share."""
    sellers = dim_sellers.select("SellerID", "SellerState")
    users = dim_users.select("UserID", F.col("UserState").alias("UserState"))
    routes = (
        fact.select("SellerID", "UserID", "DeliveryDelayDays", "ShippingDays")
        .join(sellers, "SellerID")
        .join(users, "UserID")
        .groupBy("SellerState", "UserState")
        .agg(
            F.count(F.lit(1)).alias("TotalOrders"),
            F.count_if(F.col("DeliveryDelayDays") > 0).alias("TotalOrdersDelayed"),
            F.sum("DeliveryDelayDays").alias("ds"),
            F.count("DeliveryDelayDays").alias("dn"),
            F.sum("ShippingDays").alias("ss"),
            F.count("ShippingDays").alias("sn"),
        )
        .where(F.col("TotalOrders") >= min_rows)
    )
    return routes.select(
        "SellerState",
        "UserState",
        "TotalOrders",
        "TotalOrdersDelayed",
        F.when(F.col("dn") > 0, F.col("ds").cast("double") / F.col("dn")).alias("AverageDeliveryDelay"),
        F.when(F.col("sn") > 0, F.col("ss").cast("double") / F.col("sn")).alias("AvgShippingDays"),
        (F.col("TotalOrdersDelayed").cast("double") * 100 / F.col("TotalOrders").cast("double")).alias("DelayPercentage"),
    ).orderBy(F.desc("TotalOrders"), F.desc("AverageDeliveryDelay"))


def _category_method_counts(fact: DataFrame, dim_products: DataFrame, dim_payments: DataFrame) -> DataFrame:
    products = dim_products.select("ProductID", "ProductCategory").where(
        F.col("ProductCategory").isNotNull() & (F.col("ProductCategory") != "")
    )
    pay = dim_payments.select("PaymentID", payment_bucket("PaymentType").alias("PaymentMethod"))
    return (
        fact.select("ProductID", "PaymentID")
        .join(products, "ProductID")
        .join(pay, "PaymentID")
        .groupBy("ProductCategory", "PaymentMethod")
        .agg(F.count(F.lit(1)).alias("TotalOrders"))
    )


def payment_by_category(fact: DataFrame, dim_products: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """Fact rows per product category and payment bucket; empty categories are left out."""
    return _category_method_counts(fact, dim_products, dim_payments).orderBy(
        "ProductCategory", F.desc("TotalOrders")
    )


def payment_category_rollup(fact: DataFrame, dim_products: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """``payment_by_category`` totalled per method and category (level 0) and per method
    (level 1, category NULL), the two rings of a sunburst chart."""
    counts = _category_method_counts(fact, dim_products, dim_payments)
    rolled = counts.rollup("PaymentMethod", "ProductCategory").agg(
        F.sum("TotalOrders").alias("TotalOrders"), F.grouping_id().alias("level")
    )
    return rolled.where(F.col("level") < 2).select(
        "PaymentMethod", "ProductCategory", F.col("level").cast("int").alias("level"), "TotalOrders"
    )


def top_states(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` user states with the most fact rows (ties by state, NULL first)."""
    return (
        fact.groupBy(F.col("UserState").alias("State"))
        .agg(F.count(F.lit(1)).alias("PurchaseFrequency"))
        .orderBy(F.desc("PurchaseFrequency"), F.col("State").asc_nulls_first())
        .limit(k)
    )


def peak_month(fact: DataFrame, month: str | None = None) -> DataFrame:
    """Fact rows of one ``YYYY-MM`` month, or of the busiest month (earliest on ties)."""
    months = orders_by_month(fact)
    if month is not None:
        return months.where(F.col("YearMonth") == month)
    return months.orderBy(F.desc("OrderCount"), "YearMonth").limit(1)


def state_geo_frequency(fact: DataFrame, coordinates: DataFrame, k: int = 20) -> DataFrame:
    """``top_states`` with Latitude and Longitude from a caller's lookup keyed by ``State``.

    The top-``k`` states (at most ``k`` rows) are broadcast to pick their lookup rows, and
    only those rows are broadcast back, so nothing that grows with the lookup is shipped.
    """
    top = top_states(fact, k)
    coords = coordinates.select("State", F.col("Latitude").cast("double"), F.col("Longitude").cast("double"))
    matched = coords.join(F.broadcast(top.select("State")), "State")
    joined = top.join(F.broadcast(matched), "State", "left")
    return joined.select("State", "PurchaseFrequency", "Latitude", "Longitude").orderBy(
        F.desc("PurchaseFrequency"), F.col("State").asc_nulls_first()
    )


def seller_scorecard(fact: DataFrame, dim_sellers: DataFrame, dim_feedbacks: DataFrame) -> DataFrame:
    """Per seller with fact rows: its state, fact rows, distinct orders, share of rows delivered
    late (NULL delay counts as not late), mean shipping days and mean review score of the rows
    with a scored review.

    Volume measures come from one aggregation per seller; review scores from the fact first
    reduced to (seller, review) pairs, so the review lookup joins one row per pair and a seller
    with a tenth of all rows is combined on the map side.
    """
    rows = fact.where(F.col("SellerID").isNotNull())
    volume = rows.groupBy("SellerID").agg(
        F.count(F.lit(1)).alias("TotalRows"),
        F.count_distinct("OrderID").alias("Orders"),
        F.count_if(F.col("DeliveryDelayDays") > 0).alias("_late"),
        F.avg("ShippingDays").alias("AvgShippingDays"),
    )
    per_review = rows.where(F.col("FeedbackID").isNotNull()).groupBy("SellerID", "FeedbackID").agg(
        F.count(F.lit(1)).alias("n")
    )
    scores = (
        per_review.join(dim_feedbacks.select("FeedbackID", "FeedbackScore").where(F.col("FeedbackScore").isNotNull()), "FeedbackID")
        .groupBy("SellerID")
        .agg((F.sum(F.col("FeedbackScore") * F.col("n")).cast("double") / F.sum("n")).alias("AvgReviewScore"))
    )
    return (
        volume.join(scores, "SellerID", "left")
        .join(dim_sellers.select("SellerID", "SellerState"), "SellerID", "left")
        .select(
            "SellerID",
            "SellerState",
            "TotalRows",
            "Orders",
            (F.col("_late").cast("double") / F.col("TotalRows")).alias("LateShare"),
            "AvgShippingDays",
            "AvgReviewScore",
        )
    )


def repeat_buyers(orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Monthly buyer cohorts: per month of a buyer's first order, the new buyers, how many of
    them placed a second order within ``window_days`` of the first, and that share.  Months whose
    last buyers have not had the whole window by the latest order are left out.

    Orders are de-duplicated by (order, buyer, time); an order without a time or buyer is left
    out.  The first order per buyer is a ``min`` over (time, order id), combined map-side; the
    second is the earliest later order, found by joining each buyer's orders to the first, so
    even a buyer with a large share of all orders never sits in one task (adaptive execution
    splits the skewed join partition).
    """
    o = (
        orders.where(F.col("order_date").isNotNull() & (F.coalesce(F.trim("user_name"), F.lit("")) != ""))
        .select("order_id", "user_name", "order_date")
        .distinct()
    )
    first = o.groupBy("user_name").agg(F.min(F.struct("order_date", "order_id")).alias("_first"))
    later = o.join(first, "user_name").where(F.struct("order_date", "order_id") > F.col("_first"))
    second = later.groupBy("user_name").agg(F.min("order_date").alias("_second"))
    buyers = first.join(second, "user_name", "left").select(
        F.col("_first.order_date").alias("_first_date"), "_second"
    )
    within = F.col("_second") <= F.col("_first_date") + F.expr(f"INTERVAL {int(window_days)} DAYS")
    latest = o.agg(F.to_date(F.max("order_date"))).scalar()
    buyers = buyers.where(F.date_add(F.last_day("_first_date"), int(window_days)) < latest)
    cohort = F.format_string("%04d-%02d", F.year("_first_date"), F.month("_first_date"))
    return (
        buyers.groupBy(cohort.alias("CohortMonth"))
        .agg(F.count(F.lit(1)).alias("NewBuyers"), F.count_if(within).alias("RepeatBuyers"))
        .select(
            "CohortMonth",
            "NewBuyers",
            "RepeatBuyers",
            (F.col("RepeatBuyers").cast("double") / F.col("NewBuyers")).alias("RepeatShare"),
        )
        .orderBy("CohortMonth")
    )
