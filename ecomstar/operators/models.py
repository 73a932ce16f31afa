"""Predictive views over the warehouse, trained with Spark ML (distributed, JVM-side).

Both models are logistic regressions over per-order features; training runs on orders placed
before a cut-off date and the fitted model scores the later ones, so the quality measured on
the output is out-of-time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomstar.session import shared_root

DEFAULT_CUTOFF_KEY = 20180301


def _fit_and_score(train: DataFrame, score: DataFrame, numeric: list[str], categorical: list[str], label: str) -> DataFrame:
    """Fit one-hot encoding plus a logistic regression on ``train`` and add ``_p`` (probability
    of the positive class) to ``score``."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical], outputCol="_features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=50, regParam=0.01, probabilityCol="_prob")
    stages = ([*indexers, encoder] if categorical else []) + [assembler, lr]

    def prepared(df: DataFrame) -> DataFrame:
        # Missing numbers count as 0; a missing or empty category is a category of its own.
        df = df.fillna(0.0, subset=numeric)
        for c in categorical:
            df = df.withColumn(c, F.when(F.coalesce(F.col(c), F.lit("")) == "", "(none)").otherwise(F.col(c)))
        return df

    model = Pipeline(stages=stages).fit(prepared(train))
    return model.transform(prepared(score)).withColumn("_p", vector_to_array("_prob")[1])


def review_features(fact: DataFrame, dim_feedbacks: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """One row per reviewed order line set: delivery, route and basket features of the
    review's order, its label (score 1 or 2) and the order's date key.  The score itself is
    only used for the label."""
    sellers = dim_sellers.select("SellerID", "SellerState")
    rows = fact.where(F.col("FeedbackID").isNotNull() & F.col("OrderDateKey").isNotNull()).join(sellers, "SellerID", "left")
    per_review = rows.groupBy("FeedbackID").agg(
        F.min("OrderDateKey").alias("OrderDateKey"),
        F.max(F.coalesce("DeliveryDelayDays", F.lit(0))).cast("double").alias("delay_days"),
        F.max((F.col("DeliveryDelayCheck") == "TRUE").cast("double")).alias("late"),
        F.max(F.col("DeliveredDateKey").isNull().cast("double")).alias("undelivered"),
        F.max(F.coalesce("ShippingDays", F.lit(0))).cast("double").alias("shipping_days"),
        F.max(F.col("ShippingDays").isNull().cast("double")).alias("no_shipping"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("double").alias("items"),
        F.coalesce(F.max("PaymentValue"), F.lit(0.0)).alias("payment"),
        F.first("OrderStatus", ignorenulls=True).alias("status"),
        F.max((F.col("SellerState") != F.col("UserState")).cast("double")).alias("cross_state"),
    )
    fb = dim_feedbacks.select("FeedbackID", "FeedbackScore").where(F.col("FeedbackScore").between(1, 5))
    return per_review.join(fb, "FeedbackID").withColumn("label", (F.col("FeedbackScore") <= 2).cast("double")).drop("FeedbackScore")


def low_score_model(
    fact: DataFrame, dim_feedbacks: DataFrame, dim_sellers: DataFrame, cutoff_key: int = DEFAULT_CUTOFF_KEY
) -> DataFrame:
    """``FeedbackID, p_low``: probability that a review of an order placed on or after the
    cut-off scores 1 or 2, from a model trained on earlier orders."""
    # Indexing, encoding and the solver each pass over the data: checkpoint the features once
    # (to the shared checkpoint folder) instead of recomputing the star for every pass.
    shared_root(fact.sparkSession)
    data = review_features(fact, dim_feedbacks, dim_sellers).checkpoint()
    numeric = ["delay_days", "late", "undelivered", "shipping_days", "no_shipping", "lines", "items", "payment", "cross_state"]
    train = data.where(F.col("OrderDateKey") < cutoff_key)
    score = data.where(F.col("OrderDateKey") >= cutoff_key)
    return _fit_and_score(train, score, numeric, ["status"], "label").select("FeedbackID", F.col("_p").alias("p_low"))


def order_time_features(
    orders: DataFrame, items: DataFrame, users: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Per order, what is known when it is placed: promised days, time of placing, basket,
    route and main category; plus whether it was delivered late (for delivered orders)."""
    o = orders.select(
        "order_id", "user_name", "order_date", "delivered_date", "estimated_time_delivery"
    ).where(F.col("order_date").isNotNull()).dropDuplicates(["order_id"])
    basket = (
        items.join(sellers.select("seller_id", F.upper(F.trim("seller_state")).alias("seller_state")), "seller_id", "left")
        .join(products.select("product_id", F.lower(F.coalesce("product_category", F.lit(""))).alias("category")), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("lines"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("price"),
            F.coalesce(F.sum("shipping_cost"), F.lit(0.0)).alias("shipping_cost"),
            F.count_distinct("seller_id").cast("double").alias("sellers"),
            F.max("seller_state").alias("seller_state"),
            F.max("category").alias("category"),
        )
    )
    # One state per user: the first record, so a user with many records still gives one row.
    home = users.groupBy("user_name").agg(
        F.min_by(F.upper(F.trim("customer_state")), "ingest_seq").alias("user_state")
    )
    f = o.join(basket, "order_id", "left").join(home, "user_name", "left")
    promised = F.datediff(F.to_date("estimated_time_delivery"), F.to_date("order_date"))
    return f.select(
        "order_id",
        "order_date",
        "delivered_date",
        promised.cast("double").alias("promised_days"),
        F.hour("order_date").cast("double").alias("hour"),
        F.month("order_date").cast("string").alias("month"),
        F.weekday("order_date").cast("string").alias("weekday"),
        F.coalesce("lines", F.lit(0.0)).alias("lines"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("shipping_cost", F.lit(0.0)).alias("shipping_cost"),
        F.coalesce("sellers", F.lit(0.0)).alias("sellers"),
        F.coalesce("seller_state", F.lit("")).alias("seller_state"),
        F.coalesce("user_state", F.lit("")).alias("user_state"),
        F.coalesce("category", F.lit("")).alias("category"),
        (F.coalesce("seller_state", F.lit("")) != F.coalesce("user_state", F.lit(""))).cast("double").alias("cross_state"),
        F.when(F.col("delivered_date").isNotNull(), (F.to_date("delivered_date") > F.to_date("estimated_time_delivery")).cast("double")).alias("label"),
    )


def late_delivery_model(
    orders: DataFrame,
    items: DataFrame,
    users: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    cutoff: str = "2018-03-01",
) -> DataFrame:
    """``order_id, p_late, late``: probability that an order placed on or after ``cutoff`` is
    delivered after its estimated date, from order-time features only, with the outcome where
    it is known (NULL for orders not delivered).  The model learns from orders delivered before
    ``cutoff``, as later outcomes were not known then."""
    shared_root(orders.sparkSession)
    data = order_time_features(orders, items, users, sellers, products).checkpoint()
    numeric = ["promised_days", "hour", "lines", "price", "shipping_cost", "sellers", "cross_state"]
    categorical = ["month", "weekday", "seller_state", "user_state", "category"]
    train = data.where((F.col("delivered_date") < F.lit(cutoff).cast("timestamp_ntz")) & (F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("label").isNotNull())
    score = data.where(F.col("order_date") >= F.lit(cutoff).cast("timestamp_ntz"))
    return _fit_and_score(train, score, numeric, categorical, "label").select(
        "order_id", F.col("_p").alias("p_late"), F.col("label").cast("int").alias("late")
    )
