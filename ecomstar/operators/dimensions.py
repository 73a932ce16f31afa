"""The five projected dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_users(users_d: DataFrame) -> DataFrame:
    """Users keyed by ``UserID``."""
    return users_d.select(
        F.col("user_id").alias("UserID"),
        F.col("user_zip_code").alias("UserZIPCode"),
        F.col("user_city").alias("UserCity"),
        F.col("user_state").alias("UserState"),
    )


def dim_feedbacks(feedback_d: DataFrame) -> DataFrame:
    """Feedback keyed by the prefixed ``FeedbackID``; the order id is dropped."""
    return feedback_d.select(
        F.col("feedback_id").alias("FeedbackID"),
        F.col("feedback_score").alias("FeedbackScore"),
        F.col("feedback_form_sent_date").alias("FeedbackFormSentDate"),
        F.col("feedback_answer_date").alias("FeedbackAnswerDate"),
    )


def dim_payments(payment_d: DataFrame) -> DataFrame:
    """One row per order's combined payment, keyed by the order id (``PaymentID``)."""
    return payment_d.select(
        F.col("payment_id").alias("PaymentID"),
        F.col("payment_value").alias("PaymentValue"),
        F.col("payment_installments").alias("PaymentInstallments"),
        F.col("payment_sequential").alias("PaymentSequential"),
        F.col("payment_type").alias("PaymentType"),
    )


def dim_products(products_d: DataFrame) -> DataFrame:
    """Products with descriptive names (the source spells 'length' as 'lenght')."""
    return products_d.select(
        F.col("product_id").alias("ProductID"),
        F.col("product_category").alias("ProductCategory"),
        F.col("product_name_lenght").alias("ProductNameLength"),
        F.col("product_description_lenght").alias("ProductDescriptionLength"),
        F.col("product_photos_qty").alias("ProductPhotosQuantity"),
        F.col("product_weight_g").alias("ProductWeightInGrams"),
        F.col("product_length_cm").alias("ProductLengthInCm"),
        F.col("product_height_cm").alias("ProductHeightInCm"),
        F.col("product_width_cm").alias("ProductWidthInCm"),
    )


def dim_sellers(sellers_d: DataFrame) -> DataFrame:
    """Sellers keyed by ``SellerID``."""
    return sellers_d.select(
        F.col("seller_id").alias("SellerID"),
        F.col("seller_city").alias("SellerCity"),
        F.col("seller_state").alias("SellerState"),
        F.col("seller_zip_code").alias("SellerZIPCode"),
    )
