"""Lazy construction of the cleaned layer and the star schema from the staged inputs.

Nothing here runs a job, and nothing is even planned until it is used: each table is built on
first access, so a query that needs only the fact never builds the product or seller tables.
The returned DataFrames form one plan from the staged tables to the answer, which Catalyst
prunes to the columns the answer needs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ecomstar.operators import calendar, cleaning, dimensions, fact
from ecomstar.sources import staging as st

LAYER_TABLES = (
    "payment_d",
    "feedback_d",
    "products_d",
    "sellers_d",
    "users_d",
    "orders_d",
    "order_item_d",
    "date_d",
    "times_d",
)
STAR_TABLES = ("dim_users", "dim_feedbacks", "dim_payments", "dim_products", "dim_sellers", "fact_order_items")


class CleanedLayer:
    """The seven cleaned tables plus calendar and clock.  Feedback is cleaned once and the same
    result feeds both ``feedback_d`` and the ids attached to ``orders_d``."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Mapping[str, DataFrame],
        start: dt.date = calendar.DEFAULT_START,
        end: dt.date = calendar.DEFAULT_END,
    ):
        self.spark, self.inputs, self.start, self.end = spark, inputs, start, end

    @cached_property
    def payment_d(self) -> DataFrame:
        return cleaning.clean_payments(self.inputs[st.PAYMENTS])

    @cached_property
    def feedback_d(self) -> DataFrame:
        return cleaning.clean_feedback(self.inputs[st.FEEDBACK])

    @cached_property
    def products_d(self) -> DataFrame:
        return cleaning.clean_products(self.inputs[st.PRODUCTS])

    @cached_property
    def sellers_d(self) -> DataFrame:
        return cleaning.clean_sellers(self.inputs[st.SELLERS])

    @cached_property
    def users_d(self) -> DataFrame:
        return cleaning.clean_users(self.inputs[st.USERS])

    @cached_property
    def orders_d(self) -> DataFrame:
        return cleaning.clean_orders(self.inputs[st.ORDERS], self.feedback_d)

    @cached_property
    def order_item_d(self) -> DataFrame:
        return cleaning.clean_order_items(self.inputs[st.ORDER_ITEMS])

    @cached_property
    def date_d(self) -> DataFrame:
        return calendar.date_dimension(self.spark, self.start, self.end)

    @cached_property
    def times_d(self) -> DataFrame:
        return calendar.time_dimension(self.spark)

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in LAYER_TABLES}


class Star:
    """Five dimensions and the fact over a cleaned layer."""

    def __init__(self, layer: CleanedLayer):
        self.layer = layer

    @cached_property
    def dim_users(self) -> DataFrame:
        return dimensions.dim_users(self.layer.users_d)

    @cached_property
    def dim_feedbacks(self) -> DataFrame:
        return dimensions.dim_feedbacks(self.layer.feedback_d)

    @cached_property
    def dim_payments(self) -> DataFrame:
        return dimensions.dim_payments(self.layer.payment_d)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.layer.products_d)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.layer.sellers_d)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        layer = self.layer
        return fact.fact_order_items(
            layer.orders_d, layer.order_item_d, self.dim_payments, self.dim_users, None, layer.start, layer.end,
            fact.frequent_values(layer.inputs[st.ORDERS].select("user_name"), "user_name"),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in STAR_TABLES}


def cleaned_layer(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    start: dt.date = calendar.DEFAULT_START,
    end: dt.date = calendar.DEFAULT_END,
) -> CleanedLayer:
    return CleanedLayer(spark, inputs, start, end)


def star_schema(layer: CleanedLayer) -> Star:
    return Star(layer)


def star_from_folder(
    spark: SparkSession,
    folder: str,
    start: dt.date = calendar.DEFAULT_START,
    end: dt.date = calendar.DEFAULT_END,
) -> Star:
    """The (lazy) star schema over the staged tables of ``folder``."""
    return star_schema(cleaned_layer(spark, st.read_inputs(spark, folder), start, end))
