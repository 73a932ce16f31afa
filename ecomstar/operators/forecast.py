"""Weekly demand per product category, forecast from what was ordered before a cut-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_WEEKS = 13  # whose median is the current level of all orders; one campaign week does not move it
HALF_LIFE = 13.0  # weeks after which orders count half for a category's share
# How far the same weeks of last year shape the forecast (0: not at all, 1: fully).  One past year
# cannot tell a season from a single event, so it is damped.
SEASON_POWER = 0.3


def weekly_orders(orders: DataFrame, items: DataFrame, products_d: DataFrame) -> DataFrame:
    """``ProductCategory, week_start, orders``: distinct orders with an item of the category, by the
    Monday of their week.  Items of unknown orders or products and empty categories are left out."""
    category = products_d.select("product_id", F.col("product_category").alias("ProductCategory")).where("product_category <> ''")
    held = items.select("order_id", "product_id").distinct().join(category, "product_id").select("order_id", "ProductCategory").distinct()
    weeks = orders.where("order_date IS NOT NULL").groupBy("order_id").agg(F.to_date(F.date_trunc("week", F.max("order_date"))).alias("week_start"))
    return held.join(weeks, "order_id").groupBy("ProductCategory", "week_start").agg(F.count("*").alias("orders"))


def _median(weeks_ago: range) -> Column:
    """Median of the totals of some weeks (an odd number), weeks without orders counting 0."""
    totals = F.array_sort(F.array(*[F.coalesce(F.try_element_at("totals", F.lit(k)), F.lit(0)) for k in weeks_ago]))
    return F.get(totals, F.lit(len(weeks_ago) // 2)).cast("double")


def category_demand_forecast(orders: DataFrame, items: DataFrame, products_d: DataFrame, cutoff: dt.date = dt.date(2018, 9, 3), weeks: int = 8) -> DataFrame:
    """``ProductCategory, week_start, expected_orders`` for ``weeks`` weeks from ``cutoff`` (a Monday) on.

    All orders together have a level, shaped by a damped season; each category has a share of them,
    in which recent weeks count more.  Single categories are too small for seasons of their own.
    Only orders before the cut-off are read, and after the weekly counts all tables are tiny.
    """
    if cutoff.weekday():
        raise ValueError("the cut-off must be a Monday")
    past = weekly_orders(orders.where(F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz")), items, products_d)
    past = past.withColumn("weeks_ago", (F.datediff(F.lit(cutoff), "week_start") / 7).cast("int"))
    recent = F.sum(F.col("orders") * F.pow(F.lit(0.5), F.col("weeks_ago") / HALF_LIFE))
    shares = past.groupBy("ProductCategory").agg(recent.alias("weight"))
    whole = shares.agg(F.sum("weight").alias("whole"))
    totals = past.groupBy("weeks_ago").agg(F.sum("orders").alias("orders"))
    totals = totals.agg(F.map_from_entries(F.collect_list(F.struct("weeks_ago", "orders"))).alias("totals"))  # one entry per week
    last_year = _median(range(53, 53 + LEVEL_WEEKS))

    def expected(ahead: int) -> Column:
        season = F.try_divide(_median(range(50 - ahead, 55 - ahead)), last_year)
        season = F.when(season > 0, F.pow(season, F.lit(SEASON_POWER))).otherwise(1.0)
        return F.struct(F.lit(cutoff + dt.timedelta(weeks=ahead)).alias("week_start"), (_median(range(1, 1 + LEVEL_WEEKS)) * season).alias("total"))

    ahead = totals.select(F.inline(F.array(*[expected(week) for week in range(weeks)])))
    forecast = shares.crossJoin(F.broadcast(whole)).crossJoin(F.broadcast(ahead))  # one row, and one per week
    return forecast.select("ProductCategory", "week_start", (F.col("total") * F.col("weight") / F.col("whole")).alias("expected_orders"))
