"""The dashboard's result sets, computed over a written star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomstar.functions.ids import with_short_ids
from ecomstar.operators import analytics
from ecomstar.operators.quality import ID_REFERENCES
from ecomstar.sources.tables import table_replace

# The dashboard's queries and the columns that tell their rows apart.
DASHBOARD_KEYS = {
    "total_orders": (),
    "total_revenue": (),
    "average_installments": (),
    "delayed_orders": (),
    "payment_distribution": ("PaymentMethod",),
    "orders_by_month": ("YearMonth",),
    "orders_by_hour": ("OrderHour",),
    "orders_by_season": ("Season",),
    "delay_by_feedback": ("FeedbackScore",),
    "route_logistics": ("SellerState", "UserState"),
    "payment_by_category": ("ProductCategory", "PaymentMethod"),
}
DASHBOARD_QUERIES = tuple(DASHBOARD_KEYS)
STAR_TABLES = ("fact_order_items", "dim_users", "dim_feedbacks", "dim_payments", "dim_products", "dim_sellers")


def dashboard_results(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eleven result sets the dashboard shows, by query name (lazy).  None of them holds an id, so
    the tables are joined by short ones."""
    keys = {dim: [column] for column, dim in ID_REFERENCES}
    keys["fact_order_items"] = ["OrderID", *[column for column, _ in ID_REFERENCES]]
    star = {table: with_short_ids(star[table], *columns) for table, columns in keys.items()}
    f = star["fact_order_items"]
    return {
        "total_orders": analytics.total_orders(f),
        "total_revenue": analytics.total_revenue(f),
        "average_installments": analytics.average_installments(f),
        "delayed_orders": analytics.delayed_orders(f),
        "payment_distribution": analytics.payment_distribution(f, star["dim_payments"]),
        "orders_by_month": analytics.orders_by_month(f),
        "orders_by_hour": analytics.orders_by_hour(f),
        "orders_by_season": analytics.orders_by_season(f),
        "delay_by_feedback": analytics.delay_by_feedback(f, star["dim_feedbacks"]),
        "route_logistics": analytics.route_logistics(f, star["dim_sellers"], star["dim_users"]),
        "payment_by_category": analytics.payment_by_category(f, star["dim_products"], star["dim_payments"]),
    }


def dashboard_refresh(spark: SparkSession, star_namespace: str, results_namespace: str) -> DataFrame:
    """Materialise each dashboard result as a table in ``results_namespace`` (where the
    dashboard reads it) and return ``query_name, result_rows``."""
    star = {n: spark.table(f"`{star_namespace}`.`{n}`") for n in STAR_TABLES}
    rows = []
    for name, df in dashboard_results(star).items():
        table_replace(df, results_namespace, name)
        rows.append((name, spark.table(f"`{results_namespace}`.`{name}`").count()))
    return spark.createDataFrame(rows, "query_name string, result_rows bigint")


def figures(results: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the dashboard's results as a row of one table: ``query_name``, the
    ``measure`` (a result column), up to two group values as text, and ``value``."""

    def of_result(name: str, keys: tuple[str, ...]) -> DataFrame:
        result = results[name]
        groups = [F.col(key).cast("string") for key in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in result.columns if c not in keys])
        exploded = result.select(F.lit(name).alias("query_name"), groups[0].alias("group_1"), groups[1].alias("group_2"), F.inline(measures))
        return exploded.select("query_name", "measure", "group_1", "group_2", "value")

    return reduce(DataFrame.unionByName, [of_result(name, keys) for name, keys in DASHBOARD_KEYS.items()])


def dashboard_figures(spark: SparkSession, results_namespace: str) -> DataFrame:
    """The ``figures`` of the stored dashboard results."""
    return figures({name: spark.table(f"`{results_namespace}`.`{name}`") for name in DASHBOARD_KEYS})


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two states of ``figures`` side by side: ``value_before`` and ``value_after`` of every
    figure that either has."""
    names = ["query_name", "measure", "group_1", "group_2"]
    states = before.withColumn("at", F.lit("before")).unionByName(after.withColumn("at", F.lit("after")))
    value = lambda at: F.max(F.when(F.col("at") == at, F.col("value"))).alias(f"value_{at}")  # one row per figure and state
    return states.groupBy(*names).agg(value("before"), value("after"))
