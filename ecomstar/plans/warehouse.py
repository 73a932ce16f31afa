"""Rebuild jobs that write the cleaned layer and the star schema as tables.

Each layer is written and read back before the next one is built, so the star is planned from
stored tables (short lineage, and a lost executor only recomputes from the last write).  Row
counts come from the written tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomstar.functions.ids import long_id, with_short_ids
from ecomstar.operators import calendar, dimensions, fact, quality
from ecomstar.operators.cleaning import clean_orders
from ecomstar.operators.membership import POSSIBLE, mark_possible
from ecomstar.operators.staged import fill_staged
from ecomstar.plans.layers import cleaned_layer
from ecomstar.sources.tables import ensure_namespace, table_replace, table_rewrite

log = logging.getLogger(__name__)

INTERMEDIATE_TABLES = (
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


class KeyViolationError(RuntimeError):
    """Raised by a strict build when a key check finds violations."""


def _counts(spark: SparkSession, namespace: str, names) -> DataFrame:
    rows = [(n, spark.table(f"`{namespace}`.`{n}`").count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _stored_fact(orders_d: DataFrame, order_item_d: DataFrame, dim_payments: DataFrame, dim_users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The fact over stored tables, in its fixed schema.  The joins carry short ids."""
    fct = fact.fact_order_items(
        with_short_ids(orders_d, "order_id", "user_id", "feedback_id"),
        with_short_ids(order_item_d, "order_id", "product_id", "seller_id"),
        with_short_ids(dim_payments, "PaymentID"),
        with_short_ids(dim_users, "UserID"),
        None,
        start,
        end,
    )
    ids = {"OrderID", *[column for column, _ in quality.ID_REFERENCES]}
    return fct.select(*[(long_id(f.name) if f.name in ids else F.col(f.name)).cast(f.dataType).alias(f.name) for f in fact.FACT_SCHEMA.fields])


def _key_findings(fct: DataFrame, dims: dict[str, DataFrame], date_d: DataFrame, times_d: DataFrame) -> DataFrame:
    """Violations of primary and foreign keys in the written star: ``kind, table_name, column, value, rows``.
    The checks compare short ids; the findings hold the ids themselves."""
    ids = [column for column, _ in quality.ID_REFERENCES]
    dims = {dim: with_short_ids(dims[dim], column) for column, dim in quality.ID_REFERENCES}
    value = lambda column, found: F.when(F.col(column).isin(*ids), long_id(found)).otherwise(F.col(found)).alias("value")
    primary = quality.check_primary_keys(quality.star_primary_keys(dims, date_d, times_d)).select(
        F.lit("primary").alias("kind"), "table_name", F.col("key_column").alias("column"), value("key_column", "key_value"), F.col("occurrences").alias("rows")
    )
    foreign = quality.check_foreign_keys(with_short_ids(fct, *ids), dims, date_d, times_d).select(
        F.lit("foreign").alias("kind"), F.lit("fact_order_items").alias("table_name"), F.col("fact_column").alias("column"), value("fact_column", "missing_value"), F.col("fact_rows").alias("rows")
    )
    return primary.unionByName(foreign)


def build_intermediate_layer(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    namespace: str,
    location: str | None = None,
    start: dt.date = calendar.DEFAULT_START,
    end: dt.date = calendar.DEFAULT_END,
) -> DataFrame:
    """Write the seven cleaned tables plus calendar and clock into ``namespace``, each
    replacing any earlier version, and return ``table_name, row_count`` for the nine.

    Feedback is written first and ``orders_d`` is built from the written feedback, so both
    carry the same prefixed ids.  The calendar and clock keys are checked to be unique.
    """
    ensure_namespace(spark, namespace, location)
    layer = cleaned_layer(spark, inputs, start, end)

    def q(name: str) -> str:
        return f"`{namespace}`.`{name}`"

    table_replace(layer.feedback_d, namespace, "feedback_d")
    orders_d = clean_orders(inputs["order_dataset"], spark.table(q("feedback_d")))
    tables = {n: getattr(layer, n) for n in INTERMEDIATE_TABLES if n != "orders_d"}
    tables["orders_d"] = orders_d
    for name in INTERMEDIATE_TABLES:
        if name != "feedback_d":
            table_replace(tables[name], namespace, name)
    dup = quality.check_primary_keys(
        {"date_d": (spark.table(q("date_d")), "DateKey"), "times_d": (spark.table(q("times_d")), "TimeKey")}
    )
    if dup.limit(1).count():
        raise KeyViolationError("calendar or clock key is not unique")
    return _counts(spark, namespace, INTERMEDIATE_TABLES)


def build_star_schema(
    spark: SparkSession,
    layer_namespace: str,
    namespace: str,
    location: str | None = None,
    start: dt.date = calendar.DEFAULT_START,
    end: dt.date = calendar.DEFAULT_END,
    strict: bool = False,
) -> DataFrame:
    """Build the five dimensions and the fact from the cleaned tables in ``layer_namespace``
    and write them into ``namespace``; return ``table_name, row_count`` for the six.

    The old fact is dropped before the dimensions are rebuilt.  Primary keys are checked on the
    dimensions, foreign keys and column widths on the fact; the findings are written as the
    tables ``key_violations`` and ``column_limit_violations`` and logged.  With ``strict`` all keys
    are checked first, and any violation raises before a table is dropped or written.
    """
    ensure_namespace(spark, namespace, location)

    def src(name: str) -> DataFrame:
        return spark.table(f"`{layer_namespace}`.`{name}`")

    def out(name: str) -> str:
        return f"`{namespace}`.`{name}`"

    def build_fact(dims: dict[str, DataFrame]) -> DataFrame:
        return _stored_fact(src("orders_d"), src("order_item_d"), dims["dim_payments"], dims["dim_users"], start, end)

    dims = {
        "dim_users": dimensions.dim_users(src("users_d")),
        "dim_feedbacks": dimensions.dim_feedbacks(src("feedback_d")),
        "dim_payments": dimensions.dim_payments(src("payment_d")),
        "dim_products": dimensions.dim_products(src("products_d")),
        "dim_sellers": dimensions.dim_sellers(src("sellers_d")),
    }
    date_d, times_d = src("date_d"), src("times_d")
    if strict:
        if quality.check_primary_keys(quality.star_primary_keys(dims, date_d, times_d)).limit(1).count():
            raise KeyViolationError("dimension keys are NULL or repeated")
        if quality.check_foreign_keys(build_fact(dims), dims, date_d, times_d).limit(1).count():
            raise KeyViolationError("fact references without a dimension row")
    spark.sql(f"DROP TABLE IF EXISTS {out('fact_order_items')}")
    for name, df in dims.items():
        table_replace(df, namespace, name)
    written = {n: spark.table(out(n)) for n in dims}
    table_replace(build_fact(written), namespace, "fact_order_items")
    stored_fact = spark.table(out("fact_order_items"))
    table_replace(_key_findings(stored_fact, written, date_d, times_d), namespace, "key_violations")
    table_replace(quality.check_column_limits(stored_fact, written["dim_users"]), namespace, "column_limit_violations")
    log.info(
        "star %s: %d key findings, %d values over width",
        namespace,
        spark.table(out("key_violations")).count(),
        spark.table(out("column_limit_violations")).agg(F.sum("over_limit")).first()[0] or 0,
    )
    return _counts(spark, namespace, STAR_TABLES)


def warehouse_rebuild(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    namespace: str,
    location: str | None = None,
    start: dt.date = calendar.DEFAULT_START,
    end: dt.date = calendar.DEFAULT_END,
    strict: bool = False,
) -> DataFrame:
    """Cleaned layer, then star schema, into one namespace; fifteen ``table_name, row_count``
    rows.  A failure in the cleaned layer raises before the star is touched; rerunning on the
    same input rewrites identical tables."""
    layer = build_intermediate_layer(spark, inputs, namespace, location, start, end)
    layer_rows = layer.collect()
    star = build_star_schema(spark, namespace, namespace, location, start, end, strict)
    return spark.createDataFrame(layer_rows + star.collect(), "table_name string, row_count bigint")


def refresh_orders(
    spark: SparkSession, orders: DataFrame, changed: DataFrame, namespace: str, start: dt.date = calendar.DEFAULT_START, end: dt.date = calendar.DEFAULT_END
) -> None:
    """Bring a built warehouse up to date with ``orders``, of which those in ``changed`` (ids in the first
    column) differ from the ones it was built from.

    Only ``orders_d`` and the fact depend on orders, so the other tables stay as they are.  Rows of
    unchanged orders are copied; those of changed ones, and of some others that ``mark_possible``
    cannot tell from them, are built anew.
    """
    stored = lambda name: spark.table(f"`{namespace}`.`{name}`")
    ids = changed.select(F.coalesce(F.col(changed.columns[0]), F.lit("")))  # cleaned orders have '' for NULL
    of_changed = lambda table, order_id: mark_possible(table, order_id, ids).where(POSSIBLE).drop(POSSIBLE)
    of_others = lambda table, order_id: mark_possible(table, order_id, ids).where(~F.col(POSSIBLE)).drop(POSSIBLE)

    anew = clean_orders(of_changed(fill_staged(orders), "order_id"), of_changed(stored("feedback_d"), "order_id"))
    table_rewrite(of_others(stored("orders_d"), "order_id").unionByName(anew), namespace, "orders_d")
    anew = _stored_fact(
        of_changed(stored("orders_d"), "order_id"), of_changed(stored("order_item_d"), "order_id"), of_changed(stored("dim_payments"), "PaymentID"), stored("dim_users"), start, end
    )
    table_rewrite(of_others(stored("fact_order_items"), "OrderID").unionByName(anew), namespace, "fact_order_items")
