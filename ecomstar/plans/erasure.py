"""Erasing buyers from every stored layer of the warehouse, for privacy requests and retention limits.

Each erased buyer gets a random pseudonym, so their orders still count as those of one buyer and all
sales figures stay.  The list of ids and pseudonyms is dropped at the end; without it nothing leads
back from a pseudonym to a buyer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecomstar.operators.membership import POSSIBLE, mark_possible
from ecomstar.plans import dashboard
from ecomstar.sources.tables import table_append, table_replace

# Tables that hold buyers: the column with their ids, and the columns that tell where they live.
BUYER_TABLES = {
    "order_dataset": ("user_name", ()),
    "user_dataset": ("user_name", ("customer_zip_code", "customer_city")),
    "orders_d": ("user_id", ()),
    "users_d": ("user_id", ("user_zip_code", "user_city")),
    "dim_users": ("UserID", ("UserZIPCode", "UserCity")),
    "fact_order_items": ("UserID", ()),
}
FINDINGS = "key_violations"  # lists ids of buyers without an address record
PSEUDONYMS = "erasure_pseudonyms"
REWRITTEN = "_erased"
MARK = 16  # characters that all pseudonyms of one erasure begin with


class FiguresChangedError(RuntimeError):
    """Raised when an erasure would change a figure of the dashboard."""


def inactive_buyers(orders: DataFrame, since: dt.date) -> DataFrame:
    """Ids (``user_name``) of buyers whose latest order was placed before ``since``."""
    return orders.groupBy("user_name").agg(F.max("order_date").alias("latest")).where(F.col("latest") < F.lit(since)).select("user_name")


def pseudonymised(table: DataFrame, pseudonyms: DataFrame, buyer: str, address: tuple[str, ...] = ()) -> DataFrame:
    """``table`` with the ids in column ``buyer`` replaced, and those buyers' ``address`` columns emptied:
    '' in text columns, else NULL.  ``pseudonyms``: id, pseudonym.

    Only rows that may belong to those buyers are shuffled to look them up.
    """
    rows = mark_possible(table, buyer, pseudonyms.select("id"))
    joined = rows.where(POSSIBLE).join(pseudonyms.select(F.col("id").alias("_id"), F.col("pseudonym").alias("_pseudonym")), F.col(buyer) == F.col("_id"), "left")

    def value(field: T.StructField) -> F.Column:
        if field.name == buyer:
            return F.coalesce("_pseudonym", buyer)
        if field.name in address:
            empty = F.lit("" if isinstance(field.dataType, T.StringType) else None)
            return F.when(F.col("_id").isNull(), F.col(field.name)).otherwise(empty)
        return F.col(field.name)

    return joined.select(*[value(field).alias(field.name) for field in table.schema.fields]).unionByName(rows.where(~F.col(POSSIBLE)).drop(POSSIBLE))


def erase_buyers(spark: SparkSession, namespace: str, buyers: DataFrame) -> DataFrame:
    """Erase the ``buyers`` (ids in the first column) from the warehouse in ``namespace``.

    Returns ``table_name``, ``row_count`` and ``erased_rows`` for the tables in ``BUYER_TABLES``; the ids
    are also replaced in the stored key findings.  Ids match exactly; null and unknown ones change
    nothing.  All tables are first written anew, and replace the old ones, whose files are deleted, only
    if every dashboard figure is the same.  After an interruption, call it again with the same
    buyers: it goes on with the pseudonyms given so far.
    """
    name_of = lambda table: f"`{namespace}`.`{table}`"
    drop = lambda table: spark.sql(f"DROP TABLE IF EXISTS {name_of(table)} PURGE")

    def put_in_place(table: str) -> None:
        spark.sql(f"ALTER TABLE {name_of(table + REWRITTEN)} RENAME TO {name_of(table)}")

    for table in (*BUYER_TABLES, FINDINGS):  # an interrupted run may have dropped a table already
        if not spark.catalog.tableExists(name_of(table)) and spark.catalog.tableExists(name_of(table + REWRITTEN)):
            put_in_place(table)
    ids = buyers.select(F.col(buyers.columns[0]).cast("string").alias("id")).where("id IS NOT NULL").distinct()
    given = spark.table(name_of(PSEUDONYMS)).first() if spark.catalog.tableExists(name_of(PSEUDONYMS)) else None
    mark = given["pseudonym"][:MARK] if given else uuid.uuid4().hex[:MARK]
    ids = ids.withColumn("pseudonym", F.concat(F.lit(mark), F.expr("replace(uuid(), '-')")))
    if given:
        known = spark.table(name_of(PSEUDONYMS)).select(F.explode(F.array("id", "pseudonym")).alias("id"))
        ids = ids.join(known, "id", "left_anti")
        table_append(ids, name_of(PSEUDONYMS))
    else:
        table_replace(ids, namespace, PSEUDONYMS)
    pseudonyms = spark.table(name_of(PSEUDONYMS))

    for table, (buyer, address) in BUYER_TABLES.items():
        table_replace(pseudonymised(spark.table(name_of(table)), pseudonyms, buyer, address), namespace, table + REWRITTEN)
    findings = spark.table(name_of(FINDINGS))
    of_buyers = F.col("column") == "UserID"
    table_replace(pseudonymised(findings.where(of_buyers), pseudonyms, "value").unionByName(findings.where(~of_buyers)), namespace, FINDINGS + REWRITTEN)

    star = {table: spark.table(name_of(table)) for table in dashboard.STAR_TABLES}
    erased_star = star | {table: spark.table(name_of(table + REWRITTEN)) for table in star if table in BUYER_TABLES}
    before, after = (dashboard.figures(dashboard.dashboard_results(tables)) for tables in (star, erased_star))
    changed = dashboard.changed_figures(before, after).where("NOT value_before <=> value_after").limit(1).collect()
    if changed:
        for table in (*[table + REWRITTEN for table in (*BUYER_TABLES, FINDINGS)], PSEUDONYMS):
            drop(table)
        raise FiguresChangedError(f"erasing these buyers would change {changed[0]}")

    for table in (*BUYER_TABLES, FINDINGS):
        drop(table)
        put_in_place(table)
    erased = lambda buyer: F.count_if(F.startswith(F.col(buyer), F.lit(mark))).alias("erased_rows")
    held = [spark.table(name_of(table)).agg(F.count("*").alias("row_count"), erased(buyer)).select(F.lit(table).alias("table_name"), "*") for table, (buyer, _) in BUYER_TABLES.items()]
    counted = [tuple(row) for row in reduce(DataFrame.unionByName, held).collect()]
    drop(PSEUDONYMS)
    return spark.createDataFrame(counted, "table_name string, row_count bigint, erased_rows bigint")
