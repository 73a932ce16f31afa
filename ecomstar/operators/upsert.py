"""Merging order export lines into the order table (insert new ids, update existing ones)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomstar.functions.parsing import parse_timestamp

ORDER_FIELDS = ("user_name", "order_status")
ORDER_TIMESTAMPS = (
    "order_date",
    "order_approved_date",
    "pickup_date",
    "delivered_date",
    "estimated_time_delivery",
)
MERGED_COLUMNS = ("order_id", *ORDER_FIELDS, *ORDER_TIMESTAMPS, "source")
TABLE_SOURCE = "table"


def staged_batch_lines(batch: DataFrame) -> DataFrame:
    """Export lines ready to merge: ids trimmed of spaces, lines without an id dropped, dates
    parsed in the accepted layouts (anything else NULL), other text as given."""
    trimmed = F.trim(F.col("order_id"))
    return batch.select(
        trimmed.alias("order_id"),
        *[F.col(c).cast("string").alias(c) for c in ORDER_FIELDS],
        *[parse_timestamp(F.col(c).cast("string")).alias(c) for c in ORDER_TIMESTAMPS],
        F.col("source_file"),
        F.col("line_no"),
    ).where(trimmed.isNotNull() & (trimmed != ""))


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per order id: of its ``versions``, the one ranked highest by (updated from a file,
    file stem, line number).

    The choice is one ``max`` over a ranking struct, which combines on the map side, so a
    much-restated order is no hot spot, and neither order nor repetition of versions matters.
    """
    fields = [*ORDER_FIELDS, *ORDER_TIMESTAMPS]
    rank = F.struct((F.col("source") != TABLE_SOURCE).alias("_updated"), "source", "line_no", *fields)
    latest = versions.select("order_id", rank.alias("_r")).groupBy("order_id").agg(F.max("_r").alias("_r"))
    return latest.select("order_id", *[F.col(f"_r.{c}").alias(c) for c in (*fields, "source", "line_no")])


def as_versions(lines: DataFrame) -> DataFrame:
    """Staged export lines as versions of their orders."""
    return lines.select("order_id", *ORDER_FIELDS, *ORDER_TIMESTAMPS, F.col("source_file").alias("source"), F.col("line_no").cast("bigint"))


def merge_order_lines(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge staged export lines into an order table that remembers where each row came from.

    ``table`` has the order columns plus ``source`` ('table' for rows never updated, else the
    export file stem that last set the row) and ``line_no``.  Applying the same lines again, or an
    older file after a newer one, leaves the table unchanged (see ``latest_versions``).
    """
    versions = as_versions(lines)
    return latest_versions(table.select(*versions.columns).unionByName(versions))


def _from_table(orders: DataFrame) -> DataFrame:
    """An order table as ``merge_order_lines`` takes it: every row marked as coming from the table."""
    return orders.select("order_id", *ORDER_FIELDS, *ORDER_TIMESTAMPS, F.lit(TABLE_SOURCE).alias("source"), F.lit(0).cast("bigint").alias("line_no"))


def as_merge_table(orders: DataFrame) -> DataFrame:
    """``orders`` as versions from the table, exact repeats collapsed."""
    return _from_table(orders).distinct()


def order_batch_upsert(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per order id of the table or the batch: an id in the batch takes every field
    from its latest line (greatest ``source_file``, then ``line_no``) and ``source`` = that
    file; other ids keep the table's row with ``source`` = 'table'.  Replaying the same lines
    gives the same result.  Repeats in the table need no collapsing before: one version is kept."""
    merged = merge_order_lines(_from_table(orders), staged_batch_lines(batch))
    return merged.drop("line_no")


def changed_orders(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Ids (``order_id``, repeats possible) of all orders that ``order_batch_upsert`` may change: those in the
    batch, and those with several rows in the table, of which one is kept."""
    repeated = orders.groupBy("order_id").agg(F.count("*").alias("_n")).where("_n > 1").select("order_id")
    return staged_batch_lines(batch).select("order_id").unionByName(repeated)


CLOSED = ("delivered", "canceled", "unavailable")


def overdue_orders(orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Open orders whose promised delivery day lies before ``as_of`` (by default the day of the
    latest order), with the days since then.

    An order is open until it has a delivery date or one of the ``CLOSED`` statuses; orders
    without a promised day are left out.
    """
    is_open = F.col("delivered_date").isNull() & ~F.coalesce(F.lower(F.trim("order_status")).isin(*CLOSED), F.lit(False))
    today = orders.agg(F.to_date(F.max("order_date")).alias("as_of") if as_of is None else F.lit(as_of).alias("as_of"))
    return (
        orders.where(is_open).crossJoin(F.broadcast(today))  # one row
        .withColumn("days_overdue", F.datediff("as_of", F.to_date("estimated_time_delivery")))
        .where("days_overdue > 0")
        .select("order_id", "user_name", "order_status", "estimated_time_delivery", "days_overdue")
    )
