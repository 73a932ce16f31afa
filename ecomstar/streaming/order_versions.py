"""Orders kept current from streams by appending versions.

Every micro-batch writes the latest version of its own orders into a folder named by stream and
batch, and touches nothing else: a small batch costs what it holds, however large the table.  A
batch that runs again after a stop replaces its own folder.  Readers take the latest version of
each order, so an order that a later file delivers or cancels drops out of lists of open orders.
``compacted`` writes the latest versions alone into a new folder, from which streams can go on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ecomstar.operators.upsert import as_merge_table, as_versions, latest_versions, staged_batch_lines

VERSION_COLUMNS = (
    "order_id string, user_name string, order_status string, order_date timestamp_ntz, order_approved_date timestamp_ntz, "
    "pickup_date timestamp_ntz, delivered_date timestamp_ntz, estimated_time_delivery timestamp_ntz, source string, line_no bigint"
)


def _start(stream: DataFrame, name: str, as_rows: Callable[[DataFrame], DataFrame], versions_dir: str, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        latest_versions(as_rows(batch)).write.mode("overwrite").parquet(f"{versions_dir}/{name}-{batch_id:09d}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_orders(orders: DataFrame, versions_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Follow a stream of rows of the order table."""
    return _start(orders, "orders", as_merge_table, versions_dir, checkpoint_dir, trigger)


def start_export_lines(lines: DataFrame, versions_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Follow a stream of order export lines; they outrank the order table's own rows."""
    return _start(lines, "exports", lambda batch: as_versions(staged_batch_lines(batch)), versions_dir, checkpoint_dir, trigger)


def current_orders(spark: SparkSession, versions_dir: str) -> DataFrame:
    """The order table as of the last batch, with each row's ``source``."""
    return latest_versions(spark.read.schema(VERSION_COLUMNS).parquet(f"{versions_dir}/*")).drop("line_no")


def compacted(spark: SparkSession, versions_dir: str, new_dir: str) -> None:
    """Write the latest version of every order into ``new_dir``, leaving the old folder as it is."""
    latest_versions(spark.read.schema(VERSION_COLUMNS).parquet(f"{versions_dir}/*")).write.parquet(f"{new_dir}/compacted")
