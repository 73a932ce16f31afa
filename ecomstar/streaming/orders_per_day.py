"""Distinct orders per day placed, kept current while order rows stream in.

Rows may arrive up to ``lateness`` after they were placed and exact repeats may arrive again.
A streaming de-duplication on (order, day) — its state bounded by the watermark — passes each
order's first row per day once; every micro-batch then adds its per-day counts to a table of
increments, one folder per batch.  A batch that is re-run after a failure overwrites its own
folder, so nothing is counted twice; the answer is the sum of the increments per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_LATENESS = "61 days"


def first_orders_per_day(orders: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming: each (order_id, day placed) once, repeats and late copies dropped."""
    return (
        orders.select("order_id", "order_date")
        .where(F.col("order_date").isNotNull())
        .select(
            "order_id",
            F.to_date("order_date").alias("order_day"),
            F.date_trunc("day", "order_date").alias("_event_day"),
        )
        .withWatermark("_event_day", lateness)
        .dropDuplicates(["order_id", "order_day", "_event_day"])
    )


def start_orders_per_day(
    orders: DataFrame, increments_dir: str, checkpoint_dir: str, lateness: str = DEFAULT_LATENESS, **trigger
) -> StreamingQuery:
    """Start the stream; per-day increments go to ``increments_dir/batch=<id>``."""

    def write_increments(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("order_day").agg(F.count(F.lit(1)).alias("orders"))
        # At most one row per day and state partition reaches this task, however many orders arrived.
        counts.coalesce(1).write.mode("overwrite").parquet(f"{increments_dir}/batch={batch_id}")

    writer = (
        first_orders_per_day(orders, lateness)
        .writeStream.foreachBatch(write_increments)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def orders_per_day(spark: SparkSession, increments_dir: str) -> DataFrame:
    """The current answer: ``order_day, orders`` summed over all increments."""
    inc = spark.read.parquet(increments_dir)
    return inc.groupBy("order_day").agg(F.sum("orders").cast("bigint").alias("orders")).orderBy("order_day")
