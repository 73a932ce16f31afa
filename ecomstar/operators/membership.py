"""Telling most rows apart from those that a set of ids concerns, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP = 1 << 15  # bits of one bitmap
MOST_BITMAPS = 1 << 12  # 16 MB in all
POSSIBLE = "_possible"


def mark_possible(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``table`` with ``_possible``: true where ``column`` holds one of ``ids`` (their first column), and for
    about one other value in sixteen; equal values always get the same.

    The ids' hashes are marked in bitmaps, which stay small enough to broadcast however many ids there
    are; with very many, more of the other values are just possible.  ``ids`` is read twice.
    """
    ids = ids.select(F.col(ids.columns[0]).alias("_id"))
    bitmaps = min(MOST_BITMAPS, 16 * ids.count() // BITMAP + 1)

    def place(value: str) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bitmaps * BITMAP))

    number = F.expr(f"_place div {BITMAP}").alias("_bitmap")
    marked = ids.select(place("_id").alias("_place")).groupBy(number).agg(F.bitmap_construct_agg(F.col("_place") % BITMAP).alias("_bits"))
    byte = f"conv(hex(substring(_bits, CAST(_place % {BITMAP} div 8 AS INT) + 1, 1)), 16, 10)"
    bit = F.expr(f"CAST({byte} AS INT) & shiftleft(1, CAST(_place % 8 AS INT)) != 0")
    placed = table.withColumn("_place", place(column)).select("*", number)
    return placed.join(F.broadcast(marked), "_bitmap", "left").select(*table.columns, F.coalesce(bit, F.lit(False)).alias(POSSIBLE))
