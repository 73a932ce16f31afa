"""Occurrence numbering that stays spread out when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key are numbered inside blocks of this many consecutive sequence values, so no
# task ever holds more than one block of a hot key.
DEFAULT_BLOCK = 1 << 20


def occurrence_number(
    df: DataFrame, keys: list[str], seq: str, name: str = "occurrence", block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``name``: how many earlier rows (smaller integral ``seq``) share the row's ``keys``.

    Equivalent to ``row_number() - 1`` over ``partitionBy(keys).orderBy(seq)`` for a unique
    ``seq``, but computed per (key, block of ``seq``) so that a key with a third of all rows is
    split over many tasks.  Each block's offset is the row count of the key's earlier blocks,
    taken from a per-block count table (one row per key and block), and joined back on the
    partitioning the window already produced, so the large side is shuffled only once.
    """
    blk = "_occ_block"
    q = "`" + seq.replace("`", "``") + "`"
    with_block = df.withColumn(blk, F.expr(f"CAST({q} AS BIGINT) div {int(block)}"))
    part = [*keys, blk]
    local = with_block.withColumn(
        "_occ_local", F.row_number().over(Window.partitionBy(*part).orderBy(seq)) - 1
    )
    counts = with_block.groupBy(*part).agg(F.count(F.lit(1)).alias("_occ_n"))
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.sum("_occ_n").over(earlier).alias("_occ_off")).where("_occ_off > 0")
    # Only keys with rows in earlier blocks have an offset, so few rows are left to join.  A left
    # join on a grouped (hence unique) side lets Catalyst drop the whole numbering from plans that
    # never read the number.
    joined = local.join(offsets, part, "left")
    return joined.withColumn(name, F.col("_occ_local") + F.coalesce(F.col("_occ_off"), F.lit(0))).drop(
        blk, "_occ_local", "_occ_off"
    )
