"""Exact order statistics of columns with very many distinct values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomstar.session import shared_root


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list[Any]:
    """The values that stand at ``ranks`` (from 1) when the column is sorted, NULLs left out; None past the end.

    Values are counted, then dealt into ranges.  The ranges' totals, one row each, show which of
    them hold the ranks, and only within those are the counts added up in order.  No task sorts
    more than a range.
    """
    shared_root(df.sparkSession)  # the ranges must stay as they are between the steps
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    ranges = counted.repartitionByRange(column).withColumn("range", F.spark_partition_id()).checkpoint()
    held: dict[int, tuple[int, int]] = {}  # rank -> its range and the rows before that
    before = 0
    for part, size in ranges.groupBy("range").agg(F.sum("n")).orderBy("range").collect():
        held |= {rank: (part, before) for rank in ranks if before < rank <= before + size}
        before += size
    if not held:
        return [None] * len(ranks)
    upto = F.sum("n").over(Window.partitionBy("range").orderBy(column))
    sorted_ranges = ranges.where(F.col("range").isin(sorted({part for part, _ in held.values()}))).withColumn("upto", upto)
    found = sorted_ranges.agg(*[F.min(F.when((F.col("range") == part) & (F.col("upto") >= rank - start), F.col(column))) for rank, (part, start) in held.items()]).first()
    return [dict(zip(held, found, strict=True)).get(rank) for rank in ranks]
