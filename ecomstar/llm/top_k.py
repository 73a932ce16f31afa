"""Exact top-k search by inner product without random access.

For every dimension the candidates are a list sorted by their component; a query reads the lists
from the end that its own component favours.  After reading to some depth, the components read give
a candidate's lower and upper score bounds: an unread one lies between the list's far end and the
last value read.  Reading stops once no candidate outside the best k can still qualify, and only
then are the remaining candidates' scores resolved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bounds are compared whenever the unread part of the lists has halved, this many times at most.
HALVINGS = 6


def integer_vector(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null for a null, empty or partly null or non-finite vector."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the query and the row, and the score, of every pair that may be in a top k.

    A row never matches the query of its own id.  Components are whole numbers, so sums are exact.
    Each step reads the lists further and updates the lower bounds by what it read.  Then queries
    leave that have few rows left to resolve, and rows leave that no remaining query can want.
    """
    count = len(rows)
    order = np.argsort(rows, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(count)[:, None], 0)
    lists = np.take_along_axis(rows, order, 0)
    least, most = lists[0], lists[-1]

    # positive query components read the lists from the top, negative ones from the bottom
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    low = np.repeat((up @ least + down @ most)[:, None], count, axis=1)
    low[query_ids[:, None] == row_ids] = -np.inf
    waiting, left, found, read = np.arange(len(queries)), np.arange(count), [], 0
    for depth in [*(count - (count >> step) for step in range(1, HALVINGS + 1) if count >> step > k), count]:
        values, place = rows[left], rank[left]
        low += up @ np.where((place >= count - depth) & (place < count - read), values - least, 0).T
        low += down @ np.where((place < depth) & (place >= read), values - most, 0).T
        high = low
        if depth < count:
            high = low + (up * (lists[count - depth] - least)) @ (place < count - depth).T + (down * (lists[depth - 1] - most)) @ (place >= depth).T
        kth = np.partition(low, len(left) - k, axis=1)[:, len(left) - k] if len(left) > k else np.full(len(waiting), -np.inf)
        open_rows = (high >= kth[:, None]) & (low > -np.inf)
        settled = (open_rows.sum(axis=1) <= max(4 * k, count // 8)) | (depth == count)
        which, row = np.nonzero(open_rows & settled[:, None])
        which, row = waiting[which], left[row]
        found.append((which, row, np.einsum("ij,ij->i", queries[which], rows[row])))
        if settled.all():
            break
        wanted = open_rows[~settled].any(axis=0)
        waiting, left, up, down, low, read = waiting[~settled], left[wanted], up[~settled], down[~settled], low[~settled][:, wanted], depth
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", block_rows: int = 1024) -> DataFrame:
    """The ``k`` rows of highest inner product for every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), the partner's ``vec_id`` and ``score``; ties go to the
    smaller id and a query is not its own partner.  Components count as ``floor(scale * x)``.
    Unusable vectors (see ``integer_vector``) and null ids take no part, and vectors of different
    length are never compared.  Of rows with the same id, the one with the largest vector counts.

    Queries and rows are dealt into blocks of bounded size and every pair of blocks is searched by
    one task, so work grows with both but a task's memory does not.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), integer_vector(F.col(vector), scale).alias("v"), is_query.alias("asks"))
    usable = usable.where("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.max("v").alias("v"), F.max("asks").alias("asks"))
    n_rows, n_queries = usable.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-max(n_rows, 1) // block_rows), -(-max(n_queries, 1) // block_rows)
    block = lambda blocks, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    size = F.size("v").alias("size")
    rows = usable.select("id", "v", size, block(row_blocks, 1).alias("r"), each(query_blocks).alias("q"))
    queries = usable.where("asks").select("id", "v", size, each(row_blocks).alias("r"), block(query_blocks, 2).alias("q"))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        query_ids, row_ids = asked["id"].to_numpy(), stored["id"].to_numpy()
        which, row, score = search_block(np.stack(asked["v"]), query_ids, np.stack(stored["v"]), row_ids, k)
        out = pd.DataFrame({"query_id": query_ids[which], "vec_id": row_ids[row], "score": score.astype("int64")})
        return out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    keys = ["size", "r", "q"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
