"""Ranked lexical search: the documents that share most weight of terms with each item.

Documents are first reduced to counts of the items' terms.  Scoring then multiplies dense tiles:
items by terms, times terms by documents.  All entries are whole numbers held as float64, and a
tile's sums stay below 2^53, so the products are exact; tiles are added up as 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecomstar.llm.buffers import text_slices
from ecomstar.llm.storage import share, stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

TILE_TERMS, TILE_DOCUMENTS = 2048, 1024
IMPACT = 1_000_000  # what a term can add at most, for each unit of its weight
LARGEST_WEIGHT = (1 << 53) // (IMPACT * TILE_TERMS) - 1  # in one tile; the rest of a larger weight goes to further tiles


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and the counts ``tf`` of its terms ``term`` that the vocabulary has."""
    shared = share(documents.sparkSession, vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared()
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, text):
                words = [terms_of(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
                n = np.fromiter(map(len, words), np.int64, end - start)
                found = np.fromiter((term for row in words for term in map(known.get, row, repeat(-1))), np.int64, n.sum())
                places = np.repeat(np.arange(end - start), n) * len(known) + found
                places, tf = np.unique(places[found >= 0], return_counts=True)
                row, term = np.divmod(places, max(len(known), 1))
                bounds = pa.array(np.searchsorted(row, np.arange(end - start + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (term, tf)]
                yield pa.RecordBatch.from_arrays([batch.column(doc_id).slice(start, end - start).cast(pa.int64()), pa.array(n), *lists], ["doc_id", "n", "term", "tf"])

    return documents.select(doc_id, text).mapInArrow(count, "doc_id long, n long, term array<int>, tf array<int>")


class ItemTiles:
    """Items as rows of term weights, made dense one tile of terms at a time."""

    def __init__(self, counts: list[dict[int, int]], weights: np.ndarray):
        entries = np.array([(item, term, times) for item, row in enumerate(counts) for term, times in row.items()], np.int64).reshape(-1, 3)
        self.n_items = len(counts)
        self.item, self.term = entries[:, 0], entries[:, 1]
        self.weight = entries[:, 2] * weights[self.term]

    def tiles(self, n_terms: int) -> Iterator[tuple[int, np.ndarray]]:
        """The first term of each tile and its weights, items by terms.  A weight above
        ``LARGEST_WEIGHT`` is spread over several tiles of the same terms."""
        for first in range(0, n_terms, TILE_TERMS):
            here = (self.term >= first) & (self.term < first + TILE_TERMS)
            item, term, left = self.item[here], self.term[here] - first, self.weight[here]
            while left.any():
                tile = np.zeros((self.n_items, TILE_TERMS))
                tile[item, term] = np.minimum(left, LARGEST_WEIGHT)
                yield first, tile
                left = np.maximum(left - LARGEST_WEIGHT, 0)


def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's ``k`` entries of highest score, equal scores by ascending document."""
    order = np.lexsort((doc, -score, item))
    order = order[np.arange(len(item)) - np.searchsorted(item[order], item[order]) < k]
    return item[order], doc[order], score[order]


def score_documents(counts: DataFrame, items: ItemTiles, n_terms: int, documents: int, terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of each item in each task: ``item`` (its row), ``doc_id`` and ``score``."""
    shared = share(counts.sparkSession, items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = list(shared().tiles(n_terms)) if n_terms <= 4 * TILE_TERMS else None
        top = tuple(np.zeros(0, np.int64) for _ in range(3))
        floor = np.zeros(shared().n_items, np.int64)  # a score below an item's floor is not among its best
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                doc, n = (part.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "n"))
                held = np.diff(part.column("term").offsets.to_numpy())
                row, term, tf = np.repeat(np.arange(len(part)), held), part.column("term").flatten().to_numpy(), part.column("tf").flatten().to_numpy().astype(np.int64)
                length = 75 + 25 * n * documents // max(terms, 1)
                impact = 1000 * IMPACT * tf // (1000 * tf + 12 * length[row])
                scores = np.zeros((shared().n_items, len(part)), np.int64)
                for first, tile in tiles or shared().tiles(n_terms):
                    here = (term >= first) & (term < first + TILE_TERMS)
                    impacts = np.zeros((TILE_TERMS, len(part)))
                    impacts[term[here] - first, row[here]] = impact[here]
                    scores += (tile @ impacts).astype(np.int64)
                item, column = np.nonzero((scores > 0) & (scores >= floor[:, None]))
                top = best(*(np.concatenate(x) for x in zip(top, (item, doc[column], scores[item, column]))), k)
                last = np.flatnonzero(np.bincount(top[0], minlength=len(floor)) == k)
                floor[last] = top[2][np.searchsorted(top[0], last, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in top], ["item", "doc_id", "score"])

    return counts.where("doc_id IS NOT NULL AND size(term) > 0").mapInArrow(score, "item long, doc_id long, score long")


def first_k(found: DataFrame, k: int, *keys: Column | str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    documents: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
    block_bytes: int = 1 << 20, block_items: int = 1024,
) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A term that few documents hold weighs more, repeated terms of an item count again, and long
    documents need more occurrences for the same score.  Equal scores are ranked by ascending
    ``doc_id`` (a whole number).  Documents that share no term with an item are not listed for it,
    so an item without terms has no rows.  Documents with a null id count in the statistics but
    are not listed; rows that repeat an id are ranked each.  Items with a null id are left out; of
    items with the same id, the one whose text sorts last counts.

    Items are searched in blocks of about ``block_bytes`` of text and ``block_items`` rows, each in
    two passes over the documents, so tasks and the driver hold one block at most.
    """
    asked = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).where("item_id IS NOT NULL").groupBy("item_id").agg(F.max("text").alias("text"))
    n_items, n_bytes = asked.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = max(1, -(-n_items // block_items), -(-(n_bytes or 0) // block_bytes))
    results = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        results.append(_search_block(documents, items.schema[item_id].dataType, rows, k, doc_id, text))
    return reduce(DataFrame.unionByName, results)


def _search_block(documents: DataFrame, id_type: T.DataType, rows: list, k: int, doc_id: str, text: str) -> DataFrame:
    spark = documents.sparkSession
    vocabulary: dict[bytes, int] = {}
    item_counts: list[dict[int, int]] = []
    for row in rows:
        own: dict[int, int] = {}
        for term in terms_of(row["text"].encode()):
            number = vocabulary.setdefault(term, len(vocabulary))
            own[number] = own.get(number, 0) + 1
        item_counts.append(own)

    counts = stored(term_counts(documents, vocabulary, doc_id, text), "term-counts")
    n_documents, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, held in counts.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # at most one row per term of the block
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held + 1)))

    found = score_documents(counts, ItemTiles(item_counts, weights), len(vocabulary), n_documents, n_terms, k)
    # first within parts of an item's candidates, so that no task sorts what all tasks found for it
    found = first_k(first_k(found, k, "item", F.pmod(F.xxhash64("doc_id"), F.lit(64))), k, "item")
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)]))
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
