"""Documents whose sets of word n-grams overlap: an exact Jaccard join.

A token is a hashed n-gram.  Tokens are put in one global order, rare ones before frequent ones, each
by hash.  Two similar sets whose first common token is rare both have it in a short prefix, so rare
tokens are indexed singly.  Otherwise all that they share is frequent: the prefix is extended among
their frequent tokens until two neighbours must be common to both, and pairs of neighbours are indexed.
Candidates pass an exact bound on their difference and are then verified on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomstar.llm.buffers import text_slices
from ecomstar.llm.components import connected_components
from ecomstar.llm.storage import stored

MARK_BITS = 27  # frequent tokens are marked in a bitmap of 2 ** MARK_BITS bits (16 MB), whatever their number
RANGE_BITS = 8  # the bitmap is filled in 2 ** RANGE_BITS ranges
FREQUENT = 8  # a token is frequent from this many sets on
PARITY_WORDS = 16  # longs in the parity bitmap of a set
BASE = np.uint64(0x5851F42D4C957F2D)  # odd, so it has an inverse modulo 2 ** 64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, with A to Z lower-cased, and the texts' offsets among the words."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)  # a text's first byte starts a word even without a blank before it
    edge[offsets] = True
    starts = np.flatnonzero(~blank & (edge[:-1] | np.concatenate([[True], blank[:-1]])[: len(blank)]))
    ends = np.flatnonzero(~blank & (edge[1:] | np.concatenate([blank[1:], [True]])[: len(blank)])) + 1
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64) + np.uint64(1)
    powers = np.ones(len(data) + 1, np.uint64)
    np.multiply.accumulate(np.full(len(data), BASE), out=powers[1:])
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(low * powers[:-1], out=total[1:])
    back = np.ones(len(data) + 1, np.uint64)
    np.multiply.accumulate(np.full(len(data), INVERSE), out=back[1:])
    return scramble((total[ends] - total[starts]) * back[starts]), np.searchsorted(starts, offsets)


def token_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words none."""
    words, bounds = word_hashes(data, offsets)
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))  # words from here to the text's end
    for k in range(n):
        following = np.concatenate([words[k:], np.zeros(min(k, len(words)), np.uint64)])
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, following, np.uint64(k))
        total ^= total >> np.uint64(32)
    grams = scramble(total).view(np.int64)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = np.sort(grams[start : max(end - n + 1, min(start + 1, end))])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
    return sets


def set_key(tokens: np.ndarray) -> int:
    """Name of a whole set: equal for equal sets."""
    return int(scramble(tokens.view(np.uint64) ^ np.uint64(len(tokens))).sum(dtype=np.uint64).view(np.int64))


def parity(tokens: np.ndarray) -> np.ndarray:
    """Bitmap with a bit for each parity of the tokens that fall on it.

    Every token that only one of two sets holds turns one bit, so bitmaps differ in no more bits
    than the sets in tokens.
    """
    bits = np.bincount(tokens.view(np.uint64).astype(np.int64) & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bits.astype(bool), bitorder="little").view(np.int64)


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set is indexed by: single rare tokens, and pairs of neighbouring frequent ones.

    Of n tokens, a similar set lacks at most ``spare``, and both together have at most ``apart`` that
    the other lacks.  So a first common token that is rare is among the first ``spare + 1``.  If all
    common tokens are frequent, the rare ones take up part of both numbers, and the rest is too small
    to separate all common tokens: among the first frequent ones, two are neighbours in both sets.
    """
    n, rare = len(tokens), int((~frequent).sum())
    spare, apart = n - -(-percent * n // 100), (100 - percent) * n // percent
    single = tokens[~frequent][: spare + 1]
    common = tokens[frequent][: max(spare + apart - 2 * rare + 2, 0) if rare <= spare else 0].view(np.uint64)
    return single, scramble(common[:-1] * np.uint64(3) + scramble(common[1:])).view(np.int64)


def _per_text(documents: DataFrame, text: str, n: int, schema: str, make) -> DataFrame:
    """Run ``make(first rows' slice, token sets)`` -> columns over all texts."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets that this task has already handled
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, text, 1 << 20):
                yield pa.RecordBatch.from_arrays(make(batch.slice(start, end - start), token_sets(data, offsets, n), seen), names)

    return documents.mapInArrow(run, schema)


def _marks(documents: DataFrame, text: str, n: int) -> np.ndarray:
    """Bitmap of the frequent tokens, by the first bits of their hash.

    Tokens travel packed, and each range of the bitmap is filled as its rows stream by.  Tokens that
    fall on one bit are counted together, so a bit takes more of them where there are very many.
    Any choice of frequent tokens gives the same links; a good one keeps index entries small.
    """
    low_bits = MARK_BITS - RANGE_BITS

    def pack(_: pa.RecordBatch, sets: list[np.ndarray], seen: set[int]) -> list[pa.Array]:
        keys = [set_key(tokens) for tokens in sets]
        new = [tokens for key, tokens in zip(keys, sets, strict=True) if key not in seen]
        seen.update(keys)
        bits = np.sort((np.concatenate([np.zeros(0, np.int64), *new]).view(np.uint64) >> np.uint64(64 - MARK_BITS)).astype(np.uint32))
        ranges, starts = np.unique(bits >> low_bits, return_index=True)
        return [pa.array(ranges.astype(np.int32)), pa.array([part.tobytes() for part in np.split(bits, starts[1:])][: len(ranges)], pa.binary())]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(1 << low_bits, np.int64)

        def bitmap() -> pa.RecordBatch:
            frequent = counts >= FREQUENT + 4 * counts.mean()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(frequent, bitorder="little").tobytes()], pa.binary())], ["part", "tokens"])

        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("tokens").to_pylist(), strict=True):
                if part != current:
                    if current is not None:
                        yield bitmap()
                    current, counts = part, np.zeros(1 << low_bits, np.int64)
                np.add.at(counts, np.frombuffer(packed, np.uint32) & np.uint32((1 << low_bits) - 1), 1)
        if current is not None:
            yield bitmap()

    packed = _per_text(documents.select(text), text, n, "part int, tokens binary", pack)
    table = packed.repartition("part").sortWithinPartitions("part").mapInArrow(fill, "part int, tokens binary").toArrow()
    marks = np.zeros((1 << RANGE_BITS, 1 << low_bits >> 6), np.uint64)
    for part, bits in zip(table["part"].to_pylist(), table["tokens"].to_pylist(), strict=True):
        marks[part] = np.frombuffer(bits, np.uint64)
    return marks.ravel()


def _index(documents: DataFrame, text: str, n: int, percent: int, marks: np.ndarray) -> DataFrame:
    """Rows (``token``, ``key``, ``size``, ``common``): the signatures of every distinct set, its tokens
    and how many of them another set may share if the two meet here first."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def make(_: pa.RecordBatch, sets: list[np.ndarray], seen: set[int]) -> list[pa.Array]:
        marks, found, facts = shared.value, [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)]
        for tokens in sets:
            key = set_key(tokens)
            if len(tokens) and key not in seen:
                seen.add(key)
                bit = tokens.view(np.uint64) >> np.uint64(64 - MARK_BITS)
                frequent = (marks[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                for entries, common in zip(signatures(tokens, frequent, percent), (len(tokens), int(frequent.sum())), strict=True):
                    found.append(entries)
                    facts.append(np.tile(np.array([key, len(tokens), common]), (len(entries), 1)))
        return [pa.array(np.concatenate(found)), *(pa.array(column.astype(kind)) for column, kind in zip(np.concatenate(facts).T, (np.int64, np.int32, np.int32), strict=True))]

    return _per_text(documents.select(text), text, n, "token long, key long, size int, common int", make)


def _verify(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of keys whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, "text_a", 1 << 20):
                part, keep = batch.slice(start, end - start), []
                (_, _, other, other_offsets), *_ = text_slices(part, "text_b", 1 << 62)
                for x, y in zip(token_sets(data, offsets, n), token_sets(other, other_offsets, n), strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``n``-word shingles (A to Z lower-cased) share at least
    ``percent`` of their union; ``component_id`` is the smallest id reachable by links.  Null texts
    and texts without words have no shingles and no links.  Repeated ids keep their rows, and each of
    their texts has its own links; rows with a null id get the smallest id that their text is linked to.

    Equal sets are one node.  Links that would only connect what is connected already are not
    verified: each index entry first links all its sets to one of them, and only sets that are still
    apart after that are compared with each other.
    """

    def describe(part: pa.RecordBatch, sets: list[np.ndarray], _: set[int]) -> list[pa.Array]:
        return [part.column("doc_id"), part.column("text_hash"), pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) for x in sets], pa.int64())]

    def outline(part: pa.RecordBatch, sets: list[np.ndarray], _: set[int]) -> list[pa.Array]:
        return [part.column("key"), pa.array([len(x) for x in sets], pa.int32()), pa.array([parity(x).tolist() for x in sets], pa.list_(pa.int64()))]

    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    sets = stored(_per_text(source, "text", n, "doc_id long, text_hash long, n_shingles long, key long", describe), "sets")
    index = _index(source, "text", n, percent, _marks(source, "text", n))
    # the set with the fewest rare tokens is likeliest to be what the others were copied from
    centre = F.min(F.struct((F.col("size") - F.col("common")).alias("rare"), "key")).over(Window.partitionBy("token"))
    index = index.withColumns({"centre": centre["key"], "most": F.max("key").over(Window.partitionBy("token")), "least": F.min("key").over(Window.partitionBy("token"))})
    index = stored(index.where("least < most").select("token", "key", "size", "common", "centre").distinct(), "index")
    nodes = sets.where("n_shingles > 0").groupBy("key").agg(F.min(F.struct("doc_id", "text_hash")).alias("at")).join(index.select("key").distinct(), "key")
    same_row = F.col("doc_id").eqNullSafe(F.col("at.doc_id")) & (F.col("text_hash") == F.col("at.text_hash"))  # an id may have several texts
    texts = stored(source.join(nodes, same_row).dropDuplicates(["key"]).select("key", "text"), "texts")
    outlines = stored(_per_text(texts, "text", n, "key long, size int, parity array<long>", outline), "outlines")

    def check(pairs: DataFrame) -> DataFrame:
        side = lambda name: outlines.select(F.col("key").alias(name), F.col("size").alias(f"size_{name}"), F.col("parity").alias(f"parity_{name}"))
        differing = " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_WORDS))
        close = F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * (size_a + size_b)")
        return stored(_verify(stored(pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b"), "pairs"), texts, n, percent), "similar")

    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    first = stored(index.where("key != centre").select(F.col("centre").alias("a"), F.col("key").alias("b")).select(ordered).distinct(), "first")
    links = check(first)
    roots = stored(connected_components(links), "roots")
    placed = index.join(roots, F.col("key") == F.col("node"), "left").select("token", "key", "size", "common", F.coalesce("root", "key").alias("root"))
    split = placed.groupBy("token").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r < s").select("token")
    placed = stored(placed.join(split, "token"), "placed")
    member = lambda name: placed.select("token", *(F.col(column).alias(f"{column}_{name}") for column in ("key", "size", "common", "root")))
    most = "least(common_a, common_b)"
    may_link = F.expr(f"key_a < key_b AND root_a != root_b AND 100 * {most} >= {percent} * (size_a + size_b - {most})")
    rest = member("a").join(member("b"), "token").where(may_link).select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()
    late = check(rest.join(first, ["a", "b"], "left_anti"))
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(late))

    smallest = sets.where("n_shingles > 0").join(roots, F.col("key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "key"))
    smallest = stored(smallest.groupBy("root").agg(F.min("doc_id").alias("component_id")), "smallest")
    classes = stored(roots.select("node", "root").join(smallest, "root").select(F.col("node").alias("key"), "component_id"), "classes")
    alone = stored(smallest.join(roots.select(F.col("node").alias("root")), "root", "left_anti").select(F.col("root").alias("key"), "component_id"), "classes")
    found = sets.join(classes.unionByName(alone), "key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
