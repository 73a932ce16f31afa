"""Byte-level BPE encoding and decoding with a public vocabulary.

Texts are split by the tokenizer's pattern and every distinct piece is encoded once per task.  New
pieces are encoded together: pieces of similar length form a padded matrix of token ids, and each
round merges the leftmost pair of lowest rank in every row, until no pair can merge.  Merged places
stay empty, and rows are compacted once half of them is.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ecomstar.llm.buffers import text_slices
from ecomstar.llm.storage import share

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.int32(np.iinfo(np.int32).max)
# No match of the pattern crosses the place before a lone space, so texts are cut there first.
BEFORE_LONE_SPACE = r"(?<=\S)(?= \S)"
LONGEST_ROW = 1024  # bytes; a row's work grows with the square of its length, so longer pieces are merged with a heap
GRID_PLACES = 1 << 20  # in one matrix
CACHED_BYTES = 1 << 27  # about what a worker remembers of distinct words before it starts afresh
LONGEST_CACHED = 64  # characters; longer words seldom come again


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a ``.tiktoken`` file (a fixed vocabulary of some 50,000 tokens)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token (its rank)."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, waiting, self.probes = left << 32 | right, np.arange(len(pairs)), 0
        while len(waiting):  # each round tries the next slot for all pairs that have none yet
            slots = self._slots(keys[waiting], self.probes)
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[waiting[free]]
            placed = self.keys[slots] == keys[waiting]
            self.merged[slots[placed]] = merged[waiting[placed]]
            waiting, self.probes = waiting[~placed], self.probes + 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids of all pairs, ``NO_RANK`` where a pair does not merge."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slots(keys, 0)
        found = np.where(self.keys[slots] == keys, self.merged[slots], NO_RANK)
        missing = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        for probe in range(1, self.probes):
            if not len(missing):
                break
            slots = self._slots(keys[missing], probe)
            hit = self.keys[slots] == keys[missing]
            found[missing[hit]] = self.merged[slots[hit]]
            missing = missing[~hit & (self.keys[slots] != -1)]
        return found


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PATTERN):
        self.pattern = pattern
        self.bytes = np.frombuffer(b"".join(ranks), np.uint8)
        self.starts, self.sizes = np.zeros((2, max(ranks.values()) + 1), np.int64)
        order, sizes = np.fromiter(ranks.values(), np.int64), np.fromiter(map(len, ranks), np.int64)
        self.starts[order], self.sizes[order] = np.cumsum(sizes) - sizes, sizes
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.table = PairTable(ranks)
        self.known: dict[str, bytes] = {}  # word -> ids, kept between calls
        self.known_bytes = 0
        self.merges: dict[int, int] | None = None  # the pair table for single lookups, made when needed

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece, in order."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids: list = [None] * len(pieces)
        # widths grow by an eighth or more, so at most that much of a matrix is padding
        steps = np.maximum(4, 1 << np.maximum(np.log2(np.maximum(sizes, 1)).astype(np.int64) - 3, 0))
        buckets = np.where(sizes > LONGEST_ROW, LONGEST_ROW + 1, -(-sizes // steps) * steps)
        for width in np.unique(buckets).tolist():
            rows = np.flatnonzero(buckets == width)
            if width > LONGEST_ROW:
                for row in rows:
                    ids[row] = self._merge_long(pieces[row])
                continue
            height = max(1, GRID_PLACES // max(width, 1))
            for start in range(0, len(rows), height):
                part = rows[start : start + height]
                for row, found in zip(part, self._merge_rows([pieces[r] for r in part], sizes[part], width), strict=True):
                    ids[row] = found
        return ids

    def _merge_rows(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> list[np.ndarray]:
        """``grid`` holds the ids of the rows still merging, -1 where a place is empty; ``pairs`` the rank
        of each id with the next one in its row; ``after`` and ``before`` the places of its neighbours."""
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(len(pieces), width)
        grid = np.where(np.arange(width) < sizes[:, None], self.single[padded], -1)
        rows, found = np.arange(len(pieces)), [np.zeros(0, np.int32)] * len(pieces)
        while len(rows):
            # compact: ids move to the front of their rows, and the matrix loses what is empty in all
            full = grid >= 0
            left = full.sum(axis=1)
            span = int(left.max())
            packed = np.full((len(rows), span + 1), -1, np.int32)
            packed[np.arange(span + 1) < left[:, None]] = grid[full]
            grid = packed
            pairs = np.full(grid.shape, NO_RANK, np.int32)
            linked = np.arange(1, span + 1) < left[:, None]
            pairs[:, :-1][linked] = self.table.look_up(grid[:, :-1][linked], grid[:, 1:][linked])
            after, before = (np.broadcast_to(np.arange(span + 1, dtype=np.int32) + step, grid.shape).copy() for step in (1, -1))
            here = np.arange(len(rows))
            for _ in range(max(1, span // 2)):
                at = pairs[here].argmin(axis=1) if len(here) < len(rows) else pairs.argmin(axis=1)  # the first of equal minima: the leftmost pair
                best = pairs[here, at]
                going = best != NO_RANK
                here, at, best = here[going], at[going], best[going]
                if not len(here):
                    break
                gone = after[here, at]
                following = after[here, gone]
                grid[here, at], grid[here, gone], pairs[here, gone] = best, -1, NO_RANK
                after[here, at], before[here, np.minimum(following, span)] = following, at
                for place in (at, before[here, at]):
                    right = np.minimum(after[here, place], span)
                    a, b = grid[here, place], grid[here, right]
                    valid = (place >= 0) & (b >= 0)
                    ranks = np.full(len(here), NO_RANK, np.int32)
                    ranks[valid] = self.table.look_up(a[valid], b[valid])
                    keep = place >= 0
                    pairs[here[keep], place[keep]] = ranks[keep]
            ended = np.ones(len(rows), bool)
            ended[here] = False
            for row in np.flatnonzero(ended):
                found[rows[row]] = grid[row][grid[row] >= 0]
            rows, grid = rows[~ended], grid[~ended]
        return found

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, in n log n steps."""
        if self.merges is None:
            used = self.table.keys >= 0
            self.merges = dict(zip(self.table.keys[used].tolist(), self.table.merged[used].tolist(), strict=True))
        rank_of, ids = self.merges.get, self.single[np.frombuffer(piece, np.uint8)].tolist()
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(a << 32 | b for a, b in zip(ids, ids[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= size or ids[i] << 32 | ids[j] != pair:
                continue  # one of the two has merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (found := rank_of(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (found, a, ids[a] << 32 | ids[b]))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.known_bytes > CACHED_BYTES:
            self.known, self.known_bytes = {}, 0
        known = self.known
        uneven, cut = re.compile(r"\s\s").search, re.compile(BEFORE_LONE_SPACE).split
        words = []
        for text in texts:
            if uneven(text) or text[:1].isspace():
                words.append(cut(text))
            else:
                first, *rest = text.split(" ")
                words.append([first, *map(" ".__add__, rest)])
        new = list({word for row in words for word in row}.difference(known))
        split = regex.compile(self.pattern).findall
        pieces = [split(word) for word in new]
        distinct = list({piece for row in pieces for piece in row})
        encoded = {piece: ids.astype("<u4").tobytes() for piece, ids in zip(distinct, self.encode_pieces([p.encode() for p in distinct]), strict=True)}
        for word, row in zip(new, pieces, strict=True):
            known[word] = b"".join(map(encoded.__getitem__, row))
            self.known_bytes += 200 + 4 * len(word)
        ids = [np.frombuffer(b"".join(map(known.__getitem__, row)), "<u4") for row in words]
        for word in new:
            if len(word) > LONGEST_CACHED:
                del known[word]
                self.known_bytes -= 200 + 4 * len(word)
        return ids

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        ids = np.concatenate([*texts, np.zeros(0, "<u4")])
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        data = self.bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)].tobytes()
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])].tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]


def encode_documents(documents: DataFrame, vocabulary: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Add ``token_ids`` (array<int>) and ``decoded`` (the text that the ids decode to, as bytes).

    ``vocabulary`` is the path of a ``.tiktoken`` rank file that the driver can read.  A null text
    is encoded as an empty one.  Rows keep their other columns; columns of these names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("token_ids", "decoded")]
    schema = T.StructType([*documents.select(*kept).schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])

    def add(batch: pa.RecordBatch, ids: list[np.ndarray], bpe: ByteBpe) -> pa.RecordBatch:
        flat = np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        columns = [*(batch.column(c) for c in kept), pa.ListArray.from_arrays(offsets, flat), pa.array(bpe.decode(ids), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, [*kept, "token_ids", "decoded"])

    return documents.mapInArrow(_encoder(documents.sparkSession, vocabulary, text, pattern, add), schema)


def token_digests(documents: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the decoded text.

    The digests let two runs or tokenizers be compared without moving the ids.
    """

    def digest(batch: pa.RecordBatch, ids: list[np.ndarray], bpe: ByteBpe) -> pa.RecordBatch:
        columns = [
            batch.column(doc_id), pa.array([len(x) for x in ids], pa.int64()), pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(x).hexdigest() for x in bpe.decode(ids)], pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, [doc_id, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = T.StructType([documents.schema[doc_id], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])
    return documents.select(doc_id, text).mapInArrow(_encoder(documents.sparkSession, vocabulary, text, pattern, digest), schema)


def _encoder(spark: SparkSession, vocabulary: str, text: str, pattern: str, finish):
    """A function that encodes a task's batches, some 2 million bytes at a time."""
    shared = share(spark, ByteBpe(read_ranks(vocabulary), pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared()
        for batch in batches:
            for start, end, _, _ in text_slices(batch, text):
                part = batch.slice(start, end - start)
                yield finish(part, bpe.encode(part.column(text).fill_null("").to_pylist()), bpe)

    return encode
