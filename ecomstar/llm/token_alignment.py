"""Alignment of two tokenizers over the same texts.

Tokens and the bytes that they cover form sparse incidence matrices, kept as compressed rows
(``Rows``).  The product of one tokenizer's token-byte matrix with the other's transpose links the
tokens that overlap.  Where both tokenizers end a token at the same byte, no link crosses, so the
tokens fall into groups; the product of the id-group matrices then counts how often two ids share
a group.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecomstar.llm.buffers import text_slices
from ecomstar.llm.byte_bpe import PATTERN
from ecomstar.llm.storage import share, stored


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row r holds ``values`` at ``columns`` from ``starts[r]`` to ``starts[r + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def compressed(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Rows:
    """Rows from entries in any order; entries at the same place are added up."""
    places = rows * max(width, 1) + columns
    if len(places) and (places[1:] < places[:-1]).any():
        order = np.argsort(places, kind="stable")
        places, values = places[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])) if len(places) else np.zeros(0, np.int64)
    rows, columns = np.divmod(places[first], max(width, 1))
    return Rows(np.searchsorted(rows, np.arange(height + 1)), columns, np.add.reduceat(values, first) if len(first) else values)


def product(left: Rows, right: Rows, width: int) -> Rows:
    """``left`` times ``right`` by Gustavson's rule: each row of the result is the sum of the rows of
    ``right`` that the row of ``left`` names, scaled by its values."""
    lengths = np.diff(right.starts)[left.columns]
    ends = np.cumsum(lengths)
    entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[left.columns] - ends + lengths, lengths)
    height = len(left.starts) - 1
    rows = np.repeat(np.repeat(np.arange(height), np.diff(left.starts)), lengths)
    return compressed(rows, right.columns[entry], np.repeat(left.values, lengths) * right.values[entry], height, width)


def byte_level_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable characters of
    Latin-1 stand for themselves, the other bytes for the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class ByteLevelTokens:
    """A byte-level BPE tokenizer read from a ``tokenizers`` JSON file whose ids follow its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = byte_level_letters()
        special = {token["content"] for token in described["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.ranks = ranks
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def open(self):
        encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A SentencePiece model, which puts the leading space itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        text = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        self.bytes = [text(i) for i in range(len(pieces))]

    def open(self):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return lambda texts: pieces.encode(texts, num_threads=1)


class Aligned:
    """The tokens of a run of texts by two tokenizers, cut into groups.

    ``ids``, ``bounds`` (the texts' first tokens, and the end) and ``group_of`` hold one array for
    each tokenizer; ``group_bounds`` has the texts' first groups.  A text takes part only if the
    tokens of both tokenizers join to a space and the text itself; else it has no tokens.
    """

    def __init__(self, texts: list[str], encoders, token_bytes: tuple[list[bytes], list[bytes]]):
        encoded = [encode(texts) for encode in encoders]
        wanted = [b" " + text.encode() if text else None for text in texts]
        whole = [all(b"".join(map(names.__getitem__, ids[row])) == text for ids, names in zip(encoded, token_bytes)) for row, text in enumerate(wanted)]
        encoded = [[row if ok else [] for row, ok in zip(ids, whole)] for ids in encoded]
        self.bounds = [np.concatenate([[0], np.cumsum([len(row) for row in ids], dtype=np.int64)]) for ids in encoded]
        self.ids = [np.fromiter((i for row in ids for i in row), np.int64, bounds[-1]) for ids, bounds in zip(encoded, self.bounds)]
        sizes = [np.fromiter(map(len, names), np.int64)[ids] for names, ids in zip(token_bytes, self.ids)]
        self.group_of = self._groups(*sizes)
        starts = np.flatnonzero(np.diff(self.group_of[0], prepend=-1))
        self.n_groups = len(starts)
        self.group_bounds = np.searchsorted(starts, self.bounds[0])

    def _groups(self, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A token of the first tokenizer opens a group if it overlaps no token that its predecessor overlaps."""
        n_bytes = int(a_sizes.sum())
        ones = np.ones(n_bytes, np.int32)
        a_bytes = Rows(np.concatenate([[0], np.cumsum(a_sizes)]), np.arange(n_bytes), ones)
        bytes_b = Rows(np.arange(n_bytes + 1), np.repeat(np.arange(len(b_sizes)), b_sizes), ones)
        overlaps = product(a_bytes, bytes_b, len(b_sizes))
        first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
        group_of_a = np.cumsum(first > np.concatenate([[-1], last[:-1]])) - 1
        group_of_b = np.zeros(len(b_sizes), np.int64)
        group_of_b[overlaps.columns] = np.repeat(group_of_a, np.diff(overlaps.starts))
        return group_of_a, group_of_b

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, both ids, and how many pairs of their tokens share a group, for all ids linked in a text."""
        (a, b), (group_a, group_b) = self.ids, self.group_of
        text_of = np.repeat(np.arange(len(self.bounds[0]) - 1), np.diff(self.bounds[0]))
        rows, row_of = np.unique(text_of << 32 | a, return_inverse=True)
        width = int(b.max(initial=0)) + 1
        ids_groups = compressed(row_of, group_a, np.ones(len(a), np.int64), len(rows), self.n_groups)
        groups_ids = compressed(group_b, b, np.ones(len(b), np.int64), self.n_groups, width)
        shared = product(ids_groups, groups_ids, width)
        linked = np.repeat(rows, np.diff(shared.starts))
        return linked >> 32, linked & 0xFFFFFFFF, shared.columns, shared.values

    def group_digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        parts, places = [], []
        for ids, groups, others, last in zip(self.ids, self.group_of, self.group_of[::-1], "|;"):
            names = np.array([f"{i}{end}" for end in (",", last) for i in range(int(ids.max(initial=0)) + 1)], object)
            closes = np.diff(groups, append=-1) != 0
            parts.append(names[ids + closes * (len(names) // 2)])
            places.append(np.arange(len(ids)) + np.searchsorted(others, groups, side="right" if last == ";" else "left"))
        written = np.empty(sum(map(len, parts)), object)
        for part, place in zip(parts, places):
            written[place] = part
        written, bounds = written.tolist(), (self.bounds[0] + self.bounds[1]).tolist()
        return [hashlib.sha256("".join(written[start:end])[:-1].encode()).hexdigest() if end > start else "" for start, end in zip(bounds, bounds[1:])]


def int_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _aligner(spark, a_tokens: str, b_tokens: str, text: str, finish):
    """A function that aligns a task's batches, about a million bytes at a time."""
    shared = share(spark, (ByteLevelTokens(a_tokens), PieceTokens(b_tokens)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = shared()
        encoders, token_bytes = [t.open() for t in tokenizers], tuple(t.bytes for t in tokenizers)
        for batch in batches:
            for start, end, _, _ in text_slices(batch, text, 1 << 20):
                part = batch.slice(start, end - start)
                yield finish(part, Aligned(part.column(text).fill_null("").to_pylist(), encoders, token_bytes))

    return align


def align_documents(documents: DataFrame, a_tokens: str, b_tokens: str, text: str = "text") -> DataFrame:
    """Add the ids of both tokenizers, ``a_ids`` and ``b_ids``, and ``a_group_sizes`` and
    ``b_group_sizes``: how many tokens of each the groups take in turn (all array<int>).

    ``a_tokens`` is the path of a byte-level BPE vocabulary in JSON, ``b_tokens`` that of a
    SentencePiece model; the driver reads both.  Special tokens' names in texts are plain text.
    Null and empty texts, and texts that a tokenizer does not give back byte by byte (after one
    leading space), have no tokens.  Columns of these names in ``documents`` are replaced.
    """
    added = ["a_ids", "b_ids", "a_group_sizes", "b_group_sizes"]
    kept = [c for c in documents.columns if c not in added]

    def finish(batch: pa.RecordBatch, aligned: Aligned) -> pa.RecordBatch:
        sizes = [int_lists(np.bincount(groups, minlength=aligned.n_groups), aligned.group_bounds) for groups in aligned.group_of]
        return pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(int_lists, aligned.ids, aligned.bounds), *sizes], [*kept, *added])

    schema = T.StructType([*documents.select(*kept).schema.fields, *(T.StructField(name, T.ArrayType(T.IntegerType())) for name in added)])
    return documents.mapInArrow(_aligner(documents.sparkSession, a_tokens, b_tokens, text, finish), schema)


def alignment_summary(
    documents: DataFrame, a_tokens: str, b_tokens: str, doc_id: str = "doc_id", text: str = "text", broadcast_links: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """How each document's tokens align, and the links between the two vocabularies.

    The first table has ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens
    that share a group), ``groups_sha256`` (see ``Aligned.group_digests``), ``n_best`` (links whose
    pair of ids is linked in as many documents as any pair of the same first id) and ``count_sum``
    (the documents of each link's pair, added up); one row per input row, zeros without tokens.
    The second has one row per linked pair of ids: ``a_id``, ``b_id``, ``documents`` that hold it,
    and ``most``, the largest such number of the same ``a_id``.

    Up to ``broadcast_links`` pairs are broadcast to the documents' links; more are joined by a shuffle.
    Texts are treated as in ``align_documents``.
    """
    columns = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "a_id": "array<int>", "b_id": "array<int>", "times": "array<int>"}

    def finish(batch: pa.RecordBatch, aligned: Aligned) -> pa.RecordBatch:
        row, a, b, times = aligned.links()
        bounds = np.searchsorted(row, np.arange(len(batch) + 1))
        total = np.concatenate([[0], np.cumsum(times)])[bounds]
        counts = [pa.array(np.diff(x), pa.int64()) for x in (*aligned.bounds, aligned.group_bounds, total)]
        return pa.RecordBatch.from_arrays([batch.column(doc_id), *counts, pa.array(aligned.group_digests(), pa.string()), *(int_lists(x, bounds) for x in (a, b, times))], [doc_id, *columns])

    schema = T.StructType([documents.schema[doc_id], *T.StructType.fromDDL(", ".join(map(" ".join, columns.items())))])
    aligned = documents.select(doc_id, text).mapInArrow(_aligner(documents.sparkSession, a_tokens, b_tokens, text, finish), schema)
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")

    links = aligned.select("_row", F.inline(F.arrays_zip("a_id", "b_id", "times")))
    pairs = stored(links.groupBy("a_id", "b_id").agg(F.count("*").alias("documents")), "token-links")
    most = pairs.groupBy("a_id").agg(F.max("documents").alias("most"))  # no more rows than the vocabulary
    pairs = stored(pairs.join(F.broadcast(most), "a_id"), "token-links")
    counts = F.broadcast(pairs) if pairs.count() <= broadcast_links else pairs
    sums = (
        links.join(counts, ["a_id", "b_id"])
        .groupBy("_row")
        .agg(F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    )
    summary = aligned.drop("a_id", "b_id", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
    return summary, pairs.select("a_id", "b_id", "documents", "most")
