"""Toxicity categories by a classifier chain.

Categories are predicted one after another.  Each has a linear model over the terms that a text
holds (words, and the first letters of words, which catch inflected and compound forms) and over the
probabilities of the categories before it.  While fitting, those earlier probabilities come from
models that did not see the text, as they will when new texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ecomstar.llm.buffers import text_slices
from ecomstar.llm.labelled import log_odds, sigmoid
from ecomstar.llm.language_id import letters_of
from ecomstar.llm.storage import share

STEMS = (4, 6)  # letters of a word that count as a term of their own
MOST_TERMS = 4000
SEVERE_TERMS = 3  # different telling terms from which a toxic text counts as severe
CATEGORIES = ("toxic", "severe")


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms, and the text that each stands in (terms may repeat)."""
    letters, bounds = letters_of(data, offsets)
    blank = letters == 32
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])[: len(blank)])
    ends = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]])[: len(blank)]) + 1
    texts = np.searchsorted(bounds, starts, side="right") - 1
    hashes, owners = [], []
    longest = int((ends - starts).max(initial=0))
    value = np.full(len(starts), 0xCBF29CE484222325, np.uint64)
    alive = np.arange(len(starts))
    for place in range(longest):  # one letter of every word that is long enough per step
        alive = alive[starts[alive] + place < ends[alive]]
        value[alive] = (value[alive] ^ letters[starts[alive] + place]) * np.uint64(0x100000001B3)
        value[alive] ^= value[alive] >> np.uint64(32)
        if place + 1 in STEMS:
            hashes.append(value[alive] ^ np.uint64(place + 1))
            owners.append(texts[alive])
    return np.concatenate([value, *hashes]), np.concatenate([texts, *owners])


@dataclass
class ToxicityChain:
    """``weights[c]``: the terms' weights for category c, then those of the earlier categories' probabilities."""

    terms: np.ndarray  # sorted hashes
    weights: list[np.ndarray]
    biases: list[float]

    def held(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and known term, each once."""
        hashes, texts = terms_of(data, offsets)
        if not len(self.terms) or not len(hashes):
            return np.zeros(0, int), np.zeros(0, int)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        pairs = np.unique(texts[known] * len(self.terms) + at[known])
        return pairs // len(self.terms), pairs % len(self.terms)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of every category (columns) for every text."""
        rows, columns = self.held(data, offsets)
        earlier = np.zeros((len(offsets) - 1, 0))
        for weights, bias in zip(self.weights, self.biases, strict=True):
            scores = np.bincount(rows, weights[columns], len(offsets) - 1) + earlier @ weights[len(self.terms) :] + bias
            earlier = np.column_stack([earlier, sigmoid(scores)])
        return earlier


def fit_linear(rows: np.ndarray, columns: np.ndarray, n_terms: int, earlier: np.ndarray, labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression on term pairs and dense columns, with a small penalty on the weights."""
    weights, bias = np.zeros(n_terms + earlier.shape[1]), log_odds(labels.mean() if len(labels) else 0)
    if len(set(labels.tolist())) < 2:
        return weights, bias
    speed = np.zeros_like(weights)
    share = len(labels) / 2 / np.where(labels == 1, labels.sum(), len(labels) - labels.sum())  # both classes weigh the same
    bias = 0.0
    for _ in range(steps):
        scores = np.bincount(rows, weights[columns], len(labels)) + earlier @ weights[n_terms:] + bias
        error = share * (sigmoid(scores) - labels) / len(labels)
        gradient = np.concatenate([np.bincount(columns, error[rows], n_terms), earlier.T @ error]) + 1e-5 * weights
        speed = 0.9 * speed - 2.0 * gradient
        weights, bias = weights + speed, bias - 2.0 * error.sum()
    return weights, float(bias)


def telling_terms(which: np.ndarray, owners: np.ndarray, n_terms: int, toxic: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Numbers of the terms that are at least ten times as common in toxic texts as in others,
    judged by the chosen ``texts`` alone; the ``MOST_TERMS`` with the largest difference, if more."""
    held = texts[owners]
    support = np.bincount(which[held], toxic[owners[held]], n_terms)
    others = np.bincount(which[held], 1 - toxic[owners[held]], n_terms)
    in_toxic, in_other = support / max(1, toxic[texts].sum()), others / max(1, (1 - toxic[texts]).sum())
    telling = np.flatnonzero((support >= 3) & (in_toxic > 10 * in_other))
    return np.sort(telling[np.argsort(-(in_toxic - in_other)[telling], kind="stable")[:MOST_TERMS]])


def fit_toxicity_chain(texts: pa.Array, toxic: np.ndarray, share: float, folds: int = 5) -> ToxicityChain:
    """Fit on texts labelled toxic or not; ``share`` is ignored, as both classes weigh the same.

    The models see the ``telling_terms``.  A toxic text with ``SEVERE_TERMS`` of them or more is also
    labelled severe.  A later category learns from predictions of the earlier ones for texts that
    took no part in making them: neither in fitting the weights nor in choosing the terms.
    Without texts of both classes every text gets the same probability.
    """
    hashes, owners = [], []
    for first, _, data, offsets in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        found, rows = terms_of(data, offsets)
        order = np.lexsort((found, rows))
        found, rows = found[order], rows[order]
        new = np.concatenate([[True], (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])])[: len(found)]
        hashes.append(found[new])
        owners.append(rows[new] + first)
    hashes, owners = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, int)])
    terms, which = np.unique(hashes, return_inverse=True)

    def seen_through(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and column of every chosen term that a text holds."""
        place = np.full(len(terms) + 1, -1)
        place[chosen] = np.arange(len(chosen))
        used = place[which] >= 0
        return owners[used], place[which[used]]

    fold = np.arange(len(toxic)) % folds
    telling = telling_terms(which, owners, len(terms), toxic, np.ones(len(toxic), bool))
    rows, columns = seen_through(telling)
    severe = toxic * (np.bincount(rows, minlength=len(toxic)) >= SEVERE_TERMS)
    by_fold = [telling_terms(which, owners, len(terms), toxic, fold != part) for part in range(folds)]

    chain, earlier = ToxicityChain(terms[telling], [], []), np.zeros((len(toxic), 0))
    for labels in (toxic, severe):
        weights, bias = fit_linear(rows, columns, len(telling), earlier, labels)
        chain.weights.append(weights)
        chain.biases.append(bias)
        unseen = np.zeros(len(toxic))
        for part, chosen in enumerate(by_fold):
            learn, ask = np.flatnonzero(fold != part), fold == part
            number = np.full(len(toxic), -1)
            number[learn] = np.arange(len(learn))
            part_rows, part_columns = seen_through(chosen)
            own = number[part_rows] >= 0
            part_weights, part_bias = fit_linear(number[part_rows[own]], part_columns[own], len(chosen), earlier[learn], labels[learn])
            scores = np.bincount(part_rows, part_weights[part_columns], len(toxic)) + earlier @ part_weights[len(chosen) :] + part_bias
            unseen[ask] = sigmoid(scores[ask])
        earlier = np.column_stack([earlier, unseen])
    return chain


def score_toxicity(documents: DataFrame, chain: ToxicityChain, text: str = "text", categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Add the probability of every category (0 to 1) as a column of its name, replacing such columns.

    Whole texts are read; null and empty texts hold no terms.
    """
    kept = [c for c in documents.columns if c not in categories]
    shared = share(documents.sparkSession, chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, text):
                part, found = batch.slice(start, end - start), shared().predict(data, offsets)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(pa.array(column) for column in np.ascontiguousarray(found.T))], [*kept, *categories])

    return documents.mapInArrow(run, T.StructType([*documents.select(*kept).schema.fields, *[T.StructField(c, T.DoubleType()) for c in categories]]))
