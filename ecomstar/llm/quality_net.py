"""Quality of a text by a small convolutional network over its bytes.

Filters slide over every byte of the text; their weights are looked up by byte value.  Each filter's
largest response is taken per chunk of 256 bytes, chunks overlap by half and cover the whole text,
and the chunks' mean, largest and smallest responses give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ecomstar.llm.buffers import text_slices
from ecomstar.llm.labelled import log_odds, sigmoid
from ecomstar.llm.storage import share

HALF = 128  # bytes from one chunk to the next; a chunk is two halves
WIDTH = 6  # bytes that a filter sees
STRIDE = 2


class ByteNet:
    """The network and its gradients.

    ``filters[place, byte, filter]`` are the filters' weights, ``weights`` combine the pooled responses.
    """

    training = False  # whether to keep the places of the best responses, which gradients need

    def __init__(self, n_filters: int = 16, seed: int = 3):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.4, (WIDTH, 256, n_filters)).astype(np.float32)
        self.weights = random.normal(0, 0.1, 3 * n_filters).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of each half, each filter's best place there and its response, the text of each half
        and the texts' offsets among the halves.  An empty text has one half of zero bytes."""
        sizes = np.diff(offsets)
        halves = np.maximum(1, -(-sizes // HALF))
        bounds = np.concatenate([[0], np.cumsum(halves)])
        owner = np.repeat(np.arange(len(sizes)), halves)
        starts = offsets[:-1][owner] + (np.arange(bounds[-1]) - bounds[:-1][owner]) * HALF
        places = starts[:, None] + np.arange(HALF + WIDTH)
        inside = places < offsets[1:][owner][:, None]
        windows = np.where(inside, data[np.minimum(places, max(len(data) - 1, 0))] if len(data) else 0, 0)
        response = self.filters[0][windows[:, 0:HALF:STRIDE]]
        for place in range(1, WIDTH):
            response += self.filters[place][windows[:, place : place + HALF : STRIDE]]
        best = response.argmax(axis=1) if self.training else np.zeros((len(response), 0), int)
        return windows, best, np.maximum(response.max(axis=1), 0), owner, bounds

    def chunks(self, top: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Responses of the chunk that starts at each half, and its other half; a text's last half is alone."""
        following = np.minimum(np.arange(len(top)) + 1, np.repeat(bounds[1:] - 1, np.diff(bounds)))
        return np.maximum(top, top[following]), following

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        _, _, top, _, bounds = self.pool(data, offsets)
        pooled, _ = self.chunks(top, bounds)
        return sigmoid(self.combine(pooled, bounds) @ self.weights + self.bias)

    def combine(self, pooled: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        at = bounds[:-1]
        mean = np.add.reduceat(pooled, at, axis=0) / np.diff(bounds)[:, None]
        return np.concatenate([mean, np.maximum.reduceat(pooled, at, axis=0), np.minimum.reduceat(pooled, at, axis=0)], axis=1)

    def gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log-loss for filters, weights and bias."""
        n = self.filters.shape[2]
        windows, best, top, owner, bounds = self.pool(data, offsets)
        pooled, following = self.chunks(top, bounds)
        inputs = self.combine(pooled, bounds)
        error = ((sigmoid(inputs @ self.weights + self.bias) - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.weights
        flow = (back[:, :n] / np.diff(bounds)[:, None])[owner]
        flow = flow + back[owner, n : 2 * n] * (pooled == inputs[owner, n : 2 * n]) + back[owner, 2 * n :] * (pooled == inputs[owner, 2 * n :])
        own = top >= top[following]  # the half that gave the chunk's response gets its gradient
        half_flow = flow * own
        np.add.at(half_flow, following, flow * ~own)
        half_flow *= top > 0
        row, column = np.nonzero(half_flow)
        filters = np.zeros_like(self.filters)
        for place in range(WIDTH):
            np.add.at(filters[place], (windows[row, best[row, column] * STRIDE + place], column), half_flow[row, column])
        return [filters, inputs.T @ error, error.sum(keepdims=True)]


def fit_byte_net(texts: pa.Array, labels: np.ndarray, share: float, steps: int = 200, batch_texts: int = 64, seed: int = 3) -> ByteNet:
    """Fit by Adam, both classes as they are in the sample.

    With no texts, or one class only, the network scores every text by ``share``, the label's share
    in all labelled rows.
    """
    net = ByteNet(seed=seed)
    if len(set(labels.tolist())) < 2:
        net.weights[:], net.bias[:] = 0, log_odds(share)
        return net
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    random, order = np.random.default_rng(seed), np.zeros(0, int)
    parameters = [net.filters, net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    net.training = True
    for step in range(1, steps + 1):
        if not len(order):
            order = random.permutation(len(labels))
        chosen, order = order[:batch_texts], order[batch_texts:]
        (_, _, data, offsets), *_ = text_slices(batch.take(pa.array(chosen)), "text", 1 << 60)
        rate = 0.02 * (1 - (step - 1) / steps)
        for parameter, (mean, square), gradient in zip(parameters, moments, net.gradients(data, offsets, labels[chosen]), strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            parameter -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    net.training = False
    return net


def score_quality(documents: DataFrame, net: ByteNet, text: str = "text") -> DataFrame:
    """Add ``score``: the probability (0 to 1) that a text has label 1.

    Every byte of every text is read.  Null and empty texts get the score of an empty text.  A
    column named ``score`` is replaced.
    """
    kept = [c for c in documents.columns if c != "score"]
    shared = share(documents.sparkSession, net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, text, 1 << 18):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(shared().score(data, offsets).astype(float))], [*kept, "score"])

    return documents.mapInArrow(run, T.StructType([*documents.select(*kept).schema.fields, T.StructField("score", T.DoubleType())]))
