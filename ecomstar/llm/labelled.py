"""A bounded sample of labelled texts for fitting a classifier on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: Column, size: int, doc_id: str = "doc_id", text: str = "text"
) -> tuple[pa.Array, np.ndarray, float]:
    """Texts, their 0/1 labels, and the share of label 1 among all labelled rows.

    Draws about ``size`` rows, half of each class where there are enough, by a hash of the id.  The
    chosen ids are few, so they are broadcast and the documents are read without a shuffle.  Rows
    with a null id or label take no part; an id labelled 0 and 1 counts as 1.
    """
    known = labels.select(F.col(doc_id).alias("_id"), label.cast("int").alias("_label")).where("_id IS NOT NULL AND _label IS NOT NULL")
    known = known.groupBy("_id").agg(F.max("_label").alias("_label"))
    counts = dict(map(tuple, known.groupBy("_label").count().collect()))
    draw = F.pmod(F.xxhash64("_id", F.lit(5)), F.lit(1 << 30))
    share = lambda kind: int((1 << 30) * min(1.0, size / 2 / max(1, counts.get(kind, 0))))
    chosen = known.where(draw < F.when(F.col("_label") == 1, share(1)).otherwise(share(0)))
    table = documents.select(doc_id, text).join(F.broadcast(chosen), F.col(doc_id) == F.col("_id")).select("_id", text, "_label").toArrow().sort_by("_id")
    return table[text].combine_chunks(), table["_label"].to_numpy().astype(float), counts.get(1, 0) / max(1, sum(counts.values()))


def log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
