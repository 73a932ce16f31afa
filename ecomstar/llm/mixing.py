"""Mixing documents to target shares of tokens by iterative proportional fitting.

Token weights are raked: scaled to the target of one dimension (say source), then of the next
(language, topic), again and again until all marginals fit at once.  A document is then kept with
a probability in proportion to its cell's weight per token, or surely where its cell has too few.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomstar.llm.quality_rules import words_of
from ecomstar.llm.storage import stored

log = logging.getLogger(__name__)

MISSING = "(none)"


def tempered_targets(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Target shares that flatten a dimension: its token shares to the power ``exponent``, scaled to 1."""
    flat = cells.groupBy(dimension).agg(F.sum("tokens").cast("double").alias("share")).where("share > 0")
    flat = flat.withColumn("share", F.pow("share", F.lit(exponent)))
    return flat.crossJoin(F.broadcast(flat.agg(F.sum("share").alias("whole")))).select(dimension, (F.col("share") / F.col("whole")).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 1e-6, max_rounds: int = 60) -> DataFrame:
    """Add ``weight``: the cells' ``tokens`` scaled so that each dimension has its target shares.

    ``cells`` has one row per combination of categories.  A target is a table of a dimension's
    categories and their ``share``; categories without a target get no weight.  Weights sum to the
    number of tokens.  Ends when every share is within ``tolerance``, or after ``max_rounds``
    (targets that contradict each other have no exact fit; the last dimension then fits exactly).
    """
    whole = cells.agg(F.sum("tokens").cast("double").alias("_whole"))
    fitted = cells.crossJoin(F.broadcast(whole)).withColumn("weight", F.col("tokens").cast("double"))
    for dimension, target in targets.items():
        fitted = fitted.join(target.select(dimension, F.col("share").alias(f"_{dimension}")), dimension, "left").fillna(0.0, [f"_{dimension}"])
    fitted = stored(fitted, "raked")
    marginal = lambda dimension: F.sum("weight").over(Window.partitionBy(dimension))
    for _ in range(0, max_rounds, 4):
        for dimension in [*targets] * 4:
            fitted = fitted.withColumn("weight", F.coalesce(F.col("weight") * F.try_divide(F.col(f"_{dimension}") * F.col("_whole"), marginal(dimension)), F.lit(0.0)))
        fitted = stored(fitted, "raked")
        misfit = [F.abs(F.try_divide(marginal(d), F.col("_whole")) - F.col(f"_{d}")).alias(d) for d in targets]
        worst = fitted.where("weight > 0").select(*misfit).agg(F.max(F.greatest(*targets, F.lit(0.0)))).first()[0]
        if worst is None or worst <= tolerance:
            break
    else:
        log.warning("shares are still off their targets by up to %.2g after %d rounds; the targets may contradict each other", worst, max_rounds)
    return fitted.select(*cells.columns, "weight")


def keep_scale(fitted: DataFrame, sample_tokens: float) -> float:
    """The factor for which the cells give ``sample_tokens`` in all: ``weight`` times the factor each,
    but no more than their ``tokens``.  Infinite if all weighted cells together have no more."""
    scale, full = 0.0, -1
    while True:
        is_full = F.col("weight") * scale >= F.col("tokens")
        sums = fitted.where("weight > 0").agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("tokens"))), F.sum(F.when(~is_full, F.col("weight"))))
        now_full, given, open_weight = sums.first()
        if now_full <= full:
            return scale
        if not open_weight or sample_tokens <= (given or 0):
            return scale if open_weight else float("inf")
        full, scale = now_full, (sample_tokens - (given or 0)) / open_weight


def closest_scale(fitted: DataFrame, tolerance: float) -> float:
    """The largest factor for which the sample still has the targets: cells that have fewer tokens
    than ``weight`` times the factor together lack at most ``tolerance`` of the sample.

    What they lack is convex in the factor, so Newton's steps from above end at the solution; each
    step is one aggregate over the cells.
    """
    weighted = fitted.where("weight > 0")
    whole, scale = weighted.agg(F.sum("weight"), F.max(F.col("tokens") / F.col("weight"))).first()
    if not whole:
        return 1.0
    while True:
        short = F.col("weight") * scale >= F.col("tokens")
        weight, tokens = weighted.agg(F.coalesce(F.sum(F.when(short, F.col("weight"))), F.lit(0.0)), F.coalesce(F.sum(F.when(short, F.col("tokens"))), F.lit(0))).first()
        step = tokens / (weight - tolerance * whole) if weight > tolerance * whole else scale
        if step >= scale * (1 - 1e-9):
            return scale
        scale = step


def kept_shares(mixed: DataFrame, *dimensions: str) -> DataFrame:
    """Per category of ``dimensions`` (or in all): ``tokens``, and the shares of them that the keep
    probabilities lead to expect and that the draw kept."""
    share = lambda kept: F.try_divide(F.sum(F.col("n_tokens") * kept), F.sum("n_tokens"))
    return mixed.groupBy(*dimensions).agg(
        F.sum("n_tokens").alias("tokens"), share(F.col("keep_probability")).alias("expected_share"), share(F.col("sampled").cast("int")).alias("actual_share")
    )


def mix_sources(
    documents: DataFrame,
    dimensions: Mapping[str, Column],
    targets: Mapping[str, DataFrame] | None = None,
    exponent: float = 0.8,
    sample_tokens: float | None = None,
    tolerance: float = 0.02,
    identity: Sequence[str] = ("doc_id", "text"),
    text: str = "text",
    seed: int = 17,
) -> DataFrame:
    """Add ``n_tokens`` (words), ``keep_probability`` and ``sampled`` to every document.

    ``dimensions`` names the categories to balance, each an expression over the documents; a null
    category counts as ``(none)``.  ``targets`` gives their shares (see ``rake``); by default
    larger categories are flattened by ``exponent``.  The sample is the largest whose shares are the
    targets but for ``tolerance`` (a share of its tokens): scarce cells (combinations of categories)
    are kept whole and may lack that much together, so no rare category sets the sample's size.
    ``sample_tokens`` states the expected size instead; what scarce cells then lack, the others make
    up in proportion to their weights.

    The draw is a hash of ``identity``, so it repeats, and repeated rows are kept or left together.
    Documents without words have no tokens to weigh and are not sampled.  Columns of the added names
    are replaced.
    """
    names = {name: f"_{name}" for name in dimensions}
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    counted = documents.select(
        F.struct("*").alias("row"), draw.alias("draw"), F.coalesce(F.size(words_of(F.col(text))), F.lit(0)).cast("long").alias("n_tokens"),
        *[F.coalesce(dimensions[name].cast("string"), F.lit(MISSING)).alias(own) for name, own in names.items()],
    )
    cells = stored(counted.groupBy(*[F.col(own).alias(name) for name, own in names.items()]).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "cells")
    given = {name: (targets or {}).get(name) for name in names}
    fitted = rake(cells, {name: tempered_targets(cells, name, exponent) if target is None else target for name, target in given.items()})
    scale = closest_scale(fitted, tolerance) if sample_tokens is None else keep_scale(fitted, sample_tokens)
    rate = F.when(F.col("weight") > 0, F.least(F.lit(1.0), F.col("weight") * scale / F.col("tokens"))).otherwise(0.0)
    rates = stored(fitted.select(*[F.col(name).alias(own) for name, own in names.items()], rate.alias("rate")), "rates")
    kept = F.when(F.col("n_tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(F.lit(0.0))
    columns = {name: F.col("row")[name] for name in documents.columns} | {"n_tokens": F.col("n_tokens"), "keep_probability": kept, "sampled": F.col("draw") < kept}
    return counted.join(rates, [*names.values()], "left").select(*[column.alias(name) for name, column in columns.items()])
