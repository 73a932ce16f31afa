"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of character trigrams, bigrams and unigrams, counted over all of its
training texts and kept whole, as sorted arrays of n-grams with their log-probabilities.  A text
gets the language whose model needs the fewest bits per character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecomstar.llm.buffers import text_slices
from ecomstar.llm.storage import share, stored

UNKNOWN = "und"
LETTER_BITS = 21  # an n-gram is its code points side by side in a long, the last one lowest
LETTER, PAIR = (1 << LETTER_BITS) - 1, (1 << 2 * LETTER_BITS) - 1
DISCOUNT = 0.75


def letters_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters as code points, every run of other characters as one blank, and the
    texts' offsets among them.  Every text starts with a blank."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    table = _letter_table()
    points = table[points]
    first = np.zeros(len(points), bool)
    first[starts[:-1][starts[:-1] < len(points)]] = True
    keep = (points != 32) | first | np.concatenate([[True], points[:-1] != 32])[: len(points)]
    return points[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


_TABLE: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Code point -> its lower-case letter, or a blank; made once per worker."""
    if not _TABLE:
        table = np.full(0x110000, 32, np.uint32)
        for point in range(0x110000):
            if (letter := chr(point)).isalpha():
                low = letter.lower()
                table[point] = ord(low) if len(low) == 1 else point
        _TABLE.append(table)
    return _TABLE[0]


TRIGRAM, CONTEXT, BIGRAM, MIDDLE, UNIGRAM, UNSEEN = range(6)


@dataclass
class KneserNey:
    """One language: for each part of the model, its sorted n-grams and their logs.

    ``TRIGRAM``, ``BIGRAM`` and ``UNIGRAM`` have log-probabilities, ``CONTEXT`` (two characters) and
    ``MIDDLE`` (one) the weight that is left for the lower order after them, and ``UNSEEN`` the
    log-probability of any other character.
    """

    parts: list[tuple[np.ndarray, np.ndarray]]

    def logs(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of trigrams after the two before it."""
        pairs = grams & PAIR
        found, value = self._look_up(UNIGRAM, grams & LETTER)
        log = np.where(found, value, self.parts[UNSEEN][1][0])
        for part, asked, before, context in ((BIGRAM, pairs, MIDDLE, pairs >> LETTER_BITS), (TRIGRAM, grams, CONTEXT, grams >> LETTER_BITS)):
            found, value = self._look_up(part, asked)
            seen, weight = self._look_up(before, context)
            log = np.where(found, value, log + np.where(seen, weight, 0.0))
        return log

    def _look_up(self, part: int, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.parts[part]
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        return keys[at] == asked, values[at]


def kneser_ney_logs(counts: DataFrame) -> DataFrame:
    """The models of all languages as rows of ``lang``, ``part``, ``gram`` and ``log`` (see
    ``KneserNey``), from the occurrences ``n`` of every trigram."""
    cut = lambda gram: F.shiftright(gram, LETTER_BITS)
    left = lambda total: (DISCOUNT * F.count("*") / F.sum(total)).alias("left")
    above = lambda n: F.greatest(F.col(n) - DISCOUNT, F.lit(0.0))
    # lower orders count the different characters before an n-gram, not its occurrences
    pairs = counts.groupBy("lang", F.col("gram").bitwiseAND(PAIR).alias("pair")).agg(F.count("*").alias("pair_n"))
    letters = pairs.groupBy("lang", F.col("pair").bitwiseAND(LETTER).alias("letter")).agg(F.count("*").alias("letter_n"))
    whole = letters.groupBy("lang").agg(F.sum("letter_n").alias("whole_n"), (DISCOUNT * F.count("*") / (F.count("*") + 1)).alias("each"))
    middles = pairs.groupBy("lang", cut("pair").alias("middle")).agg(F.sum("pair_n").alias("middle_n"), left("pair_n"))
    contexts = counts.groupBy("lang", cut("gram").alias("context")).agg(F.sum("n").alias("context_n"), left("n"))
    # one row per language is broadcast
    one = letters.join(F.broadcast(whole), "lang").select("lang", "letter", ((above("letter_n") + F.col("each")) / F.col("whole_n")).alias("p_one"))
    two = pairs.withColumns({"middle": cut("pair"), "letter": F.col("pair").bitwiseAND(LETTER)}).join(middles, ["lang", "middle"]).join(one, ["lang", "letter"])
    two = two.select("lang", "pair", (above("pair_n") / F.col("middle_n") + F.col("left") * F.col("p_one")).alias("p_two"))
    three = counts.withColumns({"context": cut("gram"), "pair": F.col("gram").bitwiseAND(PAIR)}).join(contexts, ["lang", "context"]).join(two, ["lang", "pair"])
    three = three.withColumn("p_three", above("n") / F.col("context_n") + F.col("left") * F.col("p_two"))
    part = lambda frame, number, gram, value: frame.select("lang", F.lit(number).alias("part"), gram.cast("long").alias("gram"), F.log(value).cast("float").alias("log"))
    return (
        part(three, TRIGRAM, F.col("gram"), F.col("p_three"))
        .union(part(contexts, CONTEXT, F.col("context"), F.col("left")))
        .union(part(two, BIGRAM, F.col("pair"), F.col("p_two")))
        .union(part(middles, MIDDLE, F.col("middle"), F.col("left")))
        .union(part(one, UNIGRAM, F.col("letter"), F.col("p_one")))
        .union(part(whole, UNSEEN, F.lit(0), F.col("each") / F.col("whole_n")))
    )


def trigram_counts(documents: DataFrame, language: str = "lang", text: str = "text") -> DataFrame:
    """Occurrences of every character trigram (three code points packed into ``gram``) per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch, text):
                letters, bounds = letters_of(data, offsets)
                packed = letters.astype(np.int64)
                packed[2:] |= letters[1:-1].astype(np.int64) << 21 | letters[:-2].astype(np.int64) << 42
                whole = np.ones(len(letters), bool)  # a trigram lies within one text
                for k in range(2):
                    whole[(bounds[:-1] + k)[bounds[:-1] + k < len(letters)]] = False
                names = np.array(batch.column(language).slice(start, end - start).to_pylist(), object)
                names_of = np.repeat(np.arange(len(names)), np.diff(bounds))
                for name in set(names):
                    grams, counts = np.unique(packed[whole & (names == name)[names_of]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    grams = documents.select(F.col(language).cast("string").alias(language), text).where(F.col(language).isNotNull())
    return grams.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_models(documents: DataFrame, language: str = "lang", text: str = "text") -> dict[str, Callable[[], KneserNey]]:
    """A model per language from every trigram of all its texts, shared with the executors.

    Models are counted and computed in Spark and pass through the driver one language at a time.
    """
    counts = stored(trigram_counts(documents, language, text), "trigrams")
    logs = stored(kneser_ney_logs(counts).orderBy("lang", "part", "gram"), "language-models")  # sorted, so a language is read from its own files
    models = {}
    for (name,) in logs.where(F.col("part") == UNSEEN).select("lang").orderBy("lang").collect():
        table = logs.where(F.col("lang") == name).select("part", "gram", "log").toArrow().sort_by([("part", "ascending"), ("gram", "ascending")])
        bounds = np.searchsorted(table["part"].to_numpy(), range(UNSEEN + 2))
        grams, values = table["gram"].to_numpy(), table["log"].to_numpy()
        models[name] = share(documents.sparkSession, KneserNey([(grams[a:b], values[a:b]) for a, b in pairwise(bounds)]))
    return models


def mean_logs(models: list[KneserNey], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean log-probability per character of each text (rows) under each model, and its letters.

    A text's values depend on that text alone; blanks come before its first character.
    """
    letters, bounds = letters_of(data, offsets)
    size = np.diff(bounds)
    filled = size > 0
    starts = bounds[:-1][filled]
    means, n_letters = np.zeros((len(size), len(models))), np.zeros(len(size), np.int64)
    if not len(starts):
        return means, n_letters

    def before(characters: np.ndarray) -> np.ndarray:
        shifted = np.roll(characters, 1)
        shifted[starts] = 32
        return shifted

    last = letters.astype(np.int64)
    middle = before(last)
    coded = pa.array(before(middle) << 2 * LETTER_BITS | middle << LETTER_BITS | last).dictionary_encode()
    grams, place = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    for column, model in enumerate(models):
        means[filled, column] = np.add.reduceat(model.logs(grams)[place], starts, dtype=np.float64) / size[filled]
    n_letters[filled] = np.add.reduceat(letters != 32, starts, dtype=np.int64)
    return means, n_letters


def identify_languages(documents: DataFrame, labelled: DataFrame, language: str = "lang", text: str = "text", reject_share: float = 0.002) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document, learned from ``labelled``.

    ``lang_pred`` is the language of lowest cross-entropy per character (the first by name in a
    tie), or ``und`` for a null text, one without letters, or when nothing was labelled.  ``score``
    is its probability against the other languages.  ``accepted`` is false where the text fits its
    language worse than all but ``reject_share`` of texts that the language's model has not seen.  That
    is measured on all labelled texts that are recognised, each by models of the half of the texts
    that it is not in; copies are in the same half.  A language for which this gives no measure accepts all
    texts.  Columns of the added names are replaced.
    """
    labelled = labelled.select(F.col(language).cast("string").alias(language), text).where(F.col(language).isNotNull() & F.col(text).isNotNull())
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "accepted")]

    def judge(models: dict[str, Callable[[], KneserNey]], limits: dict[str, float], columns: list[str], schema: T.StructType):
        """``columns`` of each text and as many of the judgements as ``schema`` has."""
        names, shared = list(models), list(models.values())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end, data, offsets in text_slices(batch, text):
                    part = batch.slice(start, end - start)
                    if names:
                        logs, letters = mean_logs([model() for model in shared], data, offsets)
                        best = logs.argmax(1)
                        top = logs[np.arange(len(logs)), best]
                        odds = np.exp((logs - top[:, None]) * np.clip(letters, 1, 100)[:, None]).sum(1)
                        found = [names[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
                    else:
                        found, odds, top, letters = [UNKNOWN] * len(part), np.ones(len(part)), np.zeros(len(part)), np.zeros(len(part), int)
                    scores = np.where(letters > 0, 1 / odds, 0.0)
                    accepted = [name != UNKNOWN and value >= limits.get(name, -np.inf) for name, value in zip(found, top, strict=True)]
                    added = [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_()), pa.array(top, pa.float64())]
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *added][: len(schema)], schema.names)

        return run

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    measures = T.StructType([T.StructField("lang", T.StringType()), *added, T.StructField("fit", T.DoubleType())])
    half = F.crc32(text) % 2
    unseen = [labelled.where(half != i).mapInArrow(judge(fit_models(labelled.where(half == i), language, text), {}, [language], measures), measures) for i in (0, 1)]
    fits = unseen[0].unionByName(unseen[1]).where("lang = lang_pred").groupBy("lang").agg(F.percentile_approx("fit", reject_share, 10_000))
    limits = dict(map(tuple, fits.collect()))
    judged = T.StructType([*documents.select(*kept).schema.fields, *added])
    return documents.mapInArrow(judge(fit_models(labelled, language, text), limits, kept, judged), judged)
