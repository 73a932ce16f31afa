"""Clashing column names, empty tables, repeated and null ids, and texts that no model has seen."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecomstar.llm import byte_bpe, language_id, line_dedup, mixing, ngram_join, quality_rules, top_k, url_rules

DOCS = "doc_id long, text string"
RULES = [("com", "/", "allow"), ("com", "/x", "block")]
CLASHING = [
    "_removed", "_kept", "_key", "_lines", "_row", "row", "_order", "draw", "rate", "top", "page", "at", "part", "host", "fit", "lang_pred", "n_tokens", "tokens", "weight",
    "n_lines", "failed_rules", "token_ids", "decoded", "text_hash", "_kind", "kind",
]


def judged(documents):
    rules = documents.sparkSession.createDataFrame(RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(documents, rules, url="text")


OPERATORS = {
    "line dedup": line_dedup.drop_repeated_lines,
    "mixing": lambda documents: mixing.mix_sources(documents, {"kind": F.lit("a")}),
    "rules": quality_rules.rule_ledger,
    "urls": judged,
    "languages": lambda documents: language_id.identify_languages(documents, documents.select("text", F.lit("aa").alias("lang"))),
    "similar": ngram_join.similar_documents,
    "tokens": lambda documents: byte_bpe.encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_extra_columns_and_empty_tables(spark, name):
    plain = spark.createDataFrame([(1, "http://a.com/x one two\nthree"), (2, None), (3, ""), (3, "")], DOCS)
    clashing = plain.select("*", *[F.lit("own").alias(column) for column in CLASHING])
    expected = OPERATORS[name](plain)
    found = OPERATORS[name](clashing)
    rows = lambda frame: sorted(map(str, frame.select(expected.columns).collect()))
    assert rows(found) == rows(expected)
    assert all(r[column] == "own" for column in set(CLASHING) & set(found.columns) - set(expected.columns) for r in found.collect())
    assert OPERATORS[name](clashing.limit(0)).collect() == []


@pytest.mark.parametrize("shape", ["normal", "skewed", "ties", "negative"])
def test_bounds_keep_every_row_of_the_top_k(shape):
    draw = np.random.default_rng(4)
    rows = draw.integers(-200, 200, (700, 12)).astype(float)
    if shape == "skewed":
        rows[:, 0] *= 1000
    rows = {"ties": np.sign(rows), "negative": -np.abs(rows)}.get(shape, rows)
    ids, queries = np.arange(700), np.arange(0, 700, 9)
    which, row, score = top_k.search_block(rows[queries], ids[queries], rows, ids, 5)
    assert len(set(zip(which.tolist(), row.tolist(), strict=True))) == len(which)
    for position, query in enumerate(queries):
        all_scores = {i: rows[query] @ rows[i] for i in ids if i != query}
        best = sorted(all_scores, key=lambda i: (-all_scores[i], i))[:5]
        mine = which == position
        assert [i for _, i in sorted(zip(-score[mine], row[mine].tolist(), strict=True))][:5] == best


def test_links_of_repeated_and_null_ids(spark):
    text = lambda name, last="": " ".join(f"{name}{i}" for i in range(60)) + last
    rows = [(5, text("a")), (5, text("b")), (6, text("b", " end")), (None, text("c")), (7, text("c", " end")), (8, text("d")), (None, text("e")), (None, text("e", " end"))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    expected = [(5, 5), (5, 5), (6, 5), (None, 7), (7, 7), (8, 8), (None, None), (None, None)]
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in found))) == sorted(map(str, expected))


def test_unseen_texts_of_rare_languages_are_accepted(spark):
    # made-up languages: many texts of one, five of each of two others
    draw = np.random.default_rng(6)
    text = lambda parts: " ".join("".join(draw.choice(parts, 3)) for _ in range(60))
    parts = {"aa": ["ba", "to", "li", "mu"], "bb": ["sche", "un", "dro", "gel"], "cc": ["qui", "vex", "jaz", "po"]}
    labelled = [(i, text(parts[lang]), lang) for i, lang in enumerate(["aa"] * 600 + ["bb"] * 5 + ["cc"] * 5)]
    unseen = [(1000 + i, text(parts[lang]), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    strange = [(2000, " ".join("".join(draw.choice(list("wxyzkhg"), 6)) for _ in range(60)), None)]
    schema = DOCS + ", lang string"
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(unseen + strange, schema), spark.createDataFrame(labelled, schema)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in unseen)
    for language in parts:
        assert np.mean([found[i].accepted for i, _, lang in unseen if lang == language]) > 0.8
    assert not found[2000].accepted
