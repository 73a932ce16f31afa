"""The operators over a folder of Parquet tables: each job takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomstar.llm import (
    byte_bpe,
    language_id,
    lexical_search,
    licences,
    line_dedup,
    mixing,
    ngram_join,
    quality_net,
    quality_rules,
    token_alignment,
    top_k,
    toxicity,
    url_rules,
)
from ecomstar.llm.labelled import labelled_sample

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Phrases that name a licence by themselves.
LICENCE_PHRASES = tuple(
    licences.Template(label, phrase, phrase)
    for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def topic_of(text: Column) -> Column:
    """A coarse topic by marks that a text carries: licence terms, tables, contact details or prose."""
    return (
        F.when(text.contains("icense"), "licences")
        .when(text.contains(" | "), "tables")
        .when(text.contains("@"), "contacts")
        .otherwise("prose")
    )


def mixing_dimensions() -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, keep probability and draw when sources, languages and topics are evened out."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"), mixing_dimensions())
    return mixed.select("doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"), "n_tokens", "keep_probability", "sampled")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the current policy."""
    ledger = quality_rules.rule_ledger(read(spark, folder, "documents").select("doc_id", "text"))
    base, current = (quality_rules.rule_mask(quality_rules.POLICIES[version]) for version in ("base", "v2"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(base)).alias("base_failed"), quality_rules.passes(base | current).alias("kept"), "failed_rules",
    )


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of lines that an earlier document or place already has."""
    return line_dedup.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document.  ``tokenizers`` is the folder of the vocabulary
    files, by default the one that the environment variable TOKENIZER_DIR names."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.token_digests(read(spark, folder, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth vector."""
    return top_k.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    documents = read(spark, folder, "documents")
    found = language_id.identify_languages(documents.select("doc_id", "text"), documents.where(~held_out(4, 2)))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, folder: str, sample_size: int = 4000) -> DataFrame:
    """The quality of every document, learned from about ``sample_size`` labelled ones that are not held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out(5, 0))
    net = quality_net.fit_byte_net(*labelled_sample(documents, labels, F.col("quality"), sample_size))
    scored = quality_net.score_quality(documents, net)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str, sample_size: int = 8000) -> DataFrame:
    """Toxicity categories of every document, learned from about ``sample_size`` labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    chain = toxicity.fit_toxicity_chain(*labelled_sample(documents, read(spark, folder, "labels"), F.col("toxic"), sample_size))
    return toxicity.score_toxicity(documents, chain).select("doc_id", *toxicity.CATEGORIES, (F.col("toxic") >= 0.5).alias("flagged"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's set of five-word shingles and the group of similar documents it is in."""
    return ngram_join.similar_documents(read(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents closest in wording to every benchmark item, to find leaked items."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in every document (``tokenizers`` as in ``document_tokens``)."""
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    summary, _ = token_alignment.alignment_summary(read(spark, folder, "documents"), os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model"))
    return summary.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names: by a phrase of its own (``base``), or by a usual notice."""
    templates = (*LICENCE_PHRASES, *licences.NOTICES)
    labels = F.array(*[F.lit(template.label) for template in templates])
    phrases = F.filter("places", lambda place: place["template"] < len(LICENCE_PHRASES))
    named = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: F.get(labels, place["template"])))), ",")
    found = licences.licence_places(read(spark, folder, "documents"), templates).withColumn("phrases", phrases)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        named(F.col("phrases")).alias("base_labels"), named(F.col("places")).alias("labels"), F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
    )
