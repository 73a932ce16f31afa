"""Raw documents to a tokenised training corpus, in stages that are each written before the next."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomstar.llm import byte_bpe, jobs, line_dedup, mixing, ngram_join, quality_rules
from ecomstar.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy."""
    mask = quality_rules.rule_mask(quality_rules.POLICIES["v2"])
    return quality_rules.rule_ledger(docs).where(quality_rules.passes(mask)).select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the line runs that earlier documents have; documents left without words go."""
    kept = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of similar documents, the one with the smallest id."""
    others = ngram_join.similar_documents(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less than they did."""
    return mixing.mix_sources(docs, jobs.mixing_dimensions()).where("sampled").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids instead of their texts."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "source", "lang", "text"), vocabulary)
    return encoded.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", sample_to_targets),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
