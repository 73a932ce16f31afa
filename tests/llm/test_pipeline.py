"""Each stage of the corpus pipeline on what the stage before it kept."""

import os

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    # made up for the test: a near copy, and a document that repeats a passage of several lines
    passage = "\n".join(" ".join(f"passage{line}word{i}" for i in range(20)) for line in range(3))
    body = lambda name: " ".join(f"{name}{i} and" for i in range(120)) + "."
    rows = [(90_001, body("copy")), (90_002, body("copy") + " end"), (90_003, f"{body('first')}\n{passage}"), (90_004, f"{body('second')}\n{passage}")]
    made_up = spark.createDataFrame([(i, text, "en", "made up", len(text)) for i, text in rows], documents.schema)
    docs, kept = documents.unionByName(made_up), []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder).cache()
        kept.append({r.doc_id: r for r in result.collect()})
        assert set(kept[-1]) <= {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == corpus_pipeline.STAGES[-1][0] or result.columns == documents.columns
        docs = result
    ruled, deduplicated, distinct, mixed, tokenised = kept
    assert {i for i, _ in rows} <= set(ruled) and len(ruled) < documents.count() + 4
    assert "passage0word0" in deduplicated[90_003].text and "passage" not in deduplicated[90_004].text
    assert deduplicated[90_004].n_chars == len(deduplicated[90_004].text)
    assert 90_001 in distinct and 90_002 not in distinct and 90_003 in distinct and 90_004 in distinct
    assert set(mixed) == set(tokenised) and all(r.n_tokens == len(r.token_ids) > 0 for r in tokenised.values())


def test_stages_of_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
