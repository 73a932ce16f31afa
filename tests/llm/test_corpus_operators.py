"""Corpus operators against brute force on small rows, odd ones included."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecomstar.llm import byte_bpe, language_id, line_dedup, mixing, ngram_join, quality_net, quality_rules, top_k, toxicity, url_rules
from ecomstar.llm.labelled import labelled_sample

DOCS = "doc_id long, text string"
LONG = " ".join(f"w{i}" for i in range(60))
ODD = [(1, None), (None, LONG), (2, ""), (3, " \t\n"), (4, "one two three one two three"), (4, "one two three one two three"), (5, LONG + "\n" + LONG), (6, "é" * 3000), (7, "don't 日本 \x00")]


def words(text):
    return [w for w in re.split(r"[ \t-\r]+", text or "") if w]


def test_rule_measurements_match_brute_force(spark):
    rows = quality_rules.rule_ledger(spark.createDataFrame([(*r, 9) for r in ODD], DOCS + ", n_words int")).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        found = words(row.text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert bool(row.failed_rules & 1) == (len(found) < 50)


def test_filtered_ledger_measures_each_text_once(spark):
    texts = [(i, " ".join(f"w{k % 97}" if i % 2 else f"w{k}" for k in range(5000))) for i in range(4)]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(texts, DOCS))
    kept = ledger.where(quality_rules.passes(quality_rules.rule_mask(("repeated_words",)))).select("doc_id")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") == 1


def test_ablation_counts_documents_that_one_rule_alone_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,)], "failed_rules long")
    rows = {r["rule"]: r for r in quality_rules.ablation(ledger, {"p": ("a", "b")}, ("a", "b")).collect()}
    assert (rows["a"].n_failed, rows["a"].n_only, rows["a"].n_kept) == (3, 2, 1)
    assert (rows["b"].n_failed, rows["b"].n_only, rows["b"].n_kept) == (1, 0, 1)


def test_repeated_line_runs_are_deleted_after_the_first(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    rows = [(1, f"{a}\n{b}\nend"), (2, f"new\n{a}\n\n{b}\nend"), (3, f"{a}\n{c}"), (4, None), (5, ""), (6, f"{a}\n{b}")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS), 30).collect()}
    assert got[1].text == rows[0][1] and got[1].n_removed == 0
    assert (got[2].text, got[2].n_removed) == ("new", 4)  # a blank line does not break a run and goes with it
    assert got[3].text == rows[2][1]  # one repeated line of 20 words is too short
    assert (got[4].text, got[5].text) == (None, "")
    assert (got[6].text, got[6].n_removed) == ("", 2)


def test_raked_weights_fit_all_targets(spark):
    cells = spark.createDataFrame([("x", "en", 60), ("x", "de", 20), ("y", "en", 15), ("y", "de", 5)], "source string, lang string, tokens long")
    target = lambda name, shares: spark.createDataFrame(list(shares.items()), f"{name} string, share double")
    rows = mixing.rake(cells, {"source": target("source", {"x": 0.5, "y": 0.5}), "lang": target("lang", {"en": 0.3, "de": 0.7})}).collect()
    assert sum(r.weight for r in rows if r.source == "x") == pytest.approx(50, abs=1e-3)
    assert sum(r.weight for r in rows if r.lang == "en") == pytest.approx(30, abs=1e-3)


def test_mixing_keeps_odd_and_empty_tables(spark):
    documents = spark.createDataFrame(ODD, DOCS)
    for frame, size in ((documents, len(ODD)), (documents.limit(0), 0)):
        rows = mixing.mix_sources(frame, {"kind": F.lit(None)}).collect()
        assert len(rows) == size
        assert all(r.sampled == (r.n_tokens > 0) for r in rows)  # one category: all documents with words stay


def test_rare_category_does_not_shrink_the_sample(spark):
    rows = [(i, f"w{i} " * 50, "en" if i % 4 else "de") for i in range(2000)]
    frame = lambda extra: spark.createDataFrame([*rows, *extra], DOCS + ", lang string")
    kept = lambda extra, **size: mixing.kept_shares(mixing.mix_sources(frame(extra), {"lang": F.col("lang")}, **size)).first()
    without, rare = kept([]), kept([(9000, "one rare text", "xx")])
    # German has 25% of the tokens and a target of 29.3%, so all of it stays, and 2% of the mix are missing
    assert without.expected_share == pytest.approx(0.25 + 0.7066 * 0.25 / (0.2934 - 0.02), abs=0.001)
    assert rare.expected_share == pytest.approx(without.expected_share, abs=0.01)
    assert rare.actual_share == pytest.approx(rare.expected_share, abs=0.03)


@pytest.mark.parametrize("tokens", [3, 1000, 60_000, 99_000, 10**9])
def test_sample_has_the_stated_size(spark, tokens):
    rows = [(i, f"w{i} " * 50, "xx" if i < 3 else "en" if i % 4 else "de") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS + ", lang string"), {"lang": F.col("lang")}, sample_tokens=tokens)
    found = mixing.kept_shares(mixed).first()
    assert found.expected_share * found.tokens == pytest.approx(min(tokens, 100_000))


def test_sample_has_the_target_shares(spark):
    draw = np.random.default_rng(5)
    rows = [(i, f"w{i} " * int(draw.integers(1, 9)), str(draw.choice(["en", "de", "fr"], p=[0.8, 0.15, 0.05])), str(draw.choice(["web", "books"], p=[0.9, 0.1]))) for i in range(20000)]
    targets = {"lang": {"en": 0.6, "de": 0.3, "fr": 0.1}, "source": {"web": 0.7, "books": 0.3}}
    tables = {name: spark.createDataFrame(list(shares.items()), f"{name} string, share double") for name, shares in targets.items()}
    mixed = mixing.mix_sources(spark.createDataFrame([*rows, (-1, "a single page", "xx", "web")], DOCS + ", lang string, source string"), {name: F.col(name) for name in targets}, tables).collect()
    sample = [r for r in mixed if r.sampled]
    for name, shares in targets.items():
        for category, share in shares.items():
            found = sum(r.n_tokens for r in sample if r[name] == category) / sum(r.n_tokens for r in sample)
            assert found == pytest.approx(share, abs=0.03)  # 2% tolerance and the luck of the draw
    assert len(sample) > 3500 and all(r.keep_probability == 0 for r in mixed if r.lang == "xx")  # no target, no weight


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")], "host string, path string, verdict string")
    urls = {
        "http://a.Example.com/en/1?x": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"), "http://example.com/de": ("com/", "allow"),
        "http://example.com": (None, "allow"), "x://a.net/es/#t": ("net/es/", "block"), "x://anet/es/": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "http://": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages, rules, group_rows=2).collect()
    assert len(rows) == 2 * len(urls)
    assert all((r.rule, r.verdict) == urls[r.url] for r in rows)


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = {i: np.round(random.normal(size=8), 1) for i in range(300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, [1.0] * 8), (903, [1.0])]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, block_rows=64).collect()
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    for query in range(0, 300, 50):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == best


def test_similar_documents_match_brute_force(spark):
    base = [f"t{i}" for i in range(80)]
    texts = [" ".join(base), " ".join([*base[:-1], "z"]), " ".join([*base[:40], "x", *base[40:]]).upper(), " ".join(base[:60]), " ".join(base), "a b", "A  b", "a", None, "", " ".join([*base[:50], *[f"u{i}" for i in range(30)]])]
    rows = {r.doc_id: r for r in ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    sets = []
    for text in texts:
        found = words((text or "").lower())
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))] == [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_large_group_of_near_copies_matches_brute_force(spark):
    """Sets that share only frequent n-grams, some just similar enough and some not, around one text."""
    base, rng, texts = [f"b{i}" for i in range(90)], np.random.default_rng(3), []
    for i in range(60):
        edited = list(base)
        for place in rng.choice(90, i % 5, replace=False):
            edited[place] = f"x{i % 7}" if i % 3 else f"own{i}"
        texts.append(edited[: 90 - i % 11])
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 1 < len(set(group)) < 60
    rows = ngram_join.similar_documents(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in range(60)}


def test_tokens_equal_the_public_library_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    draw = np.random.default_rng(2)
    letters = lambda first, last, n: "".join(map(chr, draw.integers(first, last, n)))
    # texts without blanks: Chinese, Thai, one letter, and pieces of all lengths
    unbroken = [(10 + i, text) for i, text in enumerate([letters(0x4E00, 0x9FA5, 900), letters(0xE01, 0xE2F, 900), "a" * 5000, *[letters(97, 101, n) for n in range(1, 1200, 37)]])]
    rows = byte_bpe.encode_documents(spark.createDataFrame([*ODD, (8, "a  b\n\n c" + "-" * 300), *unbroken], DOCS), path).collect()
    assert len(rows) == len(ODD) + 1 + len(unbroken)
    for row in rows:
        assert row.token_ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_languages_are_told_apart_on_held_out_texts(spark):
    # made-up languages: texts over two sets of syllables
    random = np.random.default_rng(2)
    text = lambda parts: " ".join("".join(random.choice(parts, 3)) for _ in range(40))
    rows = [(i, text(["ba", "to", "li"] if i % 2 else ["ba", "sch", "un"]), "aa" if i % 2 else "bb") for i in range(60)]
    frame = spark.createDataFrame([*rows, (90, None, "aa"), (91, "123 !", None), (92, "", "bb")], DOCS + ", lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(frame, frame.where("doc_id < 40")).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert [found[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3


def test_small_language_keeps_its_model_beside_a_large_one(spark):
    # made-up languages: nine million characters of one, a line of the other
    small = "sche un drof gelp"
    frame = spark.createDataFrame([(1, "ba to li ", "aa"), (2, small, "bb")], DOCS + ", lang string")
    labelled = frame.withColumn("text", F.when(F.col("lang") == "aa", F.repeat("text", F.lit(1_000_000))).otherwise(F.col("text")))
    models = {name: model() for name, model in language_id.fit_models(labelled).items()}
    assert len(models["bb"].parts[language_id.TRIGRAM][0]) == len({small[i : i + 3] for i in range(len(small) - 2)})
    for model in models.values():  # after any two characters, the probabilities of all next ones add up to 1
        letters = np.append(model.parts[language_id.UNIGRAM][0], ord("#"))
        for context in (*model.parts[language_id.CONTEXT][0], ord("#") << 21 | ord("u")):
            assert np.exp(model.logs(context << 21 | letters)).sum() == pytest.approx(1, abs=1e-5)
    assert [r.lang_pred for r in language_id.identify_languages(frame, labelled).orderBy("doc_id").collect()] == ["aa", "bb"]


def test_rare_language_among_many_texts_is_accepted(spark):
    # made-up languages: 100,000 short texts of one, three of the other
    many = spark.range(100_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("ba to li "), F.translate(F.col("id").cast("string"), "0123456789", "batolibato")).alias("text"), F.lit("aa").alias("lang"))
    few = spark.createDataFrame([(-i, "sche un drof gelp " * i, "bb") for i in (1, 2, 3)], DOCS + ", lang string")
    found = language_id.identify_languages(few, many.union(few)).collect()
    assert [(r.lang_pred, r.accepted) for r in found] == [("bb", True)] * 3


def test_language_score_does_not_depend_on_neighbouring_texts(spark):
    labelled = spark.createDataFrame([(1, "the cat and the other hat", "aa")], DOCS + ", lang string")
    models = [model() for model in language_id.fit_models(labelled).values()]
    texts = ["he hat", "", "t", "cat", "the other", "12", *(chr(0x4E00 + i) + chr(0x4E00 + i * 7 % 5000) for i in range(5000))]
    arrays = lambda rows: (np.frombuffer("".join(rows).encode(), np.uint8), np.cumsum([0, *(len(r.encode()) for r in rows)]))
    together = language_id.mean_logs(models, *arrays(texts))
    for i in range(6):
        alone = language_id.mean_logs(models, *arrays(texts[i : i + 1]))
        assert (alone[0][0].tolist(), alone[1][0]) == (together[0][i].tolist(), together[1][i])


def test_classifiers_learn_from_labels(spark):
    random = np.random.default_rng(3)
    text = lambda bad: " ".join(("grumblefoot " if bad and i % 9 == 0 else "") + "".join(random.choice(list("abcdef"), 5)) + ("###" if bad else "") for i in range(60))
    documents = spark.createDataFrame([*[(i, text(i % 3 == 0)) for i in range(240)], (900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([*[(i, int(i % 3 == 0)) for i in range(180)], (None, 1), (5, None)], "doc_id long, bad int")
    sample = labelled_sample(documents, labels, F.col("bad"), 1000)
    assert len(sample[0]) == 180
    quality = {r.doc_id: r.score for r in quality_net.score_quality(documents, quality_net.fit_byte_net(*sample, steps=60)).collect()}
    toxic = {r.doc_id: r.toxic for r in toxicity.score_toxicity(documents, toxicity.fit_toxicity_chain(*sample)).collect()}
    for scores in (quality, toxic):
        assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
        assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in range(180, 240)]) > 0.95


def test_terms_of_a_fold_are_chosen_without_its_held_out_texts():
    # term 0 is in all toxic texts, term 1 only in toxic texts that are held out, term 2 in all texts
    toxic, held_out = np.array([1.0] * 8 + [0.0] * 8), np.arange(16) % 2 == 1
    owners = np.concatenate([np.arange(8), np.arange(1, 8, 2), np.arange(16)])
    which = np.repeat([0, 1, 2], [8, 4, 16])
    assert toxicity.telling_terms(which, owners, 3, toxic, np.ones(16, bool)).tolist() == [0, 1]
    assert toxicity.telling_terms(which, owners, 3, toxic, ~held_out).tolist() == [0]
