"""Lexical search, tokenizer alignment and licence scans against brute force on small rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ecomstar.llm import lexical_search, licences, token_alignment

DOCS = "doc_id long, text string, score string, rank string, places string"  # with columns of names that the operators use
TEXTS = [
    (1, None), (2, ""), (3, " \t\n-- "), (4, "The red fox and the RED dog"), (5, "red red red dog\x00é"), (6, "dog fox"), (7, "dog fox"), (None, "red dog fox"),
    (8, "日本 dog 日本"), (8, "fox"), (9, "a" * 5000 + " fox"), (10, "well-known dog's fox_hole " * 40),
]


def documents(spark, rows=TEXTS):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], DOCS)


# ---- search --------------------------------------------------------------------------------------

ITEMS = [(1, "red fox red"), (2, "Dog dog dog"), (3, None), (4, "nothing here"), (5, "fox 日本"), (5, "a lesser text"), (None, "fox")]


def expected_hits(rows, items, k):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(i, Counter(split(text))) for i, text in rows]
    held = Counter(term for _, terms in docs for term in terms)
    count, total = sum(bool(terms) for _, terms in docs), sum(sum(terms.values()) for _, terms in docs)
    hits = []
    for item, text in items:
        scored = []
        for i, terms in docs:
            m = 75 + 25 * sum(terms.values()) * count // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m)) for t in split(text) if t in terms)
            if score > 0 and i is not None:
                scored.append((-score, i))
        hits += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(hits)


@pytest.mark.parametrize("options", [{}, {"block_items": 2}])
def test_search_matches_brute_force(spark, options):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    counted = [(1, "red fox red"), (2, "Dog dog dog"), (4, "nothing here"), (5, "fox 日本")]
    for k in (2, 20):
        assert sorted(map(tuple, lexical_search.search(documents(spark), items, k, **options).collect())) == expected_hits(TEXTS, counted, k)


def test_search_keeps_the_smallest_ids_among_equal_scores(spark):
    copies = documents(spark, [(i, "red fox") for i in range(3000)] + [(9000 + i, f"w{i}") for i in range(3000)]).repartition(7)
    found = lexical_search.search(copies, spark.createDataFrame([(1, "red")], "item_id long, text string"), 5).orderBy("rank").collect()
    assert [row.doc_id for row in found] == [0, 1, 2, 3, 4]


def test_large_weights_are_spread_over_exact_tiles():
    items = lexical_search.ItemTiles([{0: 3_000_000, 1: 1}], np.array([20_000, 7]))
    tiles = list(items.tiles(2))
    assert sum(tile[0, 0] for _, tile in tiles) == 60_000_000_000 and sum(tile[0, 1] for _, tile in tiles) == 7
    assert all(tile.sum(axis=1).max() * lexical_search.IMPACT < 2**53 for _, tile in tiles)


def test_search_of_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(documents(spark).limit(0), items).count() == 0
    assert lexical_search.search(documents(spark), items.limit(0)).count() == 0


# ---- alignment -----------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def vocabularies():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected_groups(texts, vocabularies):
    """Both tokenizers' ids in each group, by the public libraries and sets of token ends."""
    first, second = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    first.encode_special_tokens = True
    names = [token_alignment.ByteLevelTokens(vocabularies[0]).bytes, token_alignment.PieceTokens(vocabularies[1]).bytes]
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if not text or any(b"".join(name[i] for i in row) != b" " + text.encode() for name, row in zip(names, ids)):
            yield []
            continue
        ends = [np.cumsum([len(name[i]) for i in row]) for name, row in zip(names, ids)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        yield [tuple([i for i, end in zip(row, own) if start < end <= cut] for row, own in zip(ids, ends)) for start, cut in zip([0, *cuts], cuts)]


ALIGNED_TEXTS = [*TEXTS, (11, "unbelievable <|endoftext|> <s> tokenisation"), (12, "two  spaces\tand a tab"), (13, "🙂🙂 ünïcödé"), (14, "unbelievable"), (15, "\n" * 50)]


@pytest.mark.parametrize("broadcast_links", [1_000_000, 0])
def test_alignment_matches_brute_force(spark, vocabularies, broadcast_links):
    summary, pairs = token_alignment.alignment_summary(documents(spark, ALIGNED_TEXTS), *vocabularies, broadcast_links=broadcast_links)
    groups = list(expected_groups([text for _, text in ALIGNED_TEXTS], vocabularies))
    links = [Counter((a, b) for left, right in row for a in left for b in right) for row in groups]
    held = Counter(pair for row in links for pair in row)
    most = {a: max(n for (other, _), n in held.items() if other == a) for a, _ in held}
    assert {(r.a_id, r.b_id): (r.documents, r.most) for r in pairs.collect()} == {pair: (n, most[pair[0]]) for pair, n in held.items()}
    wanted = []
    for (i, _), row, linked in zip(ALIGNED_TEXTS, groups, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in row)
        wanted.append((
            i, sum(len(a) for a, _ in row), sum(len(b) for _, b in row), len(row), sum(linked.values()), hashlib.sha256(written.encode()).hexdigest() if row else "",
            sum(times for pair, times in linked.items() if held[pair] == most[pair[0]]), sum(times * held[pair] for pair, times in linked.items()),
        ))
    assert sorted(map(tuple, summary.collect()), key=repr) == sorted(wanted, key=repr)


def test_aligned_documents_carry_tokens_and_groups(spark, vocabularies):
    rows = token_alignment.align_documents(documents(spark, ALIGNED_TEXTS), *vocabularies).collect()
    for row, groups in zip(rows, expected_groups([text for _, text in ALIGNED_TEXTS], vocabularies), strict=True):
        assert row.score == "x"
        assert (row.a_ids, row.b_ids) == tuple([i for group in groups for i in group[side]] for side in (0, 1))
        assert (row.a_group_sizes, row.b_group_sizes) == tuple([len(group[side]) for group in groups] for side in (0, 1))


def test_row_products_equal_dense_products():
    draw = np.random.default_rng(3)
    left, right = draw.integers(0, 3, (7, 5)), draw.integers(0, 3, (5, 6))
    rows = lambda dense: token_alignment.compressed(*np.nonzero(dense), dense[np.nonzero(dense)], *dense.shape)
    product = token_alignment.product(rows(left), rows(right), 6)
    dense = np.zeros((7, 6), int)
    dense[np.repeat(np.arange(7), np.diff(product.starts)), product.columns] = product.values
    assert (dense == left @ right).all()


def test_alignment_of_an_empty_table(spark, vocabularies):
    summary, pairs = token_alignment.alignment_summary(documents(spark).limit(0), *vocabularies)
    assert summary.count() == pairs.count() == 0


# ---- licences ------------------------------------------------------------------------------------

TEMPLATES = (
    licences.Template("mit", "under the mit license", "under the mit license"),
    licences.Template("gpl", "licensed under the gnu general public license", "general public license"),
)
LICENSED = [
    (20, "Under the MIT License. under-the-mit-license"), (21, "under the\n\nmit"), (22, "LICENSED under the GNU General Public License"),
    (23, "the General Public License"), (24, "general licensed public license"), (25, "mit " * 3000 + "under the mit license"), (26, "under the mit license" + " filler" * 30000),
]


def test_exact_phrases_are_found_wherever_they_stand(spark):
    phrase, wanted = TEMPLATES[0].text.split(), []
    for i, text in [*TEXTS, *LICENSED]:
        found = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        wanted.append((i, len(found), [at for at in range(len(found)) if found[at : at + 4] == phrase]))
    rows = licences.licence_places(documents(spark, [*TEXTS, *LICENSED]), TEMPLATES).collect()
    assert sorted(((r.doc_id, r.n_words, [p.start for p in r.places if p.template == 0]) for r in rows), key=repr) == sorted(wanted, key=repr)


def test_notices_need_their_key_phrase_and_enough_of_the_rest(spark):
    rows = {r.doc_id: [(p.start, round(p.share, 6)) for p in r.places if p.template == 1] for r in licences.licence_places(documents(spark, LICENSED), TEMPLATES, 0.2).collect()}
    assert rows[22] == [(0, 1.0)]
    assert len(rows[23]) == 1 and rows[23][0][0] == -3 and 0.2 <= rows[23][0][1] < 1  # the notice would begin before the text
    assert rows[24] == []


def test_kelvin_sign_is_no_letter_k(spark):
    template = licences.Template("k", "k works", "k works")
    rows = licences.licence_places(documents(spark, [(1, "K works"), (2, "\u212a works")]), [template]).collect()
    assert {r.doc_id: len(r.places) for r in rows} == {1: 1, 2: 0}


def test_licences_of_an_empty_table(spark):
    assert licences.licence_places(documents(spark).limit(0)).select(F.size("places")).count() == 0
