"""Cleaning transforms against plain-Python recomputation on seeded random rows with hot keys."""

import random
from collections import defaultdict

from ecomstar.functions import title_case
from ecomstar.operators import cleaning

ALPHABET = "abcxyzABCXYZéÉüÜçÇ0123 '-._"


def _title(s):
    # Python's own title case is the specification for letters, digits and punctuation.
    return s.title()


def test_title_case_matches_python(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [_title(w) for w in words]


def test_clean_users_against_python(spark):
    rng = random.Random(11)
    states = ["RIAU", "riau", " Riau", "BALI", "KAB. TOLI-TOLI", "dki jakarta", None]
    rows = []
    for seq in range(3000):
        # One user holds a third of the records.
        user = "hot" if seq % 3 == 0 else f"u{rng.randint(0, 400)}"
        rows.append((user, rng.choice([None, 10, 11, 12]), rng.choice(["kota a", "KOTA A", None, "b-c"]), rng.choice(states) or "X", seq))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "user_name string, customer_zip_code long, customer_city string, customer_state string, ingest_seq long")
    got = {r.user_id: (r.user_zip_code, r.user_city, r.user_state) for r in cleaning.clean_users(df).collect()}
    expected = {}
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[0]].append(r)
    for user, recs in by_user.items():
        recs.sort(key=lambda r: r[4])
        lists = []
        for convert in (lambda r: str(r[1] or 0), lambda r: _title(r[2] or ""), lambda r: _title(r[3] or "")):
            seen = []
            for r in recs:
                v = convert(r)
                if v not in seen:
                    seen.append(v)
            lists.append(", ".join(seen))
        expected[user] = tuple(lists)
    assert got == expected


def test_payments_and_item_groups_against_python(spark):
    rng = random.Random(5)
    pays = [(f"o{rng.randint(0, 50)}", rng.randint(1, 4), rng.choice(["credit_card", "Voucher", " blipay", "debit_card"]), rng.randint(1, 12), round(rng.uniform(0, 100), 2)) for _ in range(1500)]
    pays += [("hot", i % 7, "voucher", i % 5, 1.25) for i in range(700)]
    pdf = spark.createDataFrame(pays, "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value double")
    got = {r.payment_id: tuple(r)[1:] for r in cleaning.clean_payments(pdf).collect()}
    groups = defaultdict(list)
    for p in pays:
        groups[p[0]].append(p)
    for oid, ps in groups.items():
        seqs = ", ".join(str(x) for x in sorted(p[1] for p in ps))
        inst = ", ".join(str(x) for x in sorted(p[3] for p in ps))
        types = ", ".join(sorted(_title(p[2].replace("_", " ")) for p in ps))
        total = round(sum(p[4] for p in ps), 2)
        g = got[oid]
        assert (g[0], g[1], g[2]) == (seqs, inst, types)
        assert abs(g[3] - total) < 1e-6

    items = [(f"o{rng.randint(0, 30)}", rng.randint(1, 20), rng.choice(["p-1", "p2"]), "hot-seller" if rng.random() < 0.5 else "s2", 2.5, 1.0) for _ in range(1200)]
    idf = spark.createDataFrame(items, "order_id string, order_item_id long, product_id string, seller_id string, price double, shipping_cost double")
    got_items = {(r.order_id, r.product_id, r.seller_id): (r.order_item_id, r.price, r.quantity) for r in cleaning.clean_order_items(idf).collect()}
    igroups = defaultdict(list)
    for it in items:
        igroups[(it[0], it[2], it[3])].append(it)
    assert set(got_items) == set(igroups)
    for k, its in igroups.items():
        assert got_items[k] == (", ".join(str(x) for x in sorted(i[1] for i in its)), 2.5 * len(its), len(its))
