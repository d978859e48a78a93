"""Shards, mixes, duplicates, leaks, personal data and quality against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import decontaminate, mixing, near_dedup, personal_data, quality, sharding, vector_dedup
from saldo.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, shard int, id long, size long, n int, word string"


def frame(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 1, 2, 3, 4, "w") for i, t, s in rows], SCHEMA).repartition(3)


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1040)] + [(5, 5)]
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {x: find(x) for x in linked}


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randrange(1, 60)), None) for i in range(3000)]
    rows += [(3000 + i, "the same text", None) for i in range(50)] + [(4000, None, None), (4001, "", None), (4002, words(rng, 300), None)]
    got = sharding.shard_documents(frame(spark, rows), 4).toPandas()
    assert len(got) == len(rows)
    totals = got.groupby("shard").agg(size=("size", "sum"), rows=("slot", "count"))
    assert (totals / totals.mean() - 1).abs().max().max() < 0.01
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert got[got.doc_id.between(3000, 3049)]["shard"].nunique() == 1
    assert got.set_index("doc_id")["size"][[4000, 4001]].tolist() == [8, 8]
    assert sharding.shard_documents(frame(spark, rows).limit(0), 4).count() == 0


def test_a_group_larger_than_a_shard_is_dealt_out(spark):
    rows = [(i, "copy", None) for i in range(900)] + [(900 + i, f"t{i:03}", None) for i in range(100)]
    totals = sharding.shard_documents(frame(spark, rows), 4).groupBy("shard").count().toPandas()["count"]
    assert len(totals) == 4 and totals.max() - totals.min() <= 15


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randrange(1, 40)), rng.choice(["a", "b", "b", "b", "b", None])) for i in range(4000)]
    rows += [(5000, None, "a"), (5001, "", "z"), (5002, "one two", "c")]
    got = mixing.mix_documents(frame(spark, rows), (1, 2, 3)).toPandas().merge(spark.createDataFrame(rows, "doc_id long, t string, source string").toPandas(), on="doc_id")
    by = got.groupby(got["source"].fillna("~")).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (by["taken"] - by["target"]).abs().max() < 40
    assert by["target"].sum() == pytest.approx(got["size"].sum())
    assert (by["target"] <= 3 * by["size"] + 1e-6).all() and (got["taken"] <= 3 * got["size"]).all()
    assert mixing.mix_documents(frame(spark, rows).limit(0), (1, 2)).count() == 0


def test_rounding_keeps_words_and_expectation():
    rng = random.Random(4)
    sizes, sums = [3.0, 5.0, 2.0, 7.0], np.zeros(4)
    for _ in range(4000):
        got = mixing.settle(list(sizes), [0.5, 0.2, 0.9, 0.4], [rng.random() for _ in sizes])
        assert sum(s * p for s, p in zip(sizes, got, strict=True)) == pytest.approx(7.1)
        assert sum(0 < p < 1 for p in got) <= 1
        sums += got
    assert np.allclose(sums / 4000, [0.5, 0.2, 0.9, 0.4], atol=0.04)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randrange(0, 80)), None) for i in range(60)]
    for i in range(300):  # copies with a few words changed, near the limit, and a crowd of one template
        base = rows[rng.randrange(60) if i % 2 else 7][1].split()
        for _ in range(rng.randrange(4)):
            if base:
                base[rng.randrange(len(base))] = f"x{rng.randrange(99)}"
        rows.append((60 + i, " ".join(base).upper() if i % 5 == 0 else "\t".join(base), None))
    rows += [(900, None, None), (901, "", None), (902, "two words", None), (903, "Two  words ", None), (904, words(rng, 30_000), None)]
    sets = {}
    for i, text, _ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in range(len(rows)):
        before = dict(root)
        for a, b in itertools.combinations(sets, 2):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
        if root == before:
            break
    got = near_dedup.near_duplicates(frame(spark, rows), size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_all_pairs_of_a_large_template_family_are_found(spark):
    """Texts of one template with a similarity of 0.75, and pairs among them with 0.82."""
    rng, pairs = random.Random(10), 1500
    rows = []
    for i in range(2 * pairs):
        own = [f"p{i % pairs}-{k}" for k in range(3)] + [f"t{i}-{k}" for k in range(7)]
        rows.append((i, " ".join(rng.sample([f"w{k}" for k in range(60)] + own, 70)), None))
    got = near_dedup.near_duplicates(frame(spark, rows), size=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % pairs for i in range(2 * pairs)}


def test_near_duplicates_without_a_key_of_their_own(spark):
    rng = random.Random(11)
    a, b, c, d = (words(rng, 30) for _ in range(4))
    rows = [(3, a, None), (3, b, None), (2, b + " more", None), (9, c, None), (1, a, None), (None, c, None), (None, d, None), (None, d, None), (None, None, None),
            (4, a, None), (4, a, None), (5, "x", None), (5, "x", None)]
    got = near_dedup.near_duplicates(frame(spark, rows)).select("doc_id", "component_id", "kept").collect()
    want = [(3, 1, False), (3, 2, False), (2, 2, True), (9, 9, True), (1, 1, True), (None, 9, False), *[(None, None, True)] * 3, *[(4, 1, False)] * 2, *[(5, 5, True)] * 2]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_regions_cut_between_tasks_lose_no_pair(spark):
    rng = random.Random(12)
    base = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(base + [f"p{i % 400}-{k}" for k in range(3)] + [f"t{i}-{k}" for k in range(7)]), None) for i in range(800)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = near_dedup.near_duplicates(frame(spark, rows), size=1).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert {r.doc_id: r.component_id for r in got} == {i: i % 400 for i in range(800)}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 16))
    vectors = [(base[i % 40] + rng.normal(size=16) * 0.15 * (i % 4)).tolist() for i in range(400)] + [base[0].tolist()] * 20
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    units = np.array(vectors)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    label = np.arange(len(units))
    for _ in range(len(units)):
        label = np.where(linked, label, len(units)).min(axis=1)
    got = vector_dedup.link_vectors(frame).orderBy("vec_id").collect()
    found = sum(r.n_links for r in got[: len(units)]) / (linked.sum() - len(units))
    assert 0.99 <= found <= 1
    assert np.mean([r.component_id == c for r, c in zip(got, label, strict=False)]) > 0.99
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got[len(units) :])
    assert vector_dedup.link_vectors(frame.limit(0)).count() == 0


def test_tiling_finds_reordered_passages(spark):
    rng = random.Random(7)
    item = words(rng, 40).split()
    turned = item[25:] + ["between"] + item[:25]
    rows = [(1, words(rng, 50) + " " + " ".join(item).upper().replace(" ", ", ") + " " + words(rng, 9), None),
            (2, " ".join(turned), None), (3, " ".join(item[:20]), None), (4, None, None), (5, "", None), (6, words(rng, 20_000), None),
            (7, " ".join(turned), None)]
    items = spark.createDataFrame([(1, " ".join(item), 0), (2, "too short", 0), (3, None, 0), (None, "a b c d e f", 0)], "item_id long, text string, doc_id int")
    got = decontaminate.find_leaks(frame(spark, rows), items).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 40, 40, 1), (2, 1, 40, 40, 2), (7, 1, 40, 40, 2)]
    assert decontaminate.drop_leaking(frame(spark, rows), items).count() == 4
    assert decontaminate.find_leaks(frame(spark, rows), items.limit(0)).count() == 0


def test_a_benchmark_of_many_slices(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SLICE_WORDS", 60)
    rng = random.Random(13)
    items = [(i, words(rng, 20)) for i in range(12)]
    rows = [(i, words(rng, 9) + " " + text + " end", None) for i, text in items] + [(99, words(rng, 90), None)]
    got = decontaminate.find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(i, i, 20, 20, 1) for i in range(12)]


def test_tiles_do_not_overlap():
    item, doc = np.array([1, 2, 3, 4, 5, 6, 7, 8], np.uint64), np.array([1, 2, 3, 4, 5, 6, 9, 3, 4, 5, 6, 7, 8], np.uint64)
    assert decontaminate.tiles(item, doc, 2) in ([(0, 0, 6), (6, 11, 2)], [(2, 7, 6), (0, 0, 2)])


# Made-up numbers and addresses, none of a person.
PERSONAL = "Mail ann.b@ex-ample.org or +49 (30) 1234-5678, card 4111 1111 1111 1111 or 4111 1111 1111 1112, host 10.0.0.255 not 10.0.0.256"


def test_patterns():
    found = [(personal_data.KINDS[k], PERSONAL[a:b]) for k, a, b in personal_data.find_patterns(PERSONAL)]
    assert found == [("email", "ann.b@ex-ample.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]


def test_propagation_is_exact_on_a_tree():
    rng = np.random.default_rng(8)
    alone, edges, pull = rng.normal(size=(5, 3)), np.array([[0, 1], [1, 2], [1, 3], [3, 4]]), rng.normal(size=(4, 3, 3))
    odds = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(alone[i, y] for i, y in enumerate(labels)) + sum(p[labels[a], labels[b]] for (a, b), p in zip(edges, pull, strict=True)))
        odds[np.arange(5), labels] += weight
    assert np.allclose(personal_data.propagate(alone, edges, pull), odds / odds.sum(axis=1, keepdims=True))


def test_a_label_reaches_another_spelling_across_prose():
    # A made-up address, the second time without its ending.
    text = "ann.b@ex-ample.org " + "plain prose " * 50 + "ann.b@ex-ample"
    base = personal_data.find_patterns(text)
    assert personal_data.field(text, base)[3:] == ([], [(0, 1)])
    weights = np.zeros((len(personal_data._measures("")) + 2 * personal_data.LABELS, personal_data.LABELS))
    weights[-personal_data.LABELS :] = 5 * np.eye(personal_data.LABELS)
    assert personal_data.label_tokens(text, base, weights) == [(0, len(text) - 14, len(text))]


def test_repeats_carry_labels_that_looks_alone_do_not(spark):
    """On made-up addresses and numbers: a name counts only after its address, failed card numbers never."""
    rng = random.Random(14)
    address = lambda: f"{rng.choice(['ann', 'bo', 'cy'])}.{rng.randrange(10, 99)}@mail{rng.randrange(9)}.example.com"
    phone = lambda: f"+1407555{rng.randrange(1000, 9999)}"
    host = lambda: ".".join(str(rng.randrange(10, 250)) for _ in range(4))
    card = lambda: rng.choice(["4111111111111111", "4012888888881881", "5555555555554444"])
    rows = []
    for i in range(300):
        one = rng.choice([address, phone, host, card])()
        rows.append((i, f"Ask {one} first, " + "plain prose " * 20 + f"then {one} or v{i} of {rng.randrange(10**15, 10**16)}.", None))
    prose = " " + "plain prose " * 20
    rows += [(900, "Ask dee.16@mail8.example.com." + prose + "dee.16 answered", None), (901, prose + "dee.16 answered", None),
             (902, "No 4111111111111112 here", None)]
    got = {r.doc_id: [(s.split(":")[0], rows[300 + r.doc_id - 900][1][slice(*map(int, s.split(":")[1:]))]) for s in r.spans.split(",") if s.startswith("likely")]
           for r in personal_data.find_personal_data(frame(spark, rows)).where("doc_id >= 900").collect()}
    assert got == {900: [("likely_email", "dee.16")], 901: [], 902: []}


def test_personal_data_rows(spark):
    rows = [(1, PERSONAL, None), (2, None, None), (3, "", None), (4, "no digits " * 9000, None), (5, "\U0001f600 a@b.c", None), (5, "\U0001f600 a@b.c", None)]
    got = personal_data.find_personal_data(frame(spark, rows)).orderBy("doc_id").collect()
    assert [tuple(r[1:5]) for r in got] == [(1, 1, 1, 1), (0,) * 4, (0,) * 4, (0,) * 4, (1, 0, 0, 0), (1, 0, 0, 0)]
    assert got[4].base == "email:2:7" and got[0].spans.startswith(got[0].base)
    assert personal_data.find_personal_data(frame(spark, rows).limit(0)).count() == 0


def test_rules_tell_held_out_shouting(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 30).upper() + "!!" * 9 if i % 2 else words(rng, 30), None) for i in range(300)] + [(900, None, None), (901, "", None)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, 1 - i % 2, "x") for i in range(200)] + [(250, None, "x"), (999, 1, "x")], "doc_id long, quality int, text string")
    model = quality.fit_rules(docs, labels)
    got = {r.doc_id: r.score for r in quality.with_score(docs, model).collect()}
    assert all((got[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300))
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(rows)
    assert quality.with_score(docs, quality.fit_rules(docs, labels.limit(0))).where(F.col("score") != 0.5).count() == 0


def test_paths_of_a_printed_tree():
    tree = "Tree\n  If (feature 0 <= 1.5)\n   If (feature 2 <= 0.1)\n    Predict: 0.0\n   Else (feature 2 > 0.1)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0\n"
    a, b, c = (0, False, 1.5), (2, False, 0.1), (2, True, 0.1)
    assert quality.paths(tree) == [(a,), (a, b), (a, c), ((0, True, 1.5),)]
