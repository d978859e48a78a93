"""Importance resampling against a plain version in Python, and the radix sort against a sorted list."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from saldo.llm import radix
from saldo.llm.importance import draw_like

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def _plain(docs, target):
    source, wanted = (Counter(b for t in texts for b in _buckets(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = source.total() + 10000, wanted.total() + 10000
    rows = {}
    for i, text in docs:
        n, found = _buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((i for i, r in rows.items() if r[0] >= 20), key=lambda i: (-rows[i][3], i))
    rank = {i: k + 1 for k, i in enumerate(able[: 25 * len(able) // 100])}
    return {(i, *r[1:], rank.get(i)) for i, r in rows.items()}


def test_against_plain_version(spark):
    pick = random.Random(3)
    words = ["a", "The", "étude", "x1", "ÉTÉ", "слово", "w" * 70, "W" * 64, "b-c", "d_e", "😀", "end."]
    texts = [" ".join(pick.choices(words, k=pick.randrange(60))) for _ in range(500)]
    texts += [None, "", " -- ", "q" * 300_000 + " tail", "word " * 100_000, texts[0], texts[0]]
    docs = [(pick.randrange(-(2**40), 2**40), t) for t in texts]
    target = ["the étude x1 слово", None, "b c b c"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, rank string").repartition(3)
    got = draw_like(df, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r) for r in got.collect()} == _plain(docs, target)


def test_null_and_repeated_keys_and_empty_tables(spark):
    df = spark.createDataFrame([(i, "word " * 30) for i in [None, None, 5, 5]], "doc_id long, text string")
    got = draw_like(df, df.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4] and sorted(r["doc_id"] or 0 for r in got) == [0, 0, 5, 5]
    assert draw_like(df.limit(0), df).collect() == []


@pytest.mark.parametrize("values", [[-(2**63), 2**63 - 1, 0, -1, 1], [7] * 50, list(range(3000, 0, -1)) * 2])
def test_radix_sort(spark, monkeypatch, values):
    monkeypatch.setattr(radix, "FEWEST", 10)
    rows = spark.createDataFrame([(v % 3, v) for v in values], "a long, b long").repartition(3)
    got = sorted(radix.with_place(rows, ["a", "b"], "place").collect(), key=lambda r: r["place"])
    assert [r["place"] for r in got] == list(range(len(values)))
    assert [(r["a"], r["b"]) for r in got] == sorted((v % 3, v) for v in values)
