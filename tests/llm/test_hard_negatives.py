"""Hard-negative mining against a plain comparison of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import hard_negatives
from saldo.llm.hard_negatives import Block, mine_negatives


def _plain(rows, anchors, scale=256):
    rows = {i: (label, np.floor(np.array(v, float) * scale).astype(int)) for i, v, label in rows}
    out = set()
    for a in filter(anchors, rows):
        label, vector = rows[a]
        scores = sorted((-int(v @ vector), i, other) for i, (other, v) in rows.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:5]:
            fits = [(n, i) for n, i, other in scores if other != label and 80 * -s <= 100 * -n <= 100 * -s]
            out |= {(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_against_all_pairs(spark, monkeypatch, spread):
    # Small blocks and a small sample, so that anchors meet several blocks and low first bounds.
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 800)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 60)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * pick.choice([0.1, 1, 1, 3]) + spread * pick.normal(size=8)).tolist(), int(pick.integers(4))) for i in range(600)]
    rows += [(600 + i, rows[i % 5 * 10][1], i % 4) for i in range(60)] + [(700, [0.0] * 8, 1), (710, [-0.001] * 8, 1), (720, [0.0] * 8, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long").withColumn("pile", F.lit("clash"))
    got = mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == _plain(rows, lambda i: i % 10 == 0)


def test_pruning_leaves_few_candidates_and_loses_none():
    pick = np.random.default_rng(1)
    vectors = 0.1 * pick.normal(size=(5000, 16)) + np.eye(16)[pick.integers(16, size=5000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block = Block(np.arange(5000), np.zeros(5000), vectors)
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        need = np.sort(scores)[-5]
        found = block.candidates(anchor, need)
        assert set(np.flatnonzero(scores >= need)) <= set(found) and len(found) < 500


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.9, 0.1], 2), (2, [0.9, 0.1], 2), (None, [1.0, 0.0], 2), (3, None, 2),
            (4, [1.0, None], 2), (5, [nan, 1.0], 2), (6, [inf, 1.0], 2), (7, [1.0, 0.0], None), (8, [], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = [tuple(r) for r in mine_negatives(df, F.col("vec_id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 65536, 230 * 256)]
    assert mine_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []
    assert mine_negatives(df, F.lit(False)).collect() == []
