"""Hard negatives against a comparison of all pairs, over vectors made up for the tests."""

import math

import numpy as np
import pytest

from snaptrend.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def plain(rows, anchors, window=(50, 95)):
    good = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, _ in rows
            if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)}
    found = []
    for anchor in anchors & good.keys():
        own, query = good[anchor]
        ranked = sorted((-sum(x * y for x, y in zip(query, vector)), i, label == own) for i, (label, vector) in good.items() if i != anchor)
        for score, i, _ in [r for r in ranked if r[2]][:5]:
            some = [r for r in ranked if not r[2] and window[0] * -score <= 100 * -r[0] <= window[1] * -score][:3]
            found += [(anchor, i, rank, other, -score, -theirs) for rank, (theirs, other, _) in enumerate(some, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale, block_rows", [(1.0, 8192), (0.02, 64), (3e5, 64)])
def test_negatives_equal_all_pairs(spark, monkeypatch, scale, block_rows):
    """Small scales give many ties; large ones need more than a double holds exactly."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 12))
    rows = [(i, (scale * (centres[i % 6] + random.normal(size=12))).tolist(), i % 6 if i % 5 else (i + 1) % 6, "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 2, "x") for i in range(60)]  # copies
    rows += [(400, None, 1, "x"), (401, [1.0] * 12, None, "x"), (402, [None] * 12, 1, "x"), (403, [float("nan")] * 12, 1, "x"), (404, [float("inf")] * 12, 1, "x"),
             (None, [1.0] * 12, 1, "x"), (405, [0.0] * 12, 1, "x")]
    vectors = spark.createDataFrame(rows + rows[:20], SCHEMA)
    anchors = {r[0] for r in rows if r[0] is not None and r[0] % 9 == 0}
    found = hard_negatives.mine(vectors, vectors.where("vec_id % 9 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, anchors)


def test_vectors_without_comparison(spark):
    lonely = spark.createDataFrame([(1, [1.0, 0.0], 1, "x"), (2, [1.0], 2, "x"), (3, [0.5, 0.0], 1, "x")], SCHEMA)
    assert hard_negatives.mine(lonely, lonely).count() == 0  # no other label has vectors of the usual length
    assert hard_negatives.mine(lonely.where("false"), lonely).count() == 0
