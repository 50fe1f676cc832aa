"""Hard negatives against a search that looks at every pair."""

import math
import random

import numpy as np
import pytest

from touchline.llm import hard_negatives as hn


def _plain(rows, is_anchor):
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i, label, tuple(math.floor(64 * x) for x in vector)] = None
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in usable if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:3]:
            fitting = [(s, i) for s, i, other in ranked if other != label and -30 * p <= -100 * s <= -90 * p]
            out += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(fitting[:4])]
    return out


@pytest.mark.parametrize("blocks", [(2048, 1024), (3, 7)])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "CANDIDATE_BLOCK", blocks[1])
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(k, rng.randint(0, 3), [rng.gauss(c, 0.6) for c in rng.choice(centres)]) for k in range(160)]
    rows += [(k + 200, rng.randint(0, 3), rows[5][2]) for k in range(40)]  # ties
    rows += [rows[0], (300, None, rows[1][2]), (None, 1, rows[1][2]), (301, 1, None), (302, 1, [0.1, None, 0.0, 0.0, 0.0, 0.0]),
             (310, 2, [float("nan")] * 6), (311, 2, [float("inf")] * 6), (320, 3, [1.0, 2.0]), (330, 9, [1.0] * 6), (340, 1, [0.0] * 6)]
    table = spark.createDataFrame(rows, "score long, label int, vector array<double>")
    usable = hn.usable_rows(table, "score", "vector", "label", scale=64)
    got = hn.mine_hard_negatives(usable, "id % 10 = 0", positives=3, negatives=4)
    expected = _plain(rows, lambda i: i % 10 == 0)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)
    assert hn.mine_hard_negatives(usable.limit(0), "id % 10 = 0").count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(2)
    for low, high, width in [(-9, 5, 3), (0, 1, 40), (-512, 511, 64), (7, 7, 5), (-(2**20), 2**20, 30)]:
        a, c = rng.integers(low, high + 1, (11, width)), rng.integers(low, high + 1, (10, width))
        packing = hn.Packing.for_vectors(width, low, high)
        assert (packing.products(a, c) == a @ c.T).all()
    with pytest.raises(ValueError):
        hn.Packing.for_vectors(64, -(2**30), 2**30)
