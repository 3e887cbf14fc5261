"""Hard negatives against a search over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute(rows: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    found = set()
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-float(np.dot(vector, v)), i, l) for i, v, l in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(i, -s) for s, i, l in scored if l != label and 30 * -score <= 100 * -s <= 90 * -score]
            found |= {(anchor, positive, r + 1, i, -score, s) for r, (i, s) in enumerate(inside[:negatives])}
    return found


@pytest.mark.parametrize(("seed", "slice_", "spread"), [(1, 1 << 16, 40), (2, 50, 40), (3, 20, 3)])
def test_same_as_all_pairs(spark, monkeypatch, seed, slice_, spread):
    monkeypatch.setattr(hard_negatives, "SLICE", slice_)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 4, 400)
    centres = rng.integers(-spread, spread, (4, 6))
    vectors = centres[labels] // 2 + rng.integers(-spread, spread, (400, 6))
    vectors[100:160] = vectors[100]  # a large group of copies under several labels
    rows = [(i, v.astype(float).tolist(), int(l)) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1100, [], 1), (1200, [1.0, None], 1), (1300, [float("nan")] * 6, 1), (1400, [1.0] * 6, None), (1500, [1.0] * 5, 1)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0, 5, 6).collect()
    want = brute(rows, 10, 5, 6)
    assert len(want) > 300
    assert {tuple(r) for r in got} == want and len(got) == len(want)
