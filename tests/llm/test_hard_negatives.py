"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import hard_negatives
from quoteflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def plain_search(rows):
    kept = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        scaled = [math.floor(256 * float(np.float32(x))) for x in vector]
        kept[vec_id] = min(kept.get(vec_id, (label, scaled)), (label, scaled))
    out = []
    for a, (label, vector) in kept.items():
        if a % 10:
            continue
        scores = [(-sum(x * y for x, y in zip(vector, v)), i, kept[i][0]) for i, (_, v) in kept.items() if i != a and len(v) == len(vector)]
        scores.sort()
        for score, p, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(a, p, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(near)]
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0.1, 0.3) for _ in range(6)], 1 if rng.random() < 0.4 else rng.randrange(5), "x") for i in range(400)]
    same = [0.25, 0.5, -0.125, 0.0, 0.5, 0.25]
    rows += [(1000 + i, same, i % 3, None) for i in range(60)]  # ties
    rows += [(2000 + i, [0.0] * 6, i % 2, None) for i in range(12)]
    rows += [(3000, None, 1, None), (3010, [], 1, None), (3020, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, None), (3030, [math.nan] * 6, 1, None)]
    rows += [(3040, [math.inf] + [0.0] * 5, 1, None), (None, same, 1, None), (3050, same, None, None), (3060, [1.0, 2.0], 1, None), (3070, [1.0, 1.0], 2, None)]
    return rows + [rows[20], (30, same, 4, None)]  # a repeated row, a repeated id


@pytest.mark.parametrize("components, anchors", [(1 << 20, 256), (100, 3)])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, components, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", components)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    rows = made_up_rows(1)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = plain_search(rows)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_no_vectors_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [1, 40_000, 1 << 25])
def test_search_stops_early_and_stays_exact(size):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-size, size + 1, (500, 3))
    block = hard_negatives.VectorBlock(np.arange(500), vectors)
    for anchor in vectors[:20]:
        scores = vectors @ anchor
        low, high = np.array([-(1 << 62), 0]), np.array([1 << 62, int(np.median(scores))])
        found = {w: (ids.tolist(), s.tolist()) for w, ids, s in block.search(-1, anchor, low, high, 4, hard_negatives._exact_type(vectors, vectors))}
        for w in (0, 1):
            inside = [(-s, i) for i, s in enumerate(scores.tolist()) if low[w] <= s <= high[w]]
            best = sorted(inside)[:4]
            assert found.get(w, ([], [])) == ([i for _, i in best], [-s for s, _ in best])
