import math
import random

import pytest
from pyspark.sql import functions as F

from linkloom.llm import hard_negatives


def brute_force(rows, is_anchor, positives=5, negatives=3):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, vector in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-dot(vector, v), j, other == label) for j, other, v in rows if j != i)
        for minus, j, same in [x for x in scored if x[2]][:positives]:
            able = [(k, -s) for s, k, alike in scored if not alike and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(i, j, rank, k, -minus, s) for rank, (k, s) in enumerate(able[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 40])
def test_equals_a_brute_force_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(block)
    centres = [[rng.randint(-40, 40) for _ in range(5)] for _ in range(9)]
    near = lambda c: [x + rng.randint(-6, 6) for x in c]
    rows = [(i, i % 4, near(rng.choice(centres))) for i in range(600)]
    rows += [(1000 + i, i % 3, [9, 9, 9, 9, 9]) for i in range(200)]  # one vector under many ids
    rows += [(2000, 1, [0] * 5), (2001, 8, [7, 7]), (2002, 8, []), (2003, 8, [-9] * 5), (2004, 1, [90] * 5)]
    df = spark.createDataFrame(rows, "vec_id bigint, label bigint, vector array<bigint>")
    got = hard_negatives.mine(df, F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, lambda i: i % 20 == 0)


def test_far_subtrees_are_not_visited():
    import numpy as np

    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (12, 3))
    vectors = (centres.repeat(100, axis=0) + rng.integers(-5, 5, (1200, 3))).astype(float)
    tree = hard_negatives.SplitTree(vectors, float((vectors**2).sum(axis=1).max()))
    ranges = []
    leaves = tree.leaves(vectors, ranges)
    for found in ranges:
        tree.add_range(*found)
    anchor, scores = vectors[0], vectors @ vectors[0]
    low, high = np.array([scores[0] - 5000]), np.array([scores[0] + 5000])
    visited = set(tree.reachable(anchor, low, high).tolist())
    assert set(leaves[(scores >= low) & (scores <= high)].tolist()) <= visited
    assert len(visited) < len(set(leaves.tolist())) / 3


def test_rows_without_label_or_score_take_no_part(spark):
    rows = [(1, [0.5, -0.001], 1, "x"), (2, None, 1, "x"), (3, [1.0, None], 1, "x"), (4, [math.nan, 0.0], 1, "x"), (5, [math.inf, 0.0], 1, "x")]
    rows += [(6, [1.0, 1.0], None, "x"), (None, [1.0, 1.0], 1, "x"), (7, [1.0], 2, "x"), (7, [0.5], 2, "x"), (7, [1.0], 2, "x")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, vector string")
    vectors = hard_negatives.labelled_vectors(df, 256)
    assert sorted(tuple(r) for r in vectors.collect()) == [(1, 1, [128, -1]), (7, 2, [128])]
    assert hard_negatives.mine(vectors, F.lit(True)).count() == 0
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0
