import math
import random

from linkloom.llm.top_k import nearest, whole_vectors


def brute_force(vectors, queries, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_equals_brute_force_with_ties_over_any_blocks(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-9, 9) for _ in range(6)]) for i in range(300)]
    vectors += [(1000 + i, [3, -2, 0, 9, 1, -9]) for i in range(80)] + [(2000, [0] * 6), (2001, [9] * 6)]
    df = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")
    queries = [v for v in vectors if v[0] % 20 == 0]
    asked = df.where("vec_id % 20 = 0")
    for vector_block, query_block in ((65_536, 128), (50, 7)):
        got = sorted(tuple(r) for r in nearest(df, asked, 5, vector_block, query_block).collect())
        assert got == brute_force(vectors, queries, 5)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [0, 1]), (3, [5, 5])], "vec_id bigint, vector array<bigint>")
    assert sorted(tuple(r) for r in nearest(df, df.where("vec_id = 1"), 5).collect()) == [(1, 1, 3, 15), (1, 2, 2, 2)]
    assert nearest(df.where("vec_id = 1"), df.where("vec_id = 1"), 5).count() == 0
    assert nearest(df.limit(0), df.limit(0), 5).count() == 0


def test_vectors_without_a_score_are_left_out(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [math.nan, 0.0]), (5, [math.inf, 0.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in whole_vectors(df, 256).collect()] == [(1, [128, -1])]
