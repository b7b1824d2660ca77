import zlib

from pyspark.sql import functions as F

from linkloom.llm.shards import ROW_BYTES, balanced_shards


def check(df, shards):
    rows = df.collect()
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    key = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    assert set(by_shard) <= set(range(shards))
    ordered = [by_shard[s] for s in sorted(by_shard)]
    for own in ordered:
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert [key(r) for r in sorted(own, key=lambda r: r["slot"])] == sorted(map(key, own))
        assert abs(sum(r["size"] for r in own) - total / shards) <= largest
    for a, b in zip(ordered, ordered[1:]):
        assert max(map(key, a)) <= min(map(key, b))
    return rows


def test_shards_are_contiguous_and_balanced(spark):
    docs = [(i * 37 % 500, "x" * (i * i % 97)) for i in range(500)]
    docs += [(250, "same")] * 200 + [(None, "no id"), (7, None), (8, "é漢"), (9, "long " * 300)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("part", F.lit(1))
    rows = check(balanced_shards(df, 7), 7)
    want = sorted((str(i), len((t or "").encode()) + ROW_BYTES, zlib.crc32((t or "").encode())) for i, t in docs)
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in rows) == want


def test_fewer_rows_than_shards_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, text string")
    rows = balanced_shards(df, 24).collect()
    assert len({r["shard"] for r in rows}) == 2 and all(r["slot"] == 0 for r in rows)
    assert balanced_shards(df.limit(0), 24).count() == 0
