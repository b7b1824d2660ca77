"""How many pages Python is given at a time. The pages are made up for the test."""

import pyarrow as pa
from pyspark.sql import functions as F

from linkloom.operators import pages


def test_large_pages_reach_python_a_few_at_a_time(spark, monkeypatch):
    @F.arrow_udf("array<string>")
    def held(payload: pa.Array, content_type: pa.Array) -> pa.Array:
        return pa.array([[str(payload.nbytes)]] * len(payload), pa.list_(pa.string()))

    monkeypatch.setattr(pages, "anchor_hrefs", held.asNondeterministic())
    records = spark.range(0, 2000, 1, 1).select(
        F.lit("a.warc.gz").alias("path"), F.col("id").alias("record_index"), F.lit("response").alias("record_type"),
        F.lit("https://p.example/").alias("target_uri"), F.repeat(F.lit("x"), 40_000).cast("binary").alias("payload"),
        F.lit("text/html").alias("content_type"),
    )
    found = pages.page_hrefs(records).select("record_index", F.col("hrefs")[0].cast("bigint").alias("bytes")).collect()
    assert sorted(r["record_index"] for r in found) == list(range(2000))
    assert max(r["bytes"] for r in found) < 11_000_000
