"""Approximate answers against exact counts over the link table."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkloom.functions.urls import url_host
from linkloom.operators import approx
from linkloom.sources import tables


@pytest.fixture(scope="module")
def links(spark, data_dir):
    return tables.links(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_urls_per_host(links):
    got = approx.approx_distinct_urls_per_host(links)
    exact = (
        links.select(url_host(F.col("url")).alias("primary_link"), "url")
        .where(F.col("primary_link").isNotNull())
        .groupBy("primary_link")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("url").alias("d"))
    )
    rows = got.join(exact, "primary_link").collect()
    assert len(rows) == exact.count() == got.count()
    within5 = 0
    for r in rows:
        assert r["links"] == r["n"]
        err = abs(r["distinct_urls"] - r["d"]) / r["d"]
        if r["d"] <= 100:
            assert r["distinct_urls"] == r["d"]
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(rows)


def test_distinct_per_day(links):
    got = {r["day"]: r for r in approx.approx_distinct_urls_per_day(links).collect()}
    exact = links.where(F.col("crawled_at").isNotNull()).groupBy(F.to_date("crawled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("u"), F.count_distinct(url_host(F.col("url"))).alias("h")
    ).collect()
    assert len(got) == len(exact)
    for e in exact:
        g = got[e["day"]]
        assert g["rows"] == e["rows"]
        assert abs(g["distinct_urls"] - e["u"]) <= 0.02 * e["u"]
        assert abs(g["distinct_hosts"] - e["h"]) <= 0.02 * e["h"]


def test_quantiles_rank_error(links):
    counts = sorted(
        r[0] for r in links.select(url_host(F.col("url")).alias("h")).where(F.col("h").isNotNull())
        .groupBy("h").count().select("count").collect()
    )
    n = len(counts)
    for r in approx.host_frequency_quantiles(links).collect():
        assert r["hosts"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_heavy_hitters(links):
    hosts = [r[0] for r in links.select(url_host(F.col("url"))).collect()]
    n = len(hosts)
    exact = Counter(h for h in hosts if h is not None)
    got = {r["primary_link"]: r for r in approx.heavy_hitter_hosts(links).collect()}
    for h, c in exact.items():
        if c >= 0.01 * n:
            assert h in got
        if c < 0.009 * n:
            assert h not in got
    for h, r in got.items():
        assert abs(r["links"] - exact[h]) <= 0.001 * n
        assert abs(r["share"] - 100.0 * r["links"] / n) < 1e-9


def test_heavy_hitters_with_tiny_summaries(spark):
    # made-up skewed links: one host takes a third of all rows
    rows = [(i, f"https://hot.example/{i}" if i % 3 == 0 else f"https://h{i % 500}.example/") for i in range(6000)]
    df = spark.createDataFrame(rows, "id bigint, url string").repartition(6)
    got = {r["primary_link"]: r["links"] for r in approx.heavy_hitter_hosts(df, capacity=50).collect()}
    assert "hot.example" in got and abs(got["hot.example"] - 2000) <= 6000 / 51 * 6
