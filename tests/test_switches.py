"""Both sides of each behaviour switch. Rows here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from linkloom.functions.urls import is_homepage
from linkloom.operators import metrics
from linkloom.operators.gold import build_gold
from linkloom.operators.pages import page_links
from linkloom.schemas import WARC_RECORDS


def test_trailing_slash_switch(spark):
    df = spark.createDataFrame([("https://a.com/",), ("https://a.com",), ("https://a.com/x/",), ("x",)], "url string")
    strict = [r[0] for r in df.select(is_homepage(F.col("url"))).collect()]
    loose = [r[0] for r in df.select(is_homepage(F.col("url"), allow_trailing_slash=True)).collect()]
    assert strict == [False, True, False, None]
    assert loose == [True, True, False, None]


def test_null_country_switch(spark):
    gold = spark.createDataFrame(
        [("a", None, 1, None, True), ("b", None, 1, None, False), ("c", "X", 1, None, True)],
        "primary_link string, country string, frequency bigint, category string, is_ad boolean",
    )
    true_share = {r["country"]: r["ad_percentage"] for r in metrics.ad_percentage_by_country(gold).collect()}
    zeroed = {r["country"]: r["ad_percentage"] for r in metrics.ad_percentage_by_country(gold, True).collect()}
    assert true_share == {None: 50.0, "X": 100.0}
    assert zeroed == {None: 0.0, "X": 100.0}


def test_fan_out_switch(spark):
    links = spark.createDataFrame([(1, "https://a.nl/", None)], "id bigint, url string, crawled_at timestamp")
    tlds = spark.createDataFrame([("Netherlands", ".nl"), ("Bonaire", ".nl")], "country string, tld string")
    def empty(schema):
        return spark.createDataFrame([], schema)

    args = (links, tlds, empty("host string, ip string, resolved_at timestamp"),
            empty("ip_lo bigint, ip_hi bigint, country_code string"), empty("country_code string, country string"),
            empty("url string, category string"), empty("line string"))
    assert sorted(r["country"] for r in build_gold(*args).collect()) == ["Bonaire", "Netherlands"]
    with pytest.raises(ValueError):
        build_gold(*args, allow_fan_out=False)


def test_same_host_switch(spark):
    page = b'<a href="https://p.example/x">self</a><a href="https://q.example/">other</a>'
    rec = spark.createDataFrame([("f", "1", 0, "response", "https://p.example/", None, "text/html", 200, page)], WARC_RECORDS)
    assert sorted(r["url"] for r in page_links(rec).collect()) == ["https://p.example/x", "https://q.example/"]
    assert [r["url"] for r in page_links(rec, exclude_same_host=True).collect()] == ["https://q.example/"]


def test_settings_grow_with_input():
    from linkloom.config import settings_for_input

    small = settings_for_input(10 << 20, cores=8)
    big = settings_for_input(100 * (1 << 40), cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_wait_for_input_times_out_and_returns(spark, scratch):
    import os

    from linkloom.plans.refresh import wait_for_files

    with pytest.raises(TimeoutError):
        wait_for_files(spark, f"{scratch}/not-there", timeout_s=0.5, poll_s=0.1)
    os.makedirs(f"{scratch}/here", exist_ok=True)
    with open(f"{scratch}/here/part.bin", "wb") as f:
        f.write(b"x")
    wait_for_files(spark, f"{scratch}/here", timeout_s=5, poll_s=0.1)
