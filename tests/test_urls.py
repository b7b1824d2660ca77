"""Host, homepage, TLD, normalisation and address rules on hand-picked URLs."""

import pytest
from pyspark.sql import functions as F

from linkloom.functions.urls import host_tld, ipv4_text, ipv4_value, is_homepage, normalize_host, url_host

CASES = [
    ("https://a.com", "a.com", True, ".com"),
    ("https://a.com/", "a.com", False, ".com"),
    ("https://a.com?x=1", "a.com?x=1", True, ".com?x=1"),
    ("https://a.de#top", "a.de#top", True, ".de#top"),
    ("https://A.DE/x", "A.DE", False, ".DE"),
    ("http://a.de:8080/x", "a.de:8080", False, ".de:8080"),
    ("http://u:p@a.de/x", "u:p@a.de", False, ".de"),
    ("https://a.com?u=http://b.org/x", "a.com?u=http", True, ".com?u=http"),
    ("https://a.co.uk/x y", "a.co.uk", False, ".uk"),
    ("https://a.de./", "a.de.", False, "."),
    ("http://10.0.0.1/x", "10.0.0.1", False, ".1"),
    ("http://", "", True, "."),
    ("no-scheme.example/x", None, None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def url_rows(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "url string")
    h = url_host(F.col("url"))
    return df.select("url", h.alias("h"), is_homepage(F.col("url")).alias("home"), host_tld(h).alias("tld")).collect()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_url_parts(url_rows, i):
    url, host, home, tld = CASES[i]
    row = [r for r in url_rows if r["url"] == url][0]
    assert (row["h"], row["home"], row["tld"]) == (host, home, tld)


def test_normalize_host(spark):
    rows = spark.createDataFrame(
        [("A.DE:8080",), ("u:p@a.de",), ("a.de.",), ("a.de?x=1",), ("a.de#f",), ("",), ("x@y@Z.COM.:443",)], "h string"
    ).select(normalize_host(F.col("h")).alias("n")).collect()
    assert [r["n"] for r in rows] == ["a.de", "a.de", "a.de", "a.de", "a.de", "", "z.com"]


def test_ipv4_rules(spark):
    cases = [("1.2.3.4", 16909060), (" 10.0.0.1 ", 167772161), ("1.2.3", None), ("1.2.3.256", None),
             ("::1", None), (None, None), ("255.255.255.255", 4294967295), ("01.2.3.4", 16909060)]
    df = spark.createDataFrame(cases, "ip string, want bigint")
    got = df.select("want", ipv4_value(F.col("ip")).alias("v"), ipv4_text(ipv4_value(F.col("ip"))).alias("t")).collect()
    for r in got:
        assert r["v"] == r["want"]
    assert [r["t"] for r in got][:2] == ["1.2.3.4", "10.0.0.1"]
