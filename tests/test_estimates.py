"""Sampling, resolution and the category model, checked without reference SQL."""

import os

import duckdb

from linkloom.operators import metrics
from linkloom.plans import queries, reference_sql
from linkloom.schemas import TABLES
from linkloom.sources import tables


def test_sampled_metrics_are_unbiased(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    gold = queries._gold(spark, folder).cache()
    exact = {r["country"]: r["count"] for r in gold.groupBy("country").count().collect()}
    big = [c for c, n in exact.items() if n >= 200]
    assert big
    for seed in (1, 2):
        est = {r["country"]: r for r in metrics.sampled_country_metrics(gold, 0.5, seed).collect()}
        for c in big:
            assert abs(est[c]["est_domains"] - exact[c]) <= 0.25 * exact[c]
    gold.unpersist()


def test_resolve_hosts_matches_snapshot_lookup(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r["host"]: r for r in queries.resolve_hosts(spark, folder).collect()}
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    hosts = con.execute(reference_sql.COUNTRY_BY_TLD + " ").fetchall()
    untagged = {h for h, _, c in hosts if c is None}
    assert set(got) == untagged
    ips = {h: ip for h, ip, _ in con.execute(reference_sql.HOST_IP).fetchall()}
    for h, r in got.items():
        assert r["ip"] == ips[h]
        assert (r["error"] is None) == (r["ip"] is not None)
        assert (r["country"] is None) == (r["ip"] is None)


def test_live_resolver_runs_once_per_host_and_records_errors(spark):
    from linkloom.operators.geo import resolve_hosts_with

    def fake_resolver(host):  # made up for the test: no network lookups
        if host.endswith(".bad"):
            raise OSError("no answer")
        return "10.0.0.1", "XA", "Atlantis"

    hosts = spark.createDataFrame([("a.example",), ("a.example",), ("b.bad",), (None,)], "host string")
    got = {r["host"]: r for r in resolve_hosts_with(hosts, fake_resolver, workers=2).collect()}
    assert set(got) == {"a.example", "b.bad"}
    assert (got["a.example"]["ip"], got["a.example"]["country"], got["a.example"]["error"]) == ("10.0.0.1", "Atlantis", None)
    assert got["b.bad"]["ip"] is None and "no answer" in got["b.bad"]["error"]
