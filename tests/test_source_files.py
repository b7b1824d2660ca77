"""Lookups and listings read from source files, and damaged archives. All input is made up for the test."""

import gzip
import os

from linkloom.operators.geo import resolve_hosts_with, tld_countries_of_hosts
from linkloom.sources import files
from linkloom.sources.countries import default_tld_mapping


def _write(folder, name, data):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_csv_values_come_back_unchanged(spark, scratch):
    text = (
        'tld,note,country\r\n'
        '".qa","x","Côte, ""Q"""\r\n'
        '".qb","a\\","  C:\\dir\\ "\r\n'
        '".qc","","two\nlines"\r\n'
        '".qd","y",""\r\n'
        ".qe,z,\r\n"
    )
    table = files.read_csv_columns(spark, _write(scratch, "tlds.csv", text.encode()), ["country", "tld"])
    assert table.columns == ["country", "tld"]
    assert {r["tld"]: r["country"] for r in table.collect()} == {
        ".qa": 'Côte, "Q"', ".qb": "  C:\\dir\\ ", ".qc": "two\nlines", ".qd": None, ".qe": None,
    }


def test_listing_is_read_from_a_gzipped_file(spark, scratch):
    lines = ["crawl-data/C/segments/1.40/warc/a.warc.gz", "crawl-data/C/segments/1.4/warc/b.warc.gz"]
    path = _write(scratch, "warc.paths.gz", gzip.compress("\n".join(lines).encode()))
    assert sorted(r["path"] for r in files.read_crawl_listing(spark, path).collect()) == sorted(lines)


def test_built_in_countries(spark):
    mapping = default_tld_mapping(spark)
    tlds = [r["tld"] for r in mapping.collect()]
    assert len(tlds) == len(set(tlds)) == 251
    hosts = spark.createDataFrame(
        [("a.de", 2), ("b.de", 3), ("c.DE", 1), ("d.uk", 1), ("e.eu", 1), ("", 1), (None, 9)],
        "primary_link string, frequency bigint",
    )
    got = {r["tld"]: (r["country_code"], r["hosts"], r["links"]) for r in tld_countries_of_hosts(hosts, mapping).collect()}
    assert got == {
        ".de": ("DE", 2, 5), ".DE": (None, 1, 1), ".uk": ("GB", 1, 1), ".eu": ("EU", 1, 1), ".": (None, 1, 1),
    }


def _record(body: bytes, http: str = "", kind: str = "response") -> bytes:
    block = f"HTTP/1.1 200 OK\r\ncontent-type: text/html; charset=undefined\r\n{http}\r\n".encode() + body
    return f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Date: soon\r\ncontent-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_a_hanging_lookup_does_not_hold_the_task(spark):
    import time

    def resolver(host):
        if host == "slow.example":
            time.sleep(60)
        if host == "bad.example":
            raise OSError("refused")
        return "192.0.2.1", "QQ", "Q"

    hosts = spark.createDataFrame([("slow.example",), ("bad.example",), ("ok.example",)], "host string").coalesce(1)
    began = time.monotonic()
    got = {r["host"]: (r["ip"], r["error"]) for r in resolve_hosts_with(hosts, resolver, timeout_s=0.5).collect()}
    assert time.monotonic() - began < 30
    assert got["ok.example"] == ("192.0.2.1", None)
    assert got["bad.example"] == (None, "OSError: refused")
    assert got["slow.example"][1].startswith("TimeoutError")
