"""Ingestion of archive folders over several runs. Archive content here is made up for the test."""

import gzip
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from linkloom.sources.registry import FileRegistry, with_link_ids

START = datetime(2026, 9, 1, tzinfo=timezone.utc)


def record(*links):
    body = "".join(f'<a href="https://{link}.example/">x</a>' for link in links).encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def drop(root, name, data):
    os.makedirs(f"{root}/warc/segment=5", exist_ok=True)
    with open(f"{root}/warc/segment=5/{name}", "wb") as f:
        f.write(data)


def urls(job):
    return sorted((r["path"].rsplit("/", 1)[-1], r["record_index"], r["url"].split("/")[2]) for r in job.link_rows().collect())


def test_numbers_follow_the_listing_and_stay(spark, scratch):
    names = [f"f{i:03}" for i in range(200)]
    table = lambda paths: spark.createDataFrame([(p,) for p in paths], "path string")
    registry = FileRegistry(spark, f"{scratch}/files")
    registry.add(table(reversed(names[50:])).repartition(7))
    registry.add(table(names + names))
    numbers = {r["path"]: r["file_no"] for r in registry.files().collect()}
    assert numbers == {p: i for i, p in enumerate(names[50:] + names[:50])}
    links = spark.range(3000).select(F.format_string("f%03d", F.col("id") % 200).alias("path"), (F.col("id") % 5).alias("record_index"), F.col("id").cast("string").alias("url"))
    first = with_link_ids(links, registry.files())
    assert first.select("id").distinct().count() == 3000
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, with_link_ids(links.repartition(3), registry.files()).collect()))
