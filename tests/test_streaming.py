"""Streaming jobs end with the batch answer, whatever the batch boundaries, and replays add nothing.
Link rows here are made up for the test."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linkloom.operators.gold import host_frequency
from linkloom.streaming import jobs as S

T0 = datetime(2026, 9, 1)
ROWS = [
    (i, None if i % 17 == 0 else f"{'https' if i % 3 else 'http'}://h{i % 7}.example/{i % 5}",
     None if i % 23 == 0 else T0 + timedelta(minutes=37 * i) - (timedelta(hours=400 if i % 3 else 40) if i % 11 == 0 else timedelta(0)))
    for i in range(1, 400)
]


def _arrivals(spark, folder, files):
    df = spark.createDataFrame(ROWS, "id bigint, url string, crawled_at timestamp")
    df.repartitionByRange(files, "id").write.mode("overwrite").parquet(folder)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    for i, n in enumerate(names):
        os.utime(os.path.join(folder, n), (1_700_000_000 + i,) * 2)
    return df


@pytest.mark.parametrize("files,per_batch", [(1, 1), (5, 2), (8, 1)])
def test_running_counts_and_first_rows(spark, scratch, files, per_batch):
    batch = _arrivals(spark, f"{scratch}/in", files)
    S.host_frequency_stream(S.link_stream(spark, f"{scratch}/in", per_batch), f"{scratch}/c", f"{scratch}/cc")
    S.host_frequency_stream(S.link_stream(spark, f"{scratch}/in", per_batch), f"{scratch}/c", f"{scratch}/cc")
    got = sorted(map(tuple, S.read_host_frequency(spark, f"{scratch}/c").collect()), key=str)
    assert got == sorted(map(tuple, host_frequency(batch).collect()), key=str)

    S.first_url_loads_stream(S.link_stream(spark, f"{scratch}/in", per_batch), f"{scratch}/u", f"{scratch}/uc")
    first = {r["url"]: r["id"] for r in S.read_first_url_loads(spark, f"{scratch}/u").collect()}
    want = {}
    for i, u, _ in ROWS:
        if u is not None and u not in want:
            want[u] = i
    assert first == want
    log_rows = spark.read.parquet(f"{scratch}/u")
    assert log_rows.count() == log_rows.select("url").distinct().count()

    S.hourly_link_stream(S.link_stream(spark, f"{scratch}/in", per_batch), f"{scratch}/h", f"{scratch}/hc")
    hourly = {r["window_start"]: r["links"] for r in S.read_hourly_link_counts(spark, f"{scratch}/h").collect()}
    exact = {}
    for _, _, t in ROWS:
        if t is not None:
            k = t.replace(minute=0, second=0, microsecond=0)
            exact[k] = exact.get(k, 0) + 1
    assert hourly == exact


def test_replayed_batch_changes_nothing(spark, scratch):
    _arrivals(spark, f"{scratch}/in", 4)
    calls = []

    def flaky(df, batch_id):
        S._write_partition(df.groupBy("url").count(), f"{scratch}/out", batch_id)
        calls.append(batch_id)
        if batch_id == 1 and calls.count(1) == 1:
            raise RuntimeError("made-up failure after the write")

    with pytest.raises(Exception):
        S.run_until_caught_up(S.link_stream(spark, f"{scratch}/in", 1), flaky, f"{scratch}/ck")
    S.run_until_caught_up(S.link_stream(spark, f"{scratch}/in", 1), flaky, f"{scratch}/ck")
    assert calls.count(1) == 2
    total = spark.read.parquet(f"{scratch}/out").agg(F.sum("count")).first()[0]
    assert total == len(ROWS)


@pytest.mark.parametrize("files,per_batch", [(1, 1), (6, 2)])
def test_gold_merge_equals_batch_gold(spark, scratch, data_dir, files, per_batch):
    from linkloom.operators.gold import build_gold_from
    from linkloom.sources import tables

    lookups = tables.Lookups(spark, os.path.join(data_dir, "sf0.001"))
    batch = _arrivals(spark, f"{scratch}/in", files)
    run = lambda: S.gold_merge_stream(S.link_stream(spark, f"{scratch}/in", per_batch), lookups, f"{scratch}/g", f"{scratch}/gc")
    first = sorted(map(tuple, run().collect()), key=str)
    again = sorted(map(tuple, run().collect()), key=str)
    want = sorted(map(tuple, build_gold_from(lookups, batch).collect()), key=str)
    assert first == want == again and want
