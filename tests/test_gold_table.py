"""Gold that grows batch by batch equals gold built at once."""

import os

import pytest
from pyspark.sql import functions as F

from linkloom.operators.gold import build_gold_from
from linkloom.plans import gold_table
from linkloom.plans.gold_table import GoldTable
from linkloom.plans.refresh import scheduled_refresh
from linkloom.sources import tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_every_batch_is_visible_whole_and_counts_once(spark, scratch, folder, monkeypatch):
    lookups, links = tables.Lookups(spark, folder), tables.links(spark, folder)
    batch = lambda n: links.where(F.pmod("id", F.lit(5)) == n)
    upto = lambda n: rows(build_gold_from(lookups, links.where(F.pmod("id", F.lit(5)) <= n)))
    table = GoldTable(spark, f"{scratch}/gold", lookups, merge_after=3)
    assert table.read().count() == 0
    table.add(batch(0), 0)
    assert rows(table.read()) == upto(0)
    table.add(batch(1), 1)
    table.add(batch(1), 1)

    def stop(*_):
        raise RuntimeError("made-up stop before the batch is closed")

    with monkeypatch.context() as patched:
        patched.setattr(gold_table.GoldTable, "_close", stop)
        with pytest.raises(RuntimeError):
            table.add(batch(2), 2)
    reader = GoldTable(spark, f"{scratch}/gold")
    assert rows(reader.read()) == upto(1)
    again = GoldTable(spark, f"{scratch}/gold", lookups, merge_after=3)
    again.add(batch(2), 2)  # the third batch: all are summed up
    assert os.path.isdir(f"{scratch}/gold/bases/number=2")
    again.add(batch(2), 2)
    assert rows(reader.read()) == upto(2)
    again.add(batch(3), 3)
    again.add(batch(4), 4)
    assert rows(reader.read()) == upto(4)


def test_refresh_from_new_links_equals_a_rebuild(spark, scratch, folder):
    lookups, records = tables.Lookups(spark, folder), tables.warc_records(spark, folder)
    first = sorted(r["path"] for r in records.select("path").distinct().collect())[::2]
    run = lambda held, state, rebuild: rows(
        scheduled_refresh(spark, held, tables.ledger(spark, folder), tables.links(spark, folder), lookups, f"{scratch}/{state}", rebuild)
    )
    run(records.where(F.col("path").isin(first)), "growing", False)
    grown = run(records, "growing", False)
    assert grown == run(records, "growing", False) == run(records, "rebuilt", True) and grown
