"""Physical plans keep the properties the jobs rely on at scale."""

import io
import os
from contextlib import redirect_stdout

from linkloom.operators import geo, links as link_ops, metrics, pages
from linkloom.operators.gold import build_gold_from
from linkloom.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_gold_build_stays_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(build_gold_from(tables.Lookups(spark, folder), tables.links(spark, folder)))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "ReadSchema: struct<url:string>" in text


def test_range_lookup_is_an_equi_join(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lk = tables.Lookups(spark, folder)
    text = plan(geo.ip_country_code(lk.dns, lk.ip_ranges))
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_top_k_is_bounded(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    gold = build_gold_from(tables.Lookups(spark, folder), tables.links(spark, folder))
    assert "TakeOrderedAndProject" in plan(metrics.top_countries(gold))
    assert "WindowGroupLimit" in plan(metrics.top_hosts_per_country(gold))


def test_late_rows_window_is_partitioned(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(link_ops.late_link_rows(tables.links(spark, folder)))
    assert "hashpartitioning(_block" in text


def test_stored_results_are_sized_by_bytes(spark):
    from linkloom.config import stored

    rows = spark.range(1000).repartition(40)
    assert stored(rows, "small").count() == 1000
    assert len(stored(rows.groupBy("id").count(), "small").inputFiles()) < 8


def test_rounds_leave_the_edges_where_they_are(spark):
    """With broadcasts off, joining ranks to the kept edges must shuffle the ranks alone."""
    from linkloom.operators.graph import _kept_by

    edges = spark.range(1000).selectExpr("cast(id % 50 as string) src", "cast(id as string) dst")
    ranks = spark.range(50).selectExpr("cast(id as string) src", "1.0d rank")
    kept = _kept_by(edges, "src")
    assert kept.count() == 1000
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = kept.join(ranks, "src")
        assert joined.count() == 1000
        text = plan(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        kept.unpersist()
    outside_cache = text.split("InMemoryRelation")[0]
    assert outside_cache.count("Exchange hashpartitioning") <= 1, text


def test_pages_are_parsed_once_for_their_links(spark, data_dir):
    records = tables.warc_records(spark, os.path.join(data_dir, "sf0.001"))
    for links in (pages.anchor_rows, pages.page_links, pages.cross_host_links, pages.linked_page_status, pages.rejected_links, pages.page_link_changes, pages.link_texts):
        out = io.StringIO()
        with redirect_stdout(out):
            links(records).explain()
        assert out.getvalue().count("ArrowEvalPython") == 1, links.__name__
