"""Approximate answers over the link table, each in bounded memory per group.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): map tasks
build partial sketches and only sketches cross the shuffle, so a host with a
huge number of URLs costs one fixed-size sketch, not a set of its URLs. At
small cardinalities the sketch keeps exact coupons, so small counts come out
exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import url_host, utc_day


def _hll_count(col, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_urls_per_host(links: DataFrame, lg_k: int = 14) -> DataFrame:
    """``primary_link, links, distinct_urls`` per non-NULL host; exact row
    count, sketched distinct URL count (about 0.8% standard error at lg_k 14)."""
    return (
        links.select(url_host(F.col("url")).alias("primary_link"), "url")
        .where(F.col("primary_link").isNotNull())
        .groupBy("primary_link")
        .agg(F.count(F.lit(1)).alias("links"), _hll_count(F.col("url"), lg_k).alias("distinct_urls"))
    )


def approx_distinct_urls_per_day(links: DataFrame, lg_k: int = 16) -> DataFrame:
    """``day, rows, distinct_urls, distinct_hosts`` per UTC day, distinct
    figures sketched (about 0.4% standard error at lg_k 16)."""
    return (
        links.where(F.col("crawled_at").isNotNull())
        .select(utc_day("crawled_at").alias("day"), "url", url_host(F.col("url")).alias("host"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _hll_count(F.col("url"), lg_k).alias("distinct_urls"),
            _hll_count(F.col("host"), lg_k).alias("distinct_hosts"),
        )
    )


def host_frequency_quantiles(
    links: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """``q, value, hosts``: approximate percentiles of links per non-NULL host.
    ``percentile_approx`` keeps a bounded summary whose rank error is at most
    ``hosts / accuracy``."""
    counts = (
        links.select(url_host(F.col("url")).alias("h"))
        .where(F.col("h").isNotNull())
        .groupBy("h")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = counts.agg(
        F.percentile_approx("c", qs, accuracy).alias("values"), F.count(F.lit(1)).alias("hosts")
    )
    return summary.select(
        F.posexplode("values").alias("i", "value"), "hosts"
    ).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("bigint").alias("value"), "hosts"
    )


def heavy_hitter_hosts(
    links: DataFrame, min_share: float = 0.01, slack: float = 0.0005, capacity: int = 10_000
) -> DataFrame:
    """Hosts with at least ``min_share`` of all link rows: ``primary_link, links, share``.

    ``approx_top_k`` keeps a mergeable summary of at most ``capacity`` hosts
    per task, so one pass in bounded memory is enough. Its counts are off by a
    few rows in ``capacity``, so keeping those of at least ``min_share -
    slack`` returns every true heavy hitter.
    """
    most = int(1 / (min_share - slack))
    summary = links.select(url_host(F.col("url")).alias("host")).agg(
        F.expr(f"approx_top_k(host, {min(most + 1, capacity)}, {capacity})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    share = F.col("count") / F.col("total")
    return (
        summary.select("total", F.inline("top"))
        .where(F.col("item").isNotNull() & (share >= min_share - slack))
        .select(F.col("item").alias("primary_link"), F.col("count").alias("links"), (share * 100.0).alias("share"))
    )
