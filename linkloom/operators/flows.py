"""Where the crawled sites' links lead: to which countries, and to ad hosts.

All functions take the host graph (``src, dst, links``, see
``operators.graph``), which is far smaller than the links it sums up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def between_hosts(graph: DataFrame) -> DataFrame:
    """The graph's edges that join two different hosts."""
    return graph.where(F.col("src") != F.col("dst")).select("src", "dst", "links")


def edge_hosts(edges: DataFrame) -> DataFrame:
    """Every host at either end of an edge, once: ``primary_link``."""
    ends = F.explode(F.array("src", "dst")).alias("primary_link")
    return edges.select(ends).distinct()


def country_link_flows(edges: DataFrame, countries: DataFrame) -> DataFrame:
    """``src_country, dst_country, host_pairs, links, share``: links from the
    hosts of one country to those of another, NULL being a country of its own.

    ``countries`` (``primary_link, country``) may give a host several
    countries; its links then count in each. ``share`` is the percentage of
    all links counted for ``src_country``.
    """
    src = countries.select(F.col("primary_link").alias("src"), F.col("country").alias("src_country"))
    dst = countries.select(F.col("primary_link").alias("dst"), F.col("country").alias("dst_country"))
    flows = (
        edges.join(src, "src")
        .join(dst, "dst")
        .groupBy("src_country", "dst_country")
        .agg(F.count(F.lit(1)).alias("host_pairs"), F.sum("links").alias("links"))
    )
    # One row per pair of countries is left, so a window is small.
    total = F.sum("links").over(Window.partitionBy("src_country"))
    return flows.withColumn("share", F.col("links") * 100.0 / total)


def site_ad_links(edges: DataFrame, ad_hosts: DataFrame, categories: DataFrame) -> DataFrame:
    """``src, links, ad_links, ad_hosts, ad_share`` per linking host.

    An ad host is one of ``ad_hosts`` (``host``) to which ``categories``
    (``primary_link, category``) gives no category.
    """
    labelled = categories.where(F.col("category").isNotNull()).select(F.col("primary_link").alias("host"))
    ads = ad_hosts.join(labelled, "host", "left_anti").select(F.col("host").alias("dst"), F.lit(True).alias("ad"))
    return (
        edges.join(ads, "dst", "left")
        .groupBy("src")
        .agg(
            F.sum("links").alias("links"),
            F.coalesce(F.sum(F.when(F.col("ad"), F.col("links"))), F.lit(0)).cast("bigint").alias("ad_links"),
            F.count("ad").alias("ad_hosts"),
        )
        .withColumn("ad_share", F.col("ad_links") * 100.0 / F.col("links"))
    )
