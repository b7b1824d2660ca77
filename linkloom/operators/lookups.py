"""Lookup tables turned into per-host dimensions: ad hosts, categories, TLD map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import host_tld, trim_whitespace, url_host


def ad_host_list(ad_lines: DataFrame, host_fn=None) -> DataFrame:
    """Distinct hosts of a hosts file: lines trimmed of white space, empty and
    '#' lines dropped, the second white-space separated token kept. Anything
    after it (a trailing comment) is ignored; case is kept. Output: ``host``."""
    line = trim_whitespace(F.col("line"))
    host = F.get(F.split(line, r"\s+"), 1)
    if host_fn is not None:
        host = host_fn(host)
    return (
        ad_lines.select(line.alias("line"))
        .where((F.col("line") != "") & ~F.col("line").startswith("#"))
        .select(host.alias("host"))
        .where(F.col("host").isNotNull())
        .distinct()
    )


def category_per_host(categories: DataFrame, host_fn=None) -> DataFrame:
    """One row per host of the labelled URL list: the row with the shortest URL,
    ties by URL then category ascending, NULL category last. Hosts from URLs
    without '://' are dropped; an empty host is kept.

    A min over a struct is aggregated on the map side before the shuffle,
    so a host with very many labelled URLs never gathers in one task.
    Output: ``primary_link, url, category``.
    """
    host = url_host(F.col("url"))
    if host_fn is not None:
        host = host_fn(host)
    best = F.min(
        F.struct(
            F.length("url").alias("len"),
            F.col("url").alias("url"),
            F.col("category").isNull().alias("no_category"),
            F.col("category").alias("category"),
        )
    )
    return (
        categories.select(host.alias("primary_link"), "url", "category")
        .where(F.col("primary_link").isNotNull())
        .groupBy("primary_link")
        .agg(best.alias("b"))
        .select("primary_link", F.col("b.url").alias("url"), F.col("b.category").alias("category"))
    )


def category_label_conflicts(categories: DataFrame) -> DataFrame:
    """Hosts whose labelled URLs carry two or more distinct categories, the
    sorted categories, the number of rows and the category the shortest-URL
    rule picks. Output: ``primary_link, categories, urls, chosen``."""
    host = url_host(F.col("url"))
    best = F.min(
        F.struct(
            F.length("url").alias("len"),
            F.col("url").alias("url"),
            F.col("category").isNull().alias("no_category"),
            F.col("category").alias("category"),
        )
    )
    return (
        categories.select(host.alias("primary_link"), "url", "category")
        .where(F.col("primary_link").isNotNull())
        .groupBy("primary_link")
        .agg(
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.count(F.lit(1)).alias("urls"),
            best.alias("b"),
        )
        .where(F.size("categories") >= 2)
        .select("primary_link", "categories", "urls", F.col("b.category").alias("chosen"))
    )


def tld_fan_out(tlds: DataFrame, host_counts: DataFrame) -> DataFrame:
    """TLDs mapped to two or more countries, with how many linked hosts and
    link rows they multiply. ``host_counts`` has ``primary_link, frequency``.
    Output: ``tld, countries, hosts, links``; empty when the mapping is unique."""
    fan = (
        tlds.groupBy("tld")
        .agg(F.array_sort(F.collect_set("country")).alias("countries"))
        .where(F.size("countries") >= 2)
    )
    hosts = (
        host_counts.where(F.col("primary_link").isNotNull())
        .select(host_tld("primary_link").alias("tld"), "frequency")
        .join(fan.select("tld"), "tld", "left_semi")
        .groupBy("tld")
        .agg(F.count(F.lit(1)).alias("hosts"), F.sum("frequency").alias("links"))
    )
    return fan.join(hosts, "tld", "left").select(
        "tld",
        "countries",
        F.coalesce("hosts", F.lit(0)).cast("bigint").alias("hosts"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
    )
