"""Checks of the input tables: DNS answers, ledger, listing progress, ad list use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import file_name, ipv4_value, url_host
from linkloom.sources.listing import listed_archive_files


def dns_answer_validation(dns: DataFrame) -> DataFrame:
    """Per host: ``answers, valid, malformed, empty, repeated, distinct_valid``.

    A first aggregate to (host, ip, resolved_at) removes exact repeats; the
    second sums per host. ``repeated`` is answers minus distinct
    (ip, resolved_at) pairs.
    """
    pairs = dns.groupBy("host", "ip", "resolved_at").agg(F.count(F.lit(1)).alias("n"))
    value = ipv4_value(F.col("ip"))
    return pairs.groupBy("host").agg(
        F.sum("n").cast("bigint").alias("answers"),
        F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(F.sum(F.when(F.col("ip").isNotNull() & value.isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("malformed"),
        F.coalesce(F.sum(F.when(F.col("ip").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("empty"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.count_distinct(value).alias("distinct_valid"),
    )


def latest_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Per file name: ``file_name, entries, recorded``, the link count of the
    latest entry by ``processed_at`` (ties by larger ``batch_id``)."""
    latest = F.max(
        F.struct(F.col("processed_at").alias("t"), F.col("batch_id").alias("b"), F.col("n_links").alias("n"))
    )
    return (
        ledger.groupBy(file_name(F.col("path")).alias("file_name"))
        .agg(F.count(F.lit(1)).alias("entries"), latest.alias("l"))
        .select("file_name", "entries", F.col("l.n").alias("recorded"))
    )


def ledger_reconciliation(ledger: DataFrame, file_totals: DataFrame) -> DataFrame:
    """Ledger counts against the links the files hold: ``file_name, entries,
    recorded, actual, status`` ('missing', 'unrecorded', 'match', 'mismatch').
    ``file_totals`` has ``file_name, actual``."""
    entries = latest_ledger_entries(ledger)
    joined = entries.join(file_totals, "file_name", "left")
    status = (
        F.when(F.col("actual").isNull(), "missing")
        .when(F.col("recorded").isNull(), "unrecorded")
        .when(F.col("recorded") == F.col("actual"), "match")
        .otherwise("mismatch")
    )
    return joined.select("file_name", "entries", "recorded", "actual", status.alias("status"))


def segment_progress(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per segment of the listing: ``segment, listed, processed, pending,
    ledger_links`` (sum of each processed file's latest recorded link count)."""
    files = listed_archive_files(listing)
    entries = latest_ledger_entries(ledger).select("file_name", F.lit(True).alias("_done"), "recorded")
    joined = files.join(entries, "file_name", "left")
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_done").isNotNull()).alias("processed"),
        F.sum("recorded").cast("bigint").alias("ledger_links"),
    )
    return agg.select(
        "segment", "listed", "processed", (F.col("listed") - F.col("processed")).alias("pending"), "ledger_links"
    )


def listed_ad_hosts_seen(ad_hosts: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Listed ad hosts that the link table points at: ``host, links, categorised``.

    Links are counted per host before the join, so the ad list meets one row
    per host rather than every link.
    """
    per_host = (
        links.select(url_host(F.col("url")).alias("host"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    labelled = (
        categories.where(F.col("category").isNotNull())
        .select(url_host(F.col("url")).alias("host"))
        .where(F.col("host").isNotNull())
        .distinct()
        .withColumn("categorised", F.lit(True))
    )
    return (
        ad_hosts.join(per_host, "host")
        .join(labelled, "host", "left")
        .select("host", "links", F.coalesce("categorised", F.lit(False)).alias("categorised"))
    )
