"""Operators over the link table ``id, url, crawled_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.config import stored
from linkloom.functions.urls import is_homepage, url_host, utc_day

MAX_URL_LENGTH = 500


def silver(links: DataFrame, allow_trailing_slash: bool = False) -> DataFrame:
    """Every link row with its host and homepage flag (NULL for URLs without '://')."""
    return links.select(
        "id",
        "url",
        "crawled_at",
        url_host(F.col("url")).alias("primary_link"),
        is_homepage(F.col("url"), allow_trailing_slash).alias("is_homepage"),
    )


def invalid_links(links: DataFrame, max_length: int = MAX_URL_LENGTH) -> DataFrame:
    """Rows that are not usable absolute links, with the first failing reason:
    'null_url', 'empty_url', 'no_scheme' (no lower-case http:// or https://),
    'empty_host' (nothing before the next '/' after the scheme), 'too_long'."""
    url = F.col("url")
    rest = F.when(url.startswith("https://"), url.substr(9, 1 << 30)).otherwise(url.substr(8, 1 << 30))
    reason = (
        F.when(url.isNull(), "null_url")
        .when(url == "", "empty_url")
        .when(~(url.startswith("http://") | url.startswith("https://")), "no_scheme")
        .when(F.substring_index(rest, "/", 1) == "", "empty_host")
        .when(F.length(url) > max_length, "too_long")
    )
    return links.select("id", "url", "crawled_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def links_per_day(links: DataFrame) -> DataFrame:
    """``day, rows, distinct_urls, distinct_hosts`` per UTC day; NULL times form a NULL day.

    Counted in steps, as a URL has one host: rows per URL, URLs per host, hosts per day.
    """
    per_url = links.groupBy(utc_day("crawled_at").alias("day"), "url").agg(F.count(F.lit(1)).alias("rows"))
    per_host = per_url.groupBy("day", url_host(F.col("url")).alias("host")).agg(
        F.sum("rows").alias("rows"), F.count("url").alias("urls")
    )
    return per_host.groupBy("day").agg(
        F.sum("rows").alias("rows"), F.sum("urls").alias("distinct_urls"), F.count("host").alias("distinct_hosts")
    )


def repeated_link_loads(links: DataFrame) -> DataFrame:
    """URLs loaded two or more times: ``url, loads, first_id, last_id, first_at, last_at``."""
    return (
        links.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("crawled_at").alias("first_at"),
            F.max("crawled_at").alias("last_at"),
        )
        .where(F.col("loads") >= 2)
    )


def homepage_share_by_host(links: DataFrame) -> DataFrame:
    """``primary_link, links, homepage_links, share`` per non-NULL host."""
    return (
        links.select(url_host(F.col("url")).alias("primary_link"), is_homepage(F.col("url")).alias("home"))
        .where(F.col("primary_link").isNotNull())
        .groupBy("primary_link")
        .agg(F.count(F.lit(1)).alias("links"), F.count_if(F.col("home")).alias("homepage_links"))
        .withColumn("share", F.col("homepage_links") * 100.0 / F.col("links"))
    )


def site_sections(links: DataFrame) -> DataFrame:
    """``primary_link, section, links, distinct_urls, share`` per host and first
    path segment, '' when the URL has none; ``share`` is the percentage of the
    host's rows.

    Rows are first counted per URL, which spreads a large host over all tasks
    and leaves one row per distinct URL to count.
    """
    host = url_host(F.col("url"))
    path = F.col("url").substr(F.instr("url", "://") + 3 + F.length(host), F.lit(1 << 30))
    per_url = links.where(host.isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    sections = stored(
        per_url.groupBy(host.alias("primary_link"), F.regexp_extract(path, "^/([^/?#]*)", 1).alias("section")).agg(
            F.sum("n").alias("links"), F.count(F.lit(1)).alias("distinct_urls")
        ),
        "site_sections",
    )
    totals = sections.groupBy("primary_link").agg(F.sum("links").alias("_all"))
    return sections.join(totals, "primary_link").select(
        "primary_link", "section", "links", "distinct_urls", (F.col("links") * 100.0 / F.col("_all")).alias("share")
    )


def top_hosts_by_links(links: DataFrame, k: int = 100) -> DataFrame:
    """The k hosts with most link rows: ``rank, primary_link, links, share``;
    share is of all rows, NULL hosts included. Per-host counts are stored once;
    the total is a scalar over them, not a second scan of the links."""
    counts = stored(
        links.groupBy(url_host(F.col("url")).alias("primary_link")).agg(F.count(F.lit(1)).alias("links")), "host_links"
    )
    total = counts.select(F.sum("links")).scalar()
    order = [F.col("links").desc(), F.col("primary_link").asc()]
    top = counts.where(F.col("primary_link").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "primary_link",
        "links",
        (F.col("links") * 100.0 / total).alias("share"),
    )


def late_link_rows(links: DataFrame) -> DataFrame:
    """Rows whose load time is earlier than that of some row with a smaller id:
    ``id, url, crawled_at, lateness_seconds``.

    A plain running max over all rows ordered by id would run in one task. The
    rows are range-partitioned by id instead, into blocks of about equal size
    however the ids are spread: each block's max load time is aggregated in parallel, a running max over the (few) block rows gives each
    block the max of all earlier blocks, and a running max within each block,
    partitioned by block, finishes the job.
    """
    ranged = links.select("id", "url", "crawled_at").repartitionByRange("id").withColumn("_block", F.spark_partition_id())
    with_block = stored(ranged, "links_by_id")

    block_max = with_block.groupBy("_block").agg(F.max("crawled_at").alias("_bmax"))
    carry = block_max.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    within = Window.partitionBy("_block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the range, so the broadcast stays small.
    prior = with_block.withColumn("_prior", F.max("crawled_at").over(within)).join(
        F.broadcast(carry), "_block", "left"
    )
    prior_max = F.greatest(F.col("_prior"), F.col("_carry"))
    lateness = (F.unix_micros(prior_max) - F.unix_micros(F.col("crawled_at"))) / F.lit(1_000_000.0)
    return (
        prior.withColumn("_pm", prior_max)
        .where(F.col("crawled_at").isNotNull() & (F.col("crawled_at") < F.col("_pm")))
        .select("id", "url", "crawled_at", lateness.alias("lateness_seconds"))
    )
