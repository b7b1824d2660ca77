"""Domain metrics over the gold table.

Every metric counts gold rows (domains), never ``frequency``, unless it says
otherwise; a NULL country or category is a group of its own. All ties are
broken by country, then category, ascending with NULL last, so every run
returns the same rows.

The five report metrics all start from one aggregate of gold to
(country, category), which is tiny next to gold itself. The report stores
that aggregate once and derives every metric from it, so gold is scanned and
shuffled once however many metrics are stacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.config import stored
from linkloom.functions.urls import url_host, utc_day
from linkloom.operators.gold import HostLabeler


def country_category_counts(gold: DataFrame) -> DataFrame:
    """``country, category, domains, ad_domains, links`` per pair that occurs."""
    return gold.groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("domains"),
        F.count_if(F.col("is_ad")).alias("ad_domains"),
        F.sum("frequency").alias("links"),
    )


def domains_by_country(gold: DataFrame) -> DataFrame:
    """Metric 1: ``country, count``, largest first."""
    return (
        gold.groupBy("country")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("country").asc_nulls_last())
    )


def domains_by_category(gold: DataFrame) -> DataFrame:
    """Metric 2: ``category, count``, largest first."""
    return (
        gold.groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("category").asc_nulls_last())
    )


def top_category_by_country(gold: DataFrame) -> DataFrame:
    """Metric 3: each country's category with most rows, ties by category
    ascending with NULL last; a NULL category can win. ``country, category, count``."""
    pairs = gold.groupBy("country", "category").agg(F.count(F.lit(1)).alias("count"))
    best = F.min(
        F.struct(
            (-F.col("count")).alias("neg"),
            F.col("category").isNull().alias("null_cat"),
            F.col("category").alias("category"),
            F.col("count").alias("count"),
        )
    )
    return pairs.groupBy("country").agg(best.alias("b")).select(
        "country", F.col("b.category").alias("category"), F.col("b.count").alias("count")
    )


def ad_domains_by_country(gold: DataFrame) -> DataFrame:
    """Metric 4: ad rows per country; countries without ads are absent."""
    return (
        gold.where(F.col("is_ad"))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("country").asc_nulls_last())
    )


def ad_percentage_by_country(gold: DataFrame, null_country_as_zero: bool = False) -> DataFrame:
    """Metric 5: ``country, total_count, ad_count, ad_percentage``. The NULL
    country gets its true share; ``null_country_as_zero`` reports 0 ads for
    it instead, as a report that joins ad counts to totals on country (a join
    that never matches NULL) shows."""
    agg = gold.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(F.col("is_ad")).alias("ad_count")
    )
    if null_country_as_zero:
        agg = agg.withColumn("ad_count", F.when(F.col("country").isNull(), F.lit(0)).otherwise(F.col("ad_count")))
    return agg.withColumn("ad_percentage", F.col("ad_count") * 100.0 / F.col("total_count"))


def metrics_report(gold: DataFrame) -> DataFrame:
    """The five metrics stacked as ``metric, country, category, value``."""
    base = stored(country_category_counts(gold), "country_categories")
    by_country = base.groupBy("country").agg(
        F.sum("domains").alias("domains"), F.sum("ad_domains").alias("ad_domains")
    )
    by_category = base.groupBy("category").agg(F.sum("domains").alias("domains"))
    best = F.min(
        F.struct(
            (-F.col("domains")).alias("neg"),
            F.col("category").isNull().alias("null_cat"),
            F.col("category").alias("category"),
            F.col("domains").alias("domains"),
        )
    )
    top_cat = base.groupBy("country").agg(best.alias("b"))
    null_s = F.lit(None).cast("string")
    parts = [
        by_country.select(
            F.lit("domains_by_country").alias("metric"), "country", null_s.alias("category"),
            F.col("domains").cast("double").alias("value"),
        ),
        by_category.select(
            F.lit("domains_by_category").alias("metric"), null_s.alias("country"), "category",
            F.col("domains").cast("double").alias("value"),
        ),
        top_cat.select(
            F.lit("top_category_by_country").alias("metric"), "country",
            F.col("b.category").alias("category"), F.col("b.domains").cast("double").alias("value"),
        ),
        by_country.where(F.col("ad_domains") > 0).select(
            F.lit("ad_domains_by_country").alias("metric"), "country", null_s.alias("category"),
            F.col("ad_domains").cast("double").alias("value"),
        ),
        by_country.select(
            F.lit("ad_percentage_by_country").alias("metric"), "country", null_s.alias("category"),
            (F.col("ad_domains") * 100.0 / F.col("domains")).alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with ``rank`` 1..k. The sort and limit run
    as one bounded top-k; only the k survivors are numbered."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_countries(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with most domains: ``rank, country, count``."""
    counts = gold.groupBy("country").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("country").asc_nulls_last()]
    return _ranked(counts, order, k).select("rank", "country", "count")


def top_country_categories(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k largest per-country leading categories: ``rank, country, category, count``."""
    winners = top_category_by_country(gold)
    order = [F.col("count").desc(), F.col("country").asc_nulls_last(), F.col("category").asc_nulls_last()]
    return _ranked(winners, order, k).select("rank", "country", "category", "count")


def top_ad_countries(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with most ad domains and each one's share of those k:
    ``rank, country, count, share``."""
    counts = gold.where(F.col("is_ad")).groupBy("country").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("country").asc_nulls_last()]
    top = _ranked(counts, order, k)
    share = F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy(F.lit(1)))
    return top.select("rank", "country", "count", share.alias("share"))


def top_ad_percentage(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k highest ad percentages: ``rank, country, total_count, ad_count, ad_percentage``."""
    pct = ad_percentage_by_country(gold)
    order = [F.col("ad_percentage").desc(), F.col("country").asc_nulls_last()]
    return _ranked(pct, order, k).select("rank", "country", "total_count", "ad_count", "ad_percentage")


def top_hosts_per_country(gold: DataFrame, k: int = 10) -> DataFrame:
    """Per country the k gold rows with most links, ties by host ascending
    with NULL last. A row-number filter over a per-country window is planned
    as a group limit, which trims each task's rows before the shuffle, so a
    country holding many hosts never sends them all to one task."""
    w = Window.partitionBy("country").orderBy(F.col("frequency").desc(), F.col("primary_link").asc_nulls_last())
    return (
        gold.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "primary_link", "frequency", "category", "is_ad")
    )


def links_by_country(gold: DataFrame) -> DataFrame:
    """``country, hosts, links, ad_links, categorised_hosts``: countries weighed by links."""
    return gold.groupBy("country").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("frequency").cast("bigint").alias("links"),
        F.coalesce(F.sum(F.when(F.col("is_ad"), F.col("frequency"))), F.lit(0)).cast("bigint").alias("ad_links"),
        F.count("category").alias("categorised_hosts"),
    )


def category_mix_by_country(gold: DataFrame) -> DataFrame:
    """``country, category, domains, links, share``; share of the country's rows."""
    base = country_category_counts(gold)
    total = F.sum("domains").over(Window.partitionBy("country"))
    return base.select(
        "country",
        "category",
        "domains",
        F.col("links").cast("bigint").alias("links"),
        (F.col("domains") * 100.0 / total).alias("share"),
    )


def country_source_breakdown(gold_with_source: DataFrame) -> DataFrame:
    """``source, hosts, links``: how gold rows got their country."""
    return gold_with_source.groupBy(F.col("country_source").alias("source")).agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("frequency").cast("bigint").alias("links")
    )


def ad_list_conflicts(gold: DataFrame, ad_hosts: DataFrame) -> DataFrame:
    """Gold rows on the ad list that carry a category (so not flagged):
    ``primary_link, country, category, frequency``."""
    return (
        gold.where(F.col("category").isNotNull())
        .join(ad_hosts, gold["primary_link"] == ad_hosts["host"], "left_semi")
        .select("primary_link", "country", "category", "frequency")
    )


def scheme_counts_per_host(links: DataFrame) -> DataFrame:
    """``host, rows, http, https``: link rows per host (NULL host one group)
    and how many start with 'http://' and 'https://'."""
    return links.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("url").startswith("http://")).alias("http"),
        F.count_if(F.col("url").startswith("https://")).alias("https"),
    )


def scheme_share_by_country(links: DataFrame, gold: DataFrame) -> DataFrame:
    """Per country, incoming links by scheme: ``country, http_links, https_links, https_share``.

    Links are first counted per host and scheme, so the join to gold runs on
    host-level rows instead of every link.
    """
    per_host = scheme_counts_per_host(links).where(F.col("host").isNotNull())
    return scheme_share_from_counts(per_host, gold)


def scheme_share_from_counts(per_host: DataFrame, gold: DataFrame) -> DataFrame:
    """``scheme_share_by_country`` from per-host scheme counts."""
    joined = gold.select("primary_link", "country").join(
        per_host, gold["primary_link"] == per_host["host"], "inner"
    )
    agg = joined.groupBy("country").agg(
        F.sum("http").cast("bigint").alias("http_links"), F.sum("https").cast("bigint").alias("https_links")
    )
    total = F.col("http_links") + F.col("https_links")
    return agg.select(
        "country",
        "http_links",
        "https_links",
        F.when(total > 0, F.col("https_links") * 100.0 / total).alias("https_share"),
    )


SAMPLE_SCALE = 1 << 30


def sampled_country_metrics(gold: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Per country, domains and ad percentage estimated from a Bernoulli
    sample of gold rows: ``country, est_domains, est_ad_percentage``.

    A row is kept when a seeded hash of its key (host, country) falls below
    ``fraction``; that is a fixed coin per row, so a retried task or a rerun
    keeps exactly the same rows, unlike position-based sampling after a
    shuffle.
    """
    coin = F.pmod(F.xxhash64(F.lit(seed), "primary_link", "country"), F.lit(SAMPLE_SCALE))
    sample = gold.where(coin < F.lit(int(fraction * SAMPLE_SCALE)))
    return sample.groupBy("country").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_domains"),
        (F.count_if(F.col("is_ad")) * 100.0 / F.count(F.lit(1))).alias("est_ad_percentage"),
    )


def host_rank_report(ranks: DataFrame, gold: DataFrame, k: int = 10) -> DataFrame:
    """Per country the k hosts with the highest link-graph rank:
    ``country, position, host, rank, frequency, category, is_ad``.

    ``ranks`` (``host, rank``) comes from the crawl graph and ``gold`` from the
    link table; a ranked host without a gold row is kept with NULL labels and
    counts under the NULL country. Ties by host ascending.
    """
    joined = ranks.join(gold, ranks["host"] == gold["primary_link"], "left").select(
        "country", "host", "rank", "frequency", "category", "is_ad"
    )
    w = Window.partitionBy("country").orderBy(F.col("rank").desc(), F.col("host").asc())
    return (
        joined.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= k)
        .select("country", "position", "host", "rank", "frequency", "category", "is_ad")
    )


def country_metrics_history(links: DataFrame, labeler: HostLabeler) -> DataFrame:
    """Gold's metrics per country as they stood at the end of each UTC day with
    a load: ``day, country, domains, ad_domains, ad_percentage``.

    A host counts from the day of its first load on, so each host is labelled
    once and adds to one day; running sums over the days of a country do the
    rest. Rows without a load time are left out.
    """
    loads = stored(
        links.where(F.col("crawled_at").isNotNull())
        .groupBy(url_host(F.col("url")).alias("primary_link"), utc_day("crawled_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("frequency")),
        "host_loads_per_day",
    )
    hosts = loads.groupBy("primary_link").agg(F.sum("frequency").alias("frequency"), F.min("day").alias("day"))
    added = (
        labeler.label(hosts, carry=("day",))
        .groupBy("country", "day")
        .agg(F.count(F.lit(1)).alias("domains"), F.count_if("is_ad").alias("ad_domains"))
    )
    # Days are numbered, so that a country's figures can be repeated on the days it gained nothing.
    days = loads.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("n"))
    last = days.select(F.max("n")).scalar()
    by_day = Window.partitionBy("country").orderBy("n")
    standing = added.join(days, "day").select(
        "country",
        F.sum("domains").over(by_day).alias("domains"),
        F.sum("ad_domains").over(by_day).alias("ad_domains"),
        F.sequence("n", F.coalesce(F.lead("n").over(by_day) - 1, last)).alias("on_days"),
    )
    return standing.withColumn("n", F.explode("on_days")).join(days, "n").select(
        "day", "country", "domains", "ad_domains", (F.col("ad_domains") * 100.0 / F.col("domains")).alias("ad_percentage")
    )
