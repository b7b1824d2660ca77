"""Named analyses over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``crawled_links``, ``warc_records``, lookups, ...) and returns a DataFrame.
Functions that must store tables on the way (silver, gold, quarantine,
ledger) write them to a fresh folder under the session's shared checkpoint
location.
"""

from __future__ import annotations

import logging
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.config import lasting_dir, run_dir, stored
from linkloom.functions.urls import ipv4_text, normalize_host, url_host, utc_day
from linkloom.operators import approx, domains, flows, geo, graph, links as link_ops, lookups as lookup_ops, metrics, pages, quality, site_topics
from linkloom.operators.gold import HostLabeler, build_gold_from, host_countries, host_frequency, label_hosts
from linkloom.plans.host_answers import HostAnswers
from linkloom.plans.refresh import scheduled_refresh_from_tables
from linkloom.sources import tables
from linkloom.sources.countries import default_tld_mapping

log = logging.getLogger(__name__)

DEFAULT_SEED_HOST = "www.brevantu-hub.com"


def _lookups(spark, tables_dir):
    return tables.Lookups(spark, tables_dir)


def _gold(spark, tables_dir, **kw) -> DataFrame:
    return build_gold_from(_lookups(spark, tables_dir), tables.links(spark, tables_dir), **kw)


def _ad_hosts(spark, tables_dir):
    return lookup_ops.ad_host_list(_lookups(spark, tables_dir).ad_lines)


def _link_hosts(spark, tables_dir):
    return (
        tables.links(spark, tables_dir)
        .select(url_host(F.col("url")).alias("primary_link"))
        .where(F.col("primary_link").isNotNull())
        .distinct()
    )


# --- lookups and labelling -------------------------------------------------


def country_by_tld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked host with the country of its TLD, one row per mapping row."""
    hosts = _link_hosts(spark, tables_dir)
    return geo.country_by_tld(hosts, _lookups(spark, tables_dir).tlds).select(
        "primary_link", "tld", F.col("tld_country").alias("country")
    )


def host_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked host with its lowest valid address, or NULL."""
    return geo.host_ip(_link_hosts(spark, tables_dir), _lookups(spark, tables_dir).dns)


def ip_country_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid address of the DNS snapshot with its range's country code."""
    lk = _lookups(spark, tables_dir)
    return geo.ip_country_code(lk.dns, lk.ip_ranges)


def category_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One category per labelled host, from its shortest labelled URL."""
    return lookup_ops.category_per_host(_lookups(spark, tables_dir).categories)


def ad_host_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct hosts of the ad hosts file."""
    return _ad_hosts(spark, tables_dir)


def category_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose labelled URLs disagree on the category."""
    return lookup_ops.category_label_conflicts(_lookups(spark, tables_dir).categories)


def tld_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TLDs mapped to several countries and the linked hosts they multiply."""
    counts = host_frequency(tables.links(spark, tables_dir))
    return lookup_ops.tld_fan_out(_lookups(spark, tables_dir).tlds, counts)


def dns_answer_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host of the DNS snapshot: valid, malformed, empty and repeated answers."""
    return quality.dns_answer_validation(_lookups(spark, tables_dir).dns)


def _hosts_without_country(spark, tables_dir):
    """Linked hosts whose top-level domain has no country: ``host``."""
    hosts = geo.country_by_tld(_link_hosts(spark, tables_dir), _lookups(spark, tables_dir).tlds)
    return hosts.where(F.col("tld_country").isNull()).select(F.col("primary_link").alias("host"))


def resolve_hosts(spark: SparkSession, tables_dir: str, answers: str | None = None) -> DataFrame:
    """Resolve hosts without a TLD country once and store the answers.

    ``answers`` is the folder of the answer table; by default each folder of
    tables has its own in the shared folder. Hosts are asked once for each DNS
    snapshot, so a second run over the same links resolves nothing and a newer
    snapshot brings newer answers. Returns the answers for the hosts of these
    links.
    """
    lk = _lookups(spark, tables_dir)
    if answers is None:
        answers = lasting_dir(spark, f"host_answers-{crc32(tables_dir.rstrip('/').encode()):08x}")
    hosts = _hosts_without_country(spark, tables_dir)
    snapshot = str(lk.dns.agg(F.max(F.unix_micros("resolved_at"))).first()[0] or 0).zfill(20)
    table = HostAnswers(spark, answers)
    table.refresh(hosts, lambda new: geo.resolve_hosts(new, lk.dns, lk.ip_ranges, lk.country_names), run=snapshot, since=snapshot)
    return table.current().join(hosts, "host", "left_semi").select("host", "ip", "country_code", "country", "error")


def refresh_host_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host addresses and countries after one lookup run for each day of the DNS snapshot."""
    lk = _lookups(spark, tables_dir)
    hosts = stored(_hosts_without_country(spark, tables_dir), "hosts_without_country")
    dns = stored(lk.dns.withColumn("day", utc_day("resolved_at")), "dns_by_day")
    table = HostAnswers(spark, f"{run_dir(spark, 'host_answers')}/answers")
    for day in sorted(r["day"] for r in dns.select("day").distinct().collect()):
        answers = dns.where(F.col("day") == day)
        table.refresh(hosts, lambda new: geo.resolve_hosts(new, answers, lk.ip_ranges, lk.country_names), run=str(day), since=str(day))
    return table.current().select(
        "host", "ip", "country_code", "country", F.to_date("answered_run").alias("answered_on"), "failed_runs"
    )


# --- gold and metrics ------------------------------------------------------


def host_profile_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold with normalised hosts, so spelling variants of one host count together."""
    return _gold(spark, tables_dir, normalize=True)


def top_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the most gold domains, ranked, ties by country."""
    return metrics.top_countries(_gold(spark, tables_dir), k)


def top_country_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest per-country leading categories, ranked."""
    return metrics.top_country_categories(_gold(spark, tables_dir), k)


def top_ad_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the most ad domains and each one's share of those k."""
    return metrics.top_ad_countries(_gold(spark, tables_dir), k)


def top_ad_percentage(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the highest share of ad domains among their domains."""
    return metrics.top_ad_percentage(_gold(spark, tables_dir), k)


def top_hosts_per_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per country, the k gold hosts with the most incoming links."""
    return metrics.top_hosts_per_country(_gold(spark, tables_dir), k)


def links_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: hosts, links, ad links and categorised hosts, weighing countries by links."""
    return metrics.links_by_country(_gold(spark, tables_dir))


def category_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full country by category table of domains, links and share within the country."""
    return metrics.category_mix_by_country(_gold(spark, tables_dir))


def country_source_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How gold hosts got their country: TLD, geolocation, Unknown or none."""
    return metrics.country_source_breakdown(_gold(spark, tables_dir, keep_source=True))


def ad_list_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold hosts on the ad list that carry a category, and so are not flagged as ads."""
    return metrics.ad_list_conflicts(_gold(spark, tables_dir), _ad_hosts(spark, tables_dir))


def scheme_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming http and https links per country; the link table is aggregated once."""
    per_host = stored(metrics.scheme_counts_per_host(tables.links(spark, tables_dir)), "scheme_counts")
    lk = _lookups(spark, tables_dir)
    gold = label_hosts(
        per_host.select(F.col("host").alias("primary_link"), F.col("rows").alias("frequency")),
        lk.tlds, lk.dns, lk.ip_ranges, lk.country_names, lk.categories, lk.ad_lines,
    )
    return metrics.scheme_share_from_counts(per_host.where(F.col("host").isNotNull()), gold)


def sampled_country_metrics(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Domains and ad percentage per country estimated from a seeded sample of gold rows."""
    return metrics.sampled_country_metrics(_gold(spark, tables_dir), fraction)


def listed_ad_hosts_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed ad host that the link table points at: links, and whether it is categorised."""
    lk = _lookups(spark, tables_dir)
    return quality.listed_ad_hosts_seen(_ad_hosts(spark, tables_dir), tables.links(spark, tables_dir), lk.categories)


# --- link table ------------------------------------------------------------


def link_table_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that are not usable absolute links, with the reason; written to a quarantine table."""
    out = run_dir(spark, "link_quarantine")
    link_ops.invalid_links(tables.links(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.schema("id bigint, url string, crawled_at timestamp, reason string").parquet(out)


def links_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of load time: rows, distinct URLs and distinct hosts."""
    return link_ops.links_per_day(tables.links(spark, tables_dir))


def late_link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows loaded earlier than some row with a smaller id, and by how much."""
    return link_ops.late_link_rows(tables.links(spark, tables_dir))


def repeated_link_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that reruns loaded more than once, with first and last id and load time."""
    return link_ops.repeated_link_loads(tables.links(spark, tables_dir))


def homepage_share_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: links, links to its homepage, and the homepage share."""
    return link_ops.homepage_share_by_host(tables.links(spark, tables_dir))


def top_hosts_by_links(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k hosts receiving the most links, with their share of all link rows."""
    return link_ops.top_hosts_by_links(tables.links(spark, tables_dir), k)


def approx_distinct_urls_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: exact link rows and a sketched count of distinct URLs."""
    return approx.approx_distinct_urls_per_host(tables.links(spark, tables_dir))


def approx_distinct_urls_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact rows and sketched distinct URLs and hosts."""
    return approx.approx_distinct_urls_per_day(tables.links(spark, tables_dir))


def approx_host_frequency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles (50, 90, 99, 99.9) of links per host."""
    return approx.host_frequency_quantiles(tables.links(spark, tables_dir))


def approx_heavy_hitter_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with at least 1% of all link rows, found with bounded-memory summaries."""
    return approx.heavy_hitter_hosts(tables.links(spark, tables_dir))


# --- archive records -------------------------------------------------------


def anchor_hrefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor href of every crawled HTML page, in page order, before filtering."""
    return pages.anchor_rows(tables.warc_records(spark, tables_dir))


def cross_host_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page links whose host differs from the page's own host."""
    return pages.cross_host_links(tables.warc_records(spark, tables_dir))


def first_linking_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the links of each file's first response page that has any."""
    return pages.first_linking_response(tables.warc_records(spark, tables_dir))


def page_outlink_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response page: distinct absolute links and how many leave its host."""
    return pages.page_outlink_counts(tables.warc_records(spark, tables_dir))


def archive_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: records, responses, linking pages, links and rejected links."""
    return pages.archive_link_counts(tables.warc_records(spark, tables_dir))


def segment_link_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl segment: files, pages, links and distinct linked hosts."""
    return pages.segment_link_summary(tables.warc_records(spark, tables_dir))


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per segment, type, HTTP status and media type, with payload bytes."""
    return pages.response_status_summary(tables.warc_records(spark, tables_dir))


def host_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host-to-host graph of page links: links and pages per host pair."""
    return graph.host_link_graph(tables.warc_records(spark, tables_dir))


def _stored_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host graph, parsed once and stored for the iterative jobs."""
    return stored(graph.host_link_graph(tables.warc_records(spark, tables_dir)), "host_graph")


def host_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every host in the crawled host graph."""
    return graph.pagerank(_stored_graph(spark, tables_dir))


def host_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of the host graph with links taken as undirected."""
    return graph.connected_components(_stored_graph(spark, tables_dir))


def hosts_reachable_from(spark: SparkSession, tables_dir: str, seed: str = DEFAULT_SEED_HOST) -> DataFrame:
    """Hosts reachable from a seed host along links, with the number of hops."""
    return graph.reachable_hosts(_stored_graph(spark, tables_dir), seed)


def rejected_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page links too long for the link table, with their page."""
    return pages.rejected_links(tables.warc_records(spark, tables_dir))


def host_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct neighbours and link counts into and out of each host of the crawl graph."""
    return graph.host_degrees(graph.host_link_graph(tables.warc_records(spark, tables_dir)))


def host_rank_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most central hosts of the crawl graph per country, with their gold labels."""
    ranks = graph.pagerank(_stored_graph(spark, tables_dir))
    return metrics.host_rank_report(ranks, _gold(spark, tables_dir), k)


def countries_of_linked_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw pages to linked domains per country, by TLD only."""
    links = pages.page_links(tables.warc_records(spark, tables_dir))
    hosts = links.select(url_host(F.col("url")).alias("primary_link")).where(
        F.col("primary_link").isNotNull()
    ).distinct()
    labelled = geo.country_by_tld(hosts, _lookups(spark, tables_dir).tlds)
    return labelled.groupBy(F.col("tld_country").alias("country")).agg(F.count(F.lit(1)).alias("domains"))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger link counts against the links the archive files actually contain."""
    totals = pages.file_link_totals(tables.warc_records(spark, tables_dir))
    return quality.ledger_reconciliation(tables.ledger(spark, tables_dir), totals)


# --- listings --------------------------------------------------------------


def segment_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl segment: listed, processed and pending archive files, and ledger links."""
    return quality.segment_progress(tables.crawl_listing(spark, tables_dir), tables.ledger(spark, tables_dir))


# --- model -----------------------------------------------------------------


def scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run: new archives in, silver and gold rebuilt, metrics out."""
    return scheduled_refresh_from_tables(spark, tables_dir, run_dir(spark, "scheduled_refresh"))


# --- single operators of the pipeline ----------------------------------------


def host_frequency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows per host (NULL host one group), before any labelling."""
    return host_frequency(tables.links(spark, tables_dir))


def domains_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold domains per country, largest first."""
    return metrics.domains_by_country(_gold(spark, tables_dir))


def domains_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold domains per category, largest first."""
    return metrics.domains_by_category(_gold(spark, tables_dir))


def ad_domains_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad domains per country, largest first; countries without ads are absent."""
    return metrics.ad_domains_by_country(_gold(spark, tables_dir))


def ad_percentage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: domains, ad domains and ad percentage."""
    return metrics.ad_percentage_by_country(_gold(spark, tables_dir))


def top_category_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's category with the most domains."""
    return metrics.top_category_by_country(_gold(spark, tables_dir))


def page_distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response page's distinct absolute links: ``path, record_index, url``."""
    return pages.page_links(tables.warc_records(spark, tables_dir)).select("path", "record_index", "url")


def country_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host with a valid DNS answer: lowest address, its range's code and the country name or 'Unknown'."""
    lk = _lookups(spark, tables_dir)
    return geo.geo_country(lk.dns, lk.ip_ranges, lk.country_names).select(
        "host", ipv4_text(F.col("ip_value")).alias("ip"), "country_code", F.col("geo_country").alias("country")
    )


# --- reports on growth, damage and where links lead --------------------------


def _edges_between_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.between_hosts(graph.host_link_graph(tables.warc_records(spark, tables_dir)))


def country_link_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which countries' sites link to which other countries' sites."""
    edges = stored(_edges_between_hosts(spark, tables_dir), "edges_between_hosts")
    countries = stored(host_countries(flows.edge_hosts(edges), _lookups(spark, tables_dir)), "host_countries")
    return flows.country_link_flows(edges, countries)


def site_ad_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each crawled site's outbound linking goes to ad hosts."""
    return flows.site_ad_links(
        _edges_between_hosts(spark, tables_dir), _ad_hosts(spark, tables_dir), category_per_host(spark, tables_dir)
    )


def country_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains and ad share per country as they stood at the end of each day of loads."""
    lk = _lookups(spark, tables_dir)
    labeler = HostLabeler(lk.tlds, lk.dns, lk.ip_ranges, lk.country_names, lk.categories, lk.ad_lines)
    return metrics.country_metrics_history(tables.links(spark, tables_dir), labeler)


def default_tld_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked hosts and links per top-level domain, with the country of the built-in table."""
    return geo.tld_countries_of_hosts(host_frequency(tables.links(spark, tables_dir)), default_tld_mapping(spark))


def link_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file and linked host: links too long for the link table, and their lengths."""
    return pages.rejected_link_lengths(tables.warc_records(spark, tables_dir))


def linked_page_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the crawl got for the pages that crawled pages link to, to find broken links."""
    return pages.linked_page_status(tables.warc_records(spark, tables_dir))


def segment_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl segment and day: pages fetched, and hosts first seen in the segment and the crawl."""
    return pages.segment_growth(tables.warc_records(spark, tables_dir))


def site_section_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked host and first path segment: links, distinct URLs and share of the host's links."""
    return link_ops.site_sections(tables.links(spark, tables_dir))


def registered_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked hosts merged into the domains they are registered under, with links and ad hosts."""
    lk = _lookups(spark, tables_dir)
    counts = stored(host_frequency(tables.links(spark, tables_dir), normalize_host), "host_counts")
    return domains.domain_totals(
        counts, tables.read_table(spark, tables_dir, "public_suffixes"),
        lookup_ops.ad_host_list(lk.ad_lines, normalize_host), lookup_ops.category_per_host(lk.categories, normalize_host),
    )


def anchor_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The texts that other sites use when they link to a host."""
    return pages.link_texts(tables.warc_records(spark, tables_dir))


def page_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which links each page gained or lost between fetches, and when."""
    return pages.page_link_changes(tables.warc_records(spark, tables_dir))


def site_categories_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of sites missing from the category list, learned from page texts of listed sites."""
    return site_topics.site_categories_from_text(tables.read_table(spark, tables_dir, "page_texts"), category_per_host(spark, tables_dir))
