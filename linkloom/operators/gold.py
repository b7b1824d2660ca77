"""The gold host table: one row per host and country, with link count,
category and advertising flag.

Links are counted per host first (a hash aggregate with map-side partial
counts, which also absorbs hosts that take a large share of all links), so
every lookup afterwards runs once per host instead of once per link. The
per-host lookups (category, ad list, address) are all keyed by host and join
without re-shuffling the counts; only the small TLD map is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import normalize_host, url_host
from linkloom.config import stored
from linkloom.operators.geo import country_by_tld, geo_country
from linkloom.operators.lookups import ad_host_list, category_per_host


def host_frequency(links: DataFrame, host_fn=None) -> DataFrame:
    """Link rows per host, repeats included; the NULL host is one group.
    Output: ``primary_link, frequency``."""
    host = url_host(F.col("url"))
    if host_fn is not None:
        host = host_fn(host)
    return links.groupBy(host.alias("primary_link")).agg(F.count(F.lit(1)).alias("frequency"))


class HostLabeler:
    """Per-host lookup dimensions, prepared once and applied to any host counts.

    Country: each TLD mapping row with the host's exact TLD gives one row;
    otherwise the country of the host's lowest valid address ('Unknown' when
    the address has no named country), NULL without an address. Category: that
    of the host's shortest labelled URL. is_ad: no category and the host is on
    the ad list exactly.

    With ``materialize`` the host-level dimensions are stored once
    so that repeated labelling, such as one call per streaming micro-batch,
    only joins against them.
    """

    def __init__(self, tlds, dns, ip_ranges, country_names, categories, ad_lines, host_fn=None,
                 materialize: bool = False):
        self.cats = category_per_host(categories, host_fn).select(F.col("primary_link").alias("_cat_host"), "category")
        self.ads = ad_host_list(ad_lines, host_fn).select(F.col("host").alias("_ad_host"))
        self.tlds = tlds
        self.geo = geo_country(dns, ip_ranges, country_names, host_fn).select(
            F.col("host").alias("_geo_host"), "geo_country"
        )
        if materialize:
            self.cats = stored(self.cats, "host_categories")
            self.ads = stored(self.ads, "ad_hosts")
            self.geo = stored(self.geo, "host_geo_countries")

    def label(self, host_counts: DataFrame, keep_source: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
        """``primary_link, country, frequency, category, is_ad`` (and
        ``country_source``: 'tld', 'geo', 'unknown' or 'none' on request),
        then the columns of ``host_counts`` named in ``carry``."""
        hosts = (
            host_counts.join(self.cats, host_counts["primary_link"] == self.cats["_cat_host"], "left")
            .join(self.ads, F.col("primary_link") == self.ads["_ad_host"], "left")
            .join(self.geo, F.col("primary_link") == self.geo["_geo_host"], "left")
        )
        labelled = country_by_tld(hosts, self.tlds)
        country = F.coalesce(F.col("tld_country"), F.col("geo_country"))
        is_ad = F.col("category").isNull() & F.col("_ad_host").isNotNull()
        cols = [
            F.col("primary_link"),
            country.alias("country"),
            F.col("frequency").cast("bigint").alias("frequency"),
            F.col("category"),
            is_ad.alias("is_ad"),
            *carry,
        ]
        if keep_source:
            cols.append(
                F.when(F.col("tld_country").isNotNull(), "tld")
                .when(F.col("geo_country") == "Unknown", "unknown")
                .when(F.col("geo_country").isNotNull(), "geo")
                .otherwise("none")
                .alias("country_source")
            )
        return labelled.select(*cols)


def label_hosts(
    host_counts: DataFrame,
    tlds: DataFrame,
    dns: DataFrame,
    ip_ranges: DataFrame,
    country_names: DataFrame,
    categories: DataFrame,
    ad_lines: DataFrame,
    host_fn=None,
    keep_source: bool = False,
) -> DataFrame:
    """Label per-host counts (``primary_link, frequency``) with country,
    category and ad flag; see ``HostLabeler``."""
    labeler = HostLabeler(tlds, dns, ip_ranges, country_names, categories, ad_lines, host_fn)
    return labeler.label(host_counts, keep_source)


def host_countries(hosts: DataFrame, lookups) -> DataFrame:
    """``primary_link, country`` of distinct hosts, by the same rule as gold:
    one row per mapping row of the host's TLD, else the country of its lowest
    valid address, else NULL."""
    geo = geo_country(lookups.dns, lookups.ip_ranges, lookups.country_names)
    located = hosts.join(geo, hosts["primary_link"] == geo["host"], "left")
    return country_by_tld(located, lookups.tlds).select(
        "primary_link", F.coalesce("tld_country", "geo_country").alias("country")
    )


def build_gold(
    links: DataFrame,
    tlds: DataFrame,
    dns: DataFrame,
    ip_ranges: DataFrame,
    country_names: DataFrame,
    categories: DataFrame,
    ad_lines: DataFrame,
    normalize: bool = False,
    keep_source: bool = False,
    allow_fan_out: bool = True,
) -> DataFrame:
    """Gold from the link table: ``primary_link, country, frequency, category, is_ad``.

    With ``normalize`` every host (from links, labelled URLs, ad lines and DNS
    answers) is lower-cased and stripped of user info, query, fragment, port
    and one trailing dot first, so variants of one host count together.
    A TLD mapped to several countries gives a host one row per country; with
    ``allow_fan_out=False`` such a mapping is refused instead.
    """
    if not allow_fan_out:
        repeated = [r["tld"] for r in tlds.groupBy("tld").agg(F.count_distinct("country").alias("n"))
                    .where(F.col("n") > 1).limit(20).collect()]
        if repeated:
            raise ValueError(f"TLD mapping repeats TLDs with different countries: {repeated}")
    host_fn = normalize_host if normalize else None
    counts = host_frequency(links, host_fn)
    return label_hosts(
        counts, tlds, dns, ip_ranges, country_names, categories, ad_lines, host_fn, keep_source
    )


def build_gold_from(lookups, links: DataFrame, normalize: bool = False, keep_source: bool = False) -> DataFrame:
    """``build_gold`` with the lookups taken from a ``Lookups`` reader."""
    return build_gold(
        links,
        lookups.tlds,
        lookups.dns,
        lookups.ip_ranges,
        lookups.country_names,
        lookups.categories,
        lookups.ad_lines,
        normalize=normalize,
        keep_source=keep_source,
    )
