"""Registered domains: the names that were registered below a public suffix such as ``co.uk``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import ipv4_value


def suffix_rules(lines: DataFrame) -> DataFrame:
    """``tail, rule, exception`` of a public suffix list with one raw ``line`` per row.

    ``rule`` holds the labels in lower case, ``exception`` marks rules that
    start with '!', and ``tail`` is the rule's text behind its last '*' label,
    by which hosts are matched.
    """
    text = F.lower(F.regexp_extract("line", r"^\S*", 0))
    rules = lines.select(text.alias("text")).where((F.col("text") != "") & ~F.col("text").startswith("//")).distinct()
    plain = F.regexp_replace("text", "^!", "")
    return rules.select(
        F.regexp_replace(plain, r"^(?:.*\.)?\*(?:\.|\z)", "").alias("tail"),
        F.split(plain, r"\.").alias("rule"),
        F.col("text").startswith("!").alias("exception"),
    )


def _last(labels: Column, n: Column) -> Column:
    """The last ``n`` labels, or all if there are fewer."""
    return F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n)


def registered_domains(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``host, domain`` for distinct, normalised ``host`` values other than NULL.

    A domain is the host's public suffix and the label before it; NULL when
    there is no such label or an empty one. An exception rule sets the suffix
    to the rule without its first label, else the longest matching rule
    counts, else the last label. IPv4 addresses are their own domain. Hosts
    meet the rules by equal text, one row per trailing part of the host.
    """
    labels = F.split("host", r"\.")
    parts = hosts.select("host", labels.alias("labels")).select("host", "labels", F.explode(F.sequence(F.lit(0), F.size("labels"))).alias("n"))
    tails = parts.select("host", "labels", F.array_join(_last(F.col("labels"), F.col("n")), ".").alias("tail"))
    own = F.zip_with("rule", _last(F.col("labels"), F.size("rule")), lambda rule, label: (rule == "*") | (rule == label))
    matches = (
        tails.join(suffix_rules(suffixes), "tail")
        .where((F.size("rule") <= F.size("labels")) & F.forall(own, lambda same: same))
        .groupBy(F.col("host").alias("matched"))
        .agg(
            F.max(F.when(F.col("exception"), F.size("rule") - 1)).alias("excepted"),
            F.max(F.when(~F.col("exception"), F.size("rule"))).alias("longest"),
        )
    )
    length = F.coalesce("excepted", "longest", F.lit(1))
    before = F.get(labels, F.size(labels) - length - 1)
    domain = F.when(ipv4_value("host").isNotNull(), F.col("host")).when(before != "", F.array_join(_last(labels, length + 1), "."))
    return hosts.join(matches, F.col("host") == F.col("matched"), "left").select("host", domain.alias("domain"))


def domain_totals(counts: DataFrame, suffixes: DataFrame, ad_hosts: DataFrame, categories: DataFrame) -> DataFrame:
    """``domain, hosts, links, ad_hosts``: the linked hosts merged by registered domain, NULL being a group.

    ``counts`` has ``primary_link, frequency``. An ad host is one of
    ``ad_hosts`` (``host``) to which ``categories`` (``primary_link,
    category``) gives no category.
    """
    labelled = categories.where("category is not null").select(F.col("primary_link").alias("host"))
    ads = ad_hosts.join(labelled, "host", "left_anti").select("host", F.lit(True).alias("ad"))
    counts = counts.withColumnRenamed("primary_link", "host")
    domains = registered_domains(counts.where("host is not null").select("host"), suffixes)
    return (
        counts.join(domains, "host", "left").join(ads, "host", "left")
        .groupBy("domain")
        .agg(F.count("host").alias("hosts"), F.sum("frequency").alias("links"), F.count("ad").alias("ad_hosts"))
    )
