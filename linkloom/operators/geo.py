"""Country lookups: by top-level domain, and by address for the other hosts.

Geolocation runs against snapshot tables (host to address, address range to
country code, code to name), so a rerun gives the same answer and each host
is looked up once per job rather than once per row.
"""

from __future__ import annotations

from threading import Thread
from time import monotonic

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import host_tld, ipv4_text, ipv4_value

# A range table grows by at most one bucket row per /16 block it covers; ranges
# never overlap, so the exploded table stays under 65,536 + ranges rows.
RANGE_BUCKET_SHIFT = 16


def country_by_tld(hosts: DataFrame, tlds: DataFrame, host_col: str = "primary_link") -> DataFrame:
    """Adds ``tld`` and ``tld_country``: one row per matching mapping row, or
    one row with NULL when no mapping row has the host's exact TLD."""
    mapping = tlds.select(F.col("tld").alias("_tld"), F.col("country").alias("tld_country"))
    with_tld = hosts.withColumn("tld", host_tld(F.col(host_col)))
    return with_tld.join(mapping, with_tld["tld"] == mapping["_tld"], "left").drop("_tld")


def tld_countries_of_hosts(host_counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per top-level domain of the counted hosts: ``tld, country_code, country,
    hosts, links``; NULL where ``mapping`` (``tld, country_code, country``, one
    row per TLD) does not hold it."""
    per_tld = (
        host_counts.where(F.col("primary_link").isNotNull())
        .groupBy(host_tld("primary_link").alias("tld"))
        .agg(F.count(F.lit(1)).alias("hosts"), F.sum("frequency").alias("links"))
    )
    return per_tld.join(mapping, "tld", "left").select("tld", "country_code", "country", "hosts", "links")


def valid_answers(dns: DataFrame, host_fn=None) -> DataFrame:
    """DNS rows whose trimmed address is valid dotted IPv4: ``host, ip_value``."""
    host = F.col("host") if host_fn is None else host_fn(F.col("host"))
    return dns.select(host.alias("host"), ipv4_value(F.col("ip")).alias("ip_value")).where(
        F.col("ip_value").isNotNull()
    )


def lowest_address(dns: DataFrame, host_fn=None) -> DataFrame:
    """One address per host, the numerically lowest valid one: ``host, ip_value``."""
    return valid_answers(dns, host_fn).groupBy("host").agg(F.min("ip_value").alias("ip_value"))


def host_ip(hosts: DataFrame, dns: DataFrame) -> DataFrame:
    """Each host with its lowest valid address, or NULL: ``primary_link, ip, ip_value``."""
    best = lowest_address(dns)
    return (
        hosts.join(best, hosts["primary_link"] == best["host"], "left")
        .select("primary_link", ipv4_text(F.col("ip_value")).alias("ip"), "ip_value")
    )


def range_buckets(ranges: DataFrame) -> DataFrame:
    """Each range once per /16 block it touches, so a point lookup becomes an
    equi-join on the block plus a ``between`` check instead of a nested loop."""
    shift = RANGE_BUCKET_SHIFT
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_lo", shift), F.shiftright("ip_hi", shift))).alias("_bucket"),
        F.col("ip_lo").alias("_lo"),
        F.col("ip_hi").alias("_hi"),
        F.col("country_code"),
    )


def country_code_of(addresses: DataFrame, ranges: DataFrame, value_col: str = "ip_value") -> DataFrame:
    """Adds ``country_code``: that of the range holding the address (bounds
    inclusive), NULL when it falls in a gap. Ranges must not overlap."""
    buckets = range_buckets(ranges)
    left = addresses.withColumn("_b", F.shiftright(F.col(value_col), RANGE_BUCKET_SHIFT))
    cond = (
        (left["_b"] == buckets["_bucket"])
        & (left[value_col] >= buckets["_lo"])
        & (left[value_col] <= buckets["_hi"])
    )
    return left.join(buckets, cond, "left").drop("_b", "_bucket", "_lo", "_hi")


def ip_country_code(dns: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every distinct valid address of the DNS snapshot with its range's
    country code: ``ip, ip_value, country_code``."""
    values = valid_answers(dns).select("ip_value").distinct()
    return country_code_of(values, ranges).select(
        ipv4_text(F.col("ip_value")).alias("ip"), "ip_value", "country_code"
    )


def geo_country(dns: DataFrame, ranges: DataFrame, names: DataFrame, host_fn=None) -> DataFrame:
    """Per host with a valid address: the lowest address, its country code and
    the country's name, 'Unknown' when the code has no name (or no range).
    Output: ``host, ip_value, country_code, geo_country``."""
    coded = country_code_of(lowest_address(dns, host_fn), ranges)
    name_map = names.select(F.col("country_code").alias("_code"), F.col("country").alias("_name"))
    return coded.join(name_map, coded["country_code"] == name_map["_code"], "left").select(
        "host",
        "ip_value",
        "country_code",
        F.coalesce(F.col("_name"), F.lit("Unknown")).alias("geo_country"),
    )


def resolve_hosts(hosts: DataFrame, dns: DataFrame, ranges: DataFrame, names: DataFrame) -> DataFrame:
    """Answer each host once from the snapshot resolver.

    ``hosts`` has one column ``host``. Output: ``host, ip, country_code,
    country, error``; ``error`` explains a host without a usable address.
    """
    geo = geo_country(dns, ranges, names)
    seen = dns.select("host").distinct().withColumn("_listed", F.lit(True))
    joined = hosts.join(geo, "host", "left").join(seen, "host", "left")
    return joined.select(
        "host",
        ipv4_text(F.col("ip_value")).alias("ip"),
        "country_code",
        F.when(F.col("ip_value").isNotNull(), F.col("geo_country")).alias("country"),
        F.when(F.col("ip_value").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_listed"), F.lit("no valid IPv4 answer"))
        .otherwise(F.lit("host not found"))
        .alias("error"),
    )


RESOLVED_SCHEMA = "host string, ip string, country_code string, country string, error string"


def _answer(resolver, host: str, answers: dict) -> None:
    try:
        answers[host] = (*resolver(host), None)
    except Exception as e:  # one failing lookup becomes an error row, not a failed task
        answers[host] = (None, None, None, f"{type(e).__name__}: {e}")


def _resolve_batches(resolver, workers: int, timeout_s: float):
    late = (None, None, None, f"TimeoutError: no answer within {timeout_s} s")

    def run(frames):
        for frame in frames:
            hosts = list(frame["host"])
            for start in range(0, len(hosts), workers):
                group = hosts[start : start + workers]
                answers: dict[str, tuple] = {}
                # Daemon threads: a lookup that never returns holds up neither the task nor its end.
                threads = [Thread(target=_answer, args=(resolver, h, answers), daemon=True) for h in group]
                for t in threads:
                    t.start()
                deadline = monotonic() + timeout_s
                for t in threads:
                    t.join(max(0.0, deadline - monotonic()))
                rows = [(h, *answers.get(h, late)) for h in group]
                yield pd.DataFrame(rows, columns=["host", "ip", "country_code", "country", "error"])

    return run


def resolve_hosts_with(hosts: DataFrame, resolver, workers: int = 16, timeout_s: float = 10.0) -> DataFrame:
    """Answer each distinct host with a caller-supplied resolver, for live lookups.

    ``resolver(host) -> (ip, country_code, country)`` runs inside the tasks,
    at most ``workers`` calls at a time per task and ``timeout_s`` seconds per
    call; a raised error or timeout is recorded in ``error``. Hosts are
    de-duplicated first, so each is looked up once per run. Output:
    ``host, ip, country_code, country, error``.
    """
    distinct = hosts.select("host").where(F.col("host").isNotNull()).distinct()
    return distinct.mapInPandas(_resolve_batches(resolver, workers, timeout_s), RESOLVED_SCHEMA)
