"""Readers for the tables the jobs consume, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder of files) with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def links(spark, tables_dir):
    return read_table(spark, tables_dir, "crawled_links")


def warc_records(spark, tables_dir):
    return read_table(spark, tables_dir, "warc_records")


def archive_files(spark, tables_dir):
    return read_table(spark, tables_dir, "archive_files")


def crawl_listing(spark, tables_dir):
    return read_table(spark, tables_dir, "crawl_listing")


def ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "processed_ledger")


class Lookups:
    """The six lookup tables that label hosts, read lazily from one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _t(self, name):
        return read_table(self.spark, self.tables_dir, name)

    @property
    def tlds(self):
        return self._t("tld_countries")

    @property
    def dns(self):
        return self._t("dns_answers")

    @property
    def ip_ranges(self):
        return self._t("ip_ranges")

    @property
    def country_names(self):
        return self._t("country_codes")

    @property
    def categories(self):
        return self._t("url_categories")

    @property
    def ad_lines(self):
        return self._t("ad_hosts")


def read_link_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    num_partitions: int = 64,
) -> DataFrame:
    """Read a relational link table in parallel, split into ranges of ``id``.

    The id bounds come from one ``min``/``max`` query, so every range holds a
    similar share of the rows; ids outside the bounds still land in the first
    or last range.
    """
    bounds = spark.read.jdbc(
        url, f'(SELECT MIN("id") AS lo, MAX("id") AS hi FROM {table}) b', properties=properties
    ).first()
    lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=properties,
    )
    return df.select(
        df["id"].cast("bigint").alias("id"),
        df["url"].cast("string").alias("url"),
        df["crawled_at"].cast("timestamp").alias("crawled_at"),
    )
