"""Lookups and listings in the file formats they are published in.

CSV files are read by column name, so the order of their columns and any
further columns do not matter, and values come back as written: white space,
backslashes, doubled quotes and line breaks inside quotes are kept. An empty
field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources.tables import Lookups

_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "encoding": "UTF-8",
    "enforceSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_columns(spark: SparkSession, location: str, columns: list[str]) -> DataFrame:
    """The named columns of CSV files with a header, as strings."""
    table = spark.read.options(**_CSV_OPTIONS).csv(location)
    return table.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def read_lines(spark: SparkSession, location: str, column: str) -> DataFrame:
    """One row per line of text files; gzipped files are unpacked."""
    return spark.read.text(location).select(F.col("value").alias(column))


def read_crawl_listing(spark: SparkSession, location: str) -> DataFrame:
    """A crawl's path listing (``path``), plain or gzipped."""
    return read_lines(spark, location, "path")


class FileLookups(Lookups):
    """Lookups whose country mapping, category list and ad list are source files.

    ``tld_csv`` has the columns ``country`` and ``tld``, ``category_csv`` has
    ``url`` and ``category``, and ``hosts_file`` is a hosts text file. The
    address tables come from ``tables_dir``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, tld_csv: str, category_csv: str, hosts_file: str):
        super().__init__(spark, tables_dir)
        self.tld_csv = tld_csv
        self.category_csv = category_csv
        self.hosts_file = hosts_file

    @property
    def tlds(self):
        return read_csv_columns(self.spark, self.tld_csv, ["country", "tld"])

    @property
    def categories(self):
        return read_csv_columns(self.spark, self.category_csv, ["url", "category"])

    @property
    def ad_lines(self):
        return read_lines(self.spark, self.hosts_file, "line")
