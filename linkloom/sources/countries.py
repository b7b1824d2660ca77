"""The built-in country of each country-code top-level domain.

The codes and English names are those of ISO 3166-1 as the time zone database
lists them (``iso3166.tab`` of the ``tzdata`` package, which pandas brings
along), so the table follows that package instead of being kept here.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

#: Top-level domains in use that are not the lower-case ISO code of their country.
EXTRA_TLDS = [(".uk", "GB", "United Kingdom"), (".eu", "EU", "European Union")]


def iso_countries() -> list[tuple[str, str]]:
    """``(code, English name)`` of every officially assigned two-letter code."""
    text = resources.files("tzdata").joinpath("zoneinfo", "iso3166.tab").read_text(encoding="utf-8")
    return [tuple(line.split("\t", 1)) for line in text.splitlines() if line and not line.startswith("#")]


def default_tld_mapping(spark: SparkSession) -> DataFrame:
    """``tld, country_code, country``: one row per top-level domain, about 250 in all.

    Can stand in for a supplied mapping wherever one with ``country, tld`` is taken.
    """
    rows = [(f".{code.lower()}", code, name) for code, name in iso_countries()]
    return spark.createDataFrame(rows + EXTRA_TLDS, "tld string, country_code string, country string")
