"""Declared schemas of every table the jobs read or write.

Reads always pass a schema, so a partition or string column that looks like a
number (segment ids such as ``1788000000001.40``) is never re-typed.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINKS = _schema(("id", LongType()), ("url", StringType()), ("crawled_at", TimestampType()))

WARC_RECORDS = _schema(
    ("path", StringType()),
    ("segment", StringType()),
    ("record_index", LongType()),
    ("record_type", StringType()),
    ("target_uri", StringType()),
    ("warc_date", TimestampType()),
    ("content_type", StringType()),
    ("http_status", IntegerType()),
    ("payload", BinaryType()),
)

CRAWL_LISTING = _schema(("path", StringType()))

LEDGER = _schema(
    ("path", StringType()),
    ("batch_id", LongType()),
    ("n_links", LongType()),
    ("processed_at", TimestampType()),
)

TLD_COUNTRIES = _schema(("country", StringType()), ("tld", StringType()))

COUNTRY_CODES = _schema(("country_code", StringType()), ("country", StringType()))

IP_RANGES = _schema(("ip_lo", LongType()), ("ip_hi", LongType()), ("country_code", StringType()))

DNS_ANSWERS = _schema(("host", StringType()), ("ip", StringType()), ("resolved_at", TimestampType()))

URL_CATEGORIES = _schema(("url", StringType()), ("category", StringType()))

AD_HOSTS = _schema(("line", StringType()))

SILVER = _schema(
    ("id", LongType()),
    ("url", StringType()),
    ("crawled_at", TimestampType()),
    ("primary_link", StringType()),
    ("is_homepage", BooleanType()),
)

# Column order of the gold table as written; ``country`` is the partition column.
GOLD = _schema(
    ("primary_link", StringType()),
    ("frequency", LongType()),
    ("category", StringType()),
    ("is_ad", BooleanType()),
    ("country", StringType()),
)

GOLD_COLUMNS = ["primary_link", "country", "frequency", "category", "is_ad"]

MANIFEST = _schema(("path", StringType()))

ARCHIVE_FILES = _schema(("path", StringType()), ("content", BinaryType()))

PUBLIC_SUFFIXES = _schema(("line", StringType()))

PAGE_TEXTS = _schema(("url", StringType()), ("text", StringType()))

TABLES = {
    "archive_files": ARCHIVE_FILES,
    "crawled_links": LINKS,
    "warc_records": WARC_RECORDS,
    "crawl_listing": CRAWL_LISTING,
    "processed_ledger": LEDGER,
    "tld_countries": TLD_COUNTRIES,
    "country_codes": COUNTRY_CODES,
    "ip_ranges": IP_RANGES,
    "dns_answers": DNS_ANSWERS,
    "url_categories": URL_CATEGORIES,
    "ad_hosts": AD_HOSTS,
    "public_suffixes": PUBLIC_SUFFIXES,
    "page_texts": PAGE_TEXTS,
}
