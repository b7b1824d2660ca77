"""From archive records to page links, and summaries of what they yield.

Only response records with a body are parsed. The Python parser sees just
the two columns it needs (body and content type); everything else stays in
the JVM. Links are the hrefs starting with lower-case ``http://`` or
``https://``, each kept once per page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.html import anchor_hrefs, anchor_hrefs_of, anchor_texts
from linkloom.functions.urls import file_name, is_absolute_link, media_type, url_host, utc_day, without_fragment
from linkloom.operators.links import MAX_URL_LENGTH
from linkloom.operators.sizing import padded_for_python, spread_for_python


def response_pages(records: DataFrame) -> DataFrame:
    """Response records with a non-NULL body, whatever their status or type."""
    return records.where((F.col("record_type") == "response") & F.col("payload").isNotNull())


def parsed_pages(pages: DataFrame, parse: Callable, name: str) -> DataFrame:
    """``pages`` with what ``parse`` finds in them as column ``name`` in place of ``payload`` and ``content_type``.

    Python gets few large pages at a time. ``parse`` has to be marked as not
    deterministic (see ``padded_for_python``).
    """
    kept = [c for c in pages.columns if c not in ("payload", "content_type")]
    rows = padded_for_python(pages, "payload")
    return rows.select("_row", *kept, parse("payload", "content_type").alias(name)).where("_row = 0").select(*kept, name)


def page_hrefs(records: DataFrame) -> DataFrame:
    """``path, record_index, target_uri, hrefs``: every anchor href of each page, in order."""
    pages = spread_for_python(
        response_pages(records).select("path", "record_index", "target_uri", "payload", "content_type")
    )
    return parsed_pages(pages, anchor_hrefs, "hrefs")


def anchor_rows(records: DataFrame) -> DataFrame:
    """One row per anchor with an href, before any filtering:
    ``path, record_index, ordinal, href``."""
    return page_hrefs(records).select(
        "path", "record_index", F.posexplode("hrefs").alias("ordinal", "href")
    ).withColumn("ordinal", F.col("ordinal").cast("bigint"))


def page_link_arrays(records: DataFrame) -> DataFrame:
    """``path, record_index, target_uri, links``: each page's distinct absolute links."""
    return page_hrefs(records).select(
        "path",
        "record_index",
        "target_uri",
        F.array_distinct(F.filter("hrefs", is_absolute_link)).alias("links"),
    )


def links_of_scan(scanned: DataFrame) -> DataFrame:
    """``path, record_index, url, error``: the distinct absolute links of scanned archive records.

    Errors keep their row, and so does each file's first record, which tells a
    file without links from one without records.
    """
    is_page = (F.col("record_type") == "response") & F.col("payload").isNotNull()
    pages = scanned.select("path", "record_index", "error", F.when(is_page, F.col("payload")).alias("payload"), "content_type")
    links = parsed_pages(pages, anchor_hrefs, "hrefs").select(
        "path", "record_index", "error", F.explode_outer(F.array_distinct(F.filter("hrefs", is_absolute_link))).alias("url")
    )
    kept = F.col("url").isNotNull() | F.col("error").isNotNull() | (F.col("record_index") == 0)
    return links.where(kept).select("path", "record_index", "url", "error")


def page_links(records: DataFrame, exclude_same_host: bool = False) -> DataFrame:
    """``path, record_index, target_uri, url``: one row per distinct absolute
    link of each page. With ``exclude_same_host`` links whose host equals the
    page's host are dropped (a NULL host on either side counts as different)."""
    rows = page_link_arrays(records).select("path", "record_index", "target_uri", F.explode("links").alias("url"))
    if exclude_same_host:
        same = url_host(F.col("url")) == url_host(F.col("target_uri"))
        rows = rows.where(~F.coalesce(same, F.lit(False)))
    return rows


def cross_host_links(records: DataFrame) -> DataFrame:
    """Links that leave the page's host: ``path, record_index, url, page_host, link_host``."""
    rows = page_links(records).select(
        "path",
        "record_index",
        "url",
        url_host(F.col("target_uri")).alias("page_host"),
        url_host(F.col("url")).alias("link_host"),
    )
    same = F.coalesce(F.col("page_host") == F.col("link_host"), F.lit(False))
    return rows.where(~same)


def link_texts(records: DataFrame) -> DataFrame:
    """What other sites write in their links to a host: ``link_host, anchor_text, pages, sites``.

    ``pages`` counts the pages with such a link and ``sites`` their hosts.
    Links within a host, and those without a host on either side, are left
    out. Counts are added up per linking site first, so no group gathers pages.
    """
    pages = spread_for_python(response_pages(records).select("path", "record_index", "target_uri", "payload", "content_type"))
    anchors = F.filter("anchors", lambda a: is_absolute_link(a["href"]))
    named = F.array_distinct(F.transform(anchors, lambda a: F.struct(url_host(a["href"]).alias("link_host"), a["text"].alias("anchor_text"))))
    found = parsed_pages(pages, anchor_texts, "anchors").select("path", "record_index", url_host("target_uri").alias("page_host"), F.explode(named).alias("link"))
    found = found.select("path", "record_index", "page_host", "link.*").where("page_host <> link_host").distinct()
    by_site = found.groupBy("link_host", "anchor_text", "page_host").count()
    return by_site.groupBy("link_host", "anchor_text").agg(F.sum("count").alias("pages"), F.count("*").alias("sites"))


def page_link_changes(records: DataFrame) -> DataFrame:
    """Links that a page gained or lost from one successful fetch to the next:
    ``target_uri, path, record_index, changed_at, url, change``.

    The first fetch adds all its links. Changes up to a fetch, applied in
    order, give that fetch's links. Only the links, not the pages, are shuffled.
    """
    fetched = records.where((F.col("http_status") == 200) & F.col("target_uri").isNotNull())
    pages = spread_for_python(response_pages(fetched).select("path", "record_index", "target_uri", "warc_date", "payload", "content_type"))
    links = F.array_distinct(F.filter("hrefs", is_absolute_link))
    fetches = parsed_pages(pages, anchor_hrefs, "hrefs").select("target_uri", "path", "record_index", "warc_date", links.alias("links"))
    before = F.lag("links").over(Window.partitionBy("target_uri").orderBy("warc_date", "path", "record_index"))
    pairs = fetches.withColumn("before", F.coalesce(before, F.array().cast("array<string>")))
    marked = lambda urls, change: F.transform(urls, lambda url: F.struct(url.alias("url"), F.lit(change).alias("change")))
    changes = F.concat(marked(F.array_except("links", "before"), "added"), marked(F.array_except("before", "links"), "removed"))
    return pairs.select("target_uri", "path", "record_index", F.col("warc_date").alias("changed_at"), F.explode(changes).alias("c")).select(
        "target_uri", "path", "record_index", "changed_at", "c.url", "c.change"
    )


def first_links(frames: Iterator[pd.DataFrame], parse: Callable = anchor_hrefs_of) -> Iterator[pd.DataFrame]:
    """Distinct absolute links of the first page of each file that has any, among the pages of one task.

    Frames hold ``path, record_index, payload, content_type``. Once a file has
    a page with links, its later pages are not parsed. Pages may come in any
    order; a page before the one found so far is parsed and, if it has links,
    follows as a further row.
    """
    found: dict[str, int] = {}
    for frame in frames:
        rows = []
        for page in frame.sort_values("record_index").itertuples():
            if page.record_index < found.get(page.path, page.record_index + 1):
                links = [h for h in dict.fromkeys(parse(page.payload, page.content_type) or []) if h.startswith(("http://", "https://"))]
                if links:
                    found[page.path] = page.record_index
                    rows.append((page.path, page.record_index, links))
        yield pd.DataFrame(rows, columns=["path", "record_index", "links"])


def first_linking_response(records: DataFrame) -> DataFrame:
    """One-page-per-file ingestion: only the links of each file's first
    response that has any, ``path, record_index, url``.

    Tasks skip the pages behind a file's first page with links. A file that
    lies in several tasks gives one page for each, and the first of them counts.
    """
    pages = response_pages(records).select("path", "record_index", "payload", "content_type")
    slots = records.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < slots:
        pages = pages.repartition(slots, "path")
    found = pages.mapInPandas(first_links, "path string, record_index bigint, links array<string>")
    first = found.groupBy("path").agg(F.min(F.struct("record_index", "links")).alias("f"))
    return first.select("path", F.col("f.record_index").alias("record_index"), F.explode("f.links").alias("url"))


def page_outlink_counts(records: DataFrame) -> DataFrame:
    """Per response page: ``path, record_index, target_uri, links, external``;
    pages without links count 0."""
    pages = page_link_arrays(records)
    page_host = url_host(F.col("target_uri"))
    external = F.filter(
        "links", lambda u: ~F.coalesce(url_host(u) == page_host, F.lit(False))
    )
    return pages.select(
        "path",
        "record_index",
        "target_uri",
        F.size("links").cast("bigint").alias("links"),
        F.size(external).cast("bigint").alias("external"),
    )


def archive_link_counts(records: DataFrame, max_length: int = MAX_URL_LENGTH) -> DataFrame:
    """Per archive file: ``path, records, responses, linking_pages, links, rejected``.

    One pass: the link array is computed for response pages only and its
    length-filtered sizes are summed per file, so no link row is exploded.
    """
    is_page = (F.col("record_type") == "response") & F.col("payload").isNotNull()
    # Non-page rows reach the parser as NULL bodies, so only pages cross into Python.
    slim = spread_for_python(
        records.select("path", "record_type", F.when(is_page, F.col("payload")).alias("payload"), "content_type")
    )
    per_record = parsed_pages(slim, anchor_hrefs, "hrefs").select(
        "path",
        "record_type",
        # The size of a NULL array depends on session settings, that of an empty one does not.
        F.coalesce(F.array_distinct(F.filter("hrefs", is_absolute_link)), F.array().cast("array<string>")).alias("links"),
    )
    n_links = F.size(F.filter("links", lambda u: F.length(u) <= max_length))
    n_rejected = F.size(F.filter("links", lambda u: F.length(u) > max_length))
    return per_record.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("record_type") == "response").alias("responses"),
        F.count_if(F.size("links") > 0).alias("linking_pages"),
        F.sum(n_links).cast("bigint").alias("links"),
        F.sum(n_rejected).cast("bigint").alias("rejected"),
    )


def segment_link_summary(records: DataFrame) -> DataFrame:
    """Per segment: ``segment, files, pages, links, distinct_hosts``.

    Each page is parsed once; link rows are exploded with their page so one
    aggregate gives all four figures.
    """
    is_page = F.col("record_type") == "response"
    slim = spread_for_python(
        records.select(
            "segment", "path", "record_index", "record_type", F.when(is_page, F.col("payload")).alias("payload"),
            "content_type",
        )
    )
    rows = parsed_pages(slim, anchor_hrefs, "hrefs").select(
        "segment",
        "path",
        "record_index",
        is_page.alias("is_page"),
        F.explode_outer(F.array_distinct(F.filter("hrefs", is_absolute_link))).alias("url"),
    )
    return rows.groupBy("segment").agg(
        F.count_distinct("path").alias("files"),
        F.count_distinct(F.when(F.col("is_page"), F.struct("path", "record_index"))).alias("pages"),
        F.count("url").alias("links"),
        F.count_distinct(url_host(F.col("url"))).alias("distinct_hosts"),
    )


def response_status_summary(records: DataFrame) -> DataFrame:
    """Per segment, record type, status and media type: ``records,
    payload_bytes, empty_payloads``."""
    return records.groupBy(
        "segment", "record_type", "http_status", media_type(F.col("content_type")).alias("media_type")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.count_if(F.col("payload").isNull() | (F.length("payload") == 0)).alias("empty_payloads"),
    )


def file_link_totals(records: DataFrame, max_length: int = MAX_URL_LENGTH) -> DataFrame:
    """Per file name (text after the last '/'): ``file_name, actual``, the
    number of (page, link) pairs with links up to ``max_length`` characters."""
    counts = archive_link_counts(records, max_length)
    return counts.groupBy(file_name(F.col("path")).alias("file_name")).agg(
        F.sum("links").cast("bigint").alias("actual")
    )


def rejected_links(records: DataFrame, max_length: int = MAX_URL_LENGTH) -> DataFrame:
    """Page links that a link table cannot hold (over ``max_length``
    characters): ``path, record_index, url, length``."""
    return (
        page_links(records)
        .where(F.length("url") > max_length)
        .select("path", "record_index", "url", F.length("url").alias("length"))
    )


def rejected_link_lengths(records: DataFrame, max_length: int = MAX_URL_LENGTH) -> DataFrame:
    """Per archive file and linked host, the links too long for a link table:
    ``path, link_host, links, min_length, median_length, p90_length, max_length``
    (lengths in characters, percentiles by nearest rank)."""
    return (
        rejected_links(records, max_length)
        .groupBy("path", url_host(F.col("url")).alias("link_host"))
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.min("length").cast("bigint").alias("min_length"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY length)").cast("bigint").alias("median_length"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY length)").cast("bigint").alias("p90_length"),
            F.max("length").cast("bigint").alias("max_length"),
        )
    )


def linked_page_status(records: DataFrame) -> DataFrame:
    """What the crawl got for the pages that crawled pages link to:
    ``url, status, fetched_at, broken, linking_pages``.

    URLs are compared without their fragment. The latest fetch of a page
    counts; pages that were never fetched are left out. Both sides are counted
    per URL before they meet.
    """
    linked = (
        page_link_arrays(records)
        .select(F.explode(F.array_distinct(F.transform("links", without_fragment))).alias("url"))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("linking_pages"))
    )
    latest = F.max(F.struct("warc_date", "path", "record_index", "http_status"))
    fetched = (
        records.where(
            (F.col("record_type") == "response") & F.col("target_uri").isNotNull() & F.col("http_status").isNotNull()
        )
        .groupBy(without_fragment("target_uri").alias("url"))
        .agg(latest.alias("f"))
    )
    return fetched.join(linked, "url").select(
        "url",
        F.col("f.http_status").alias("status"),
        F.col("f.warc_date").alias("fetched_at"),
        (F.col("f.http_status") >= 400).alias("broken"),
        "linking_pages",
    )


def segment_growth(records: DataFrame) -> DataFrame:
    """Crawl coverage over time, per segment and UTC day with a page:
    ``segment, day, pages, new_hosts, new_to_crawl``.

    ``new_hosts`` are hosts whose first page within the segment is of that
    day, ``new_to_crawl`` those whose first page of all is (equal times go to
    the smallest segment).
    """
    fetched = records.where(F.col("record_type") == "response")
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    pages = fetched.groupBy("segment", utc_day("warc_date").alias("day")).agg(F.count(F.lit(1)).alias("pages"))
    first_in_segment = (
        fetched.groupBy("segment", url_host(F.col("target_uri")).alias("host"))
        .agg(F.min("warc_date").alias("at"))
        .where(F.col("host").isNotNull())
    )
    first_of_all = first_in_segment.groupBy("host").agg(F.min(F.struct("at", "segment")).alias("f"))
    parts = (
        pages.select("segment", "day", "pages", zero.alias("new_hosts"), zero.alias("new_to_crawl"))
        .unionByName(
            first_in_segment.select(
                "segment", utc_day("at").alias("day"), zero.alias("pages"), one.alias("new_hosts"),
                zero.alias("new_to_crawl"),
            )
        )
        .unionByName(
            first_of_all.select(
                "f.segment", utc_day("f.at").alias("day"), zero.alias("pages"), zero.alias("new_hosts"),
                one.alias("new_to_crawl"),
            )
        )
    )
    return parts.groupBy("segment", "day").agg(*[F.sum(c).alias(c) for c in ("pages", "new_hosts", "new_to_crawl")])
