"""Removes the lines that a site repeats on many of its pages.

A line is boilerplate on a host when the share of the host's pages that contain
it exceeds a ratio; a host with few pages must have it on all of them. Copies
of a page count once, in the line's count and in the host's total, so a text
that was crawled often or saved in several versions keeps its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.config import stored

#: A page of which lines repeated on its host make up more than this may be a near copy of another page.
NEAR_COPY = 0.9


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_id(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _by_host(docs: DataFrame, lists: DataFrame, host: str, how: str) -> DataFrame:
    return docs.alias("docs").join(lists.alias("known"), F.col(f"docs.`{host}`").eqNullSafe(F.col("known.host")), how)


def _frequent(counts: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """``host, line, count`` of the lines on enough pages; the null line of each host counts its pages."""
    totals = counts.where("line is null").select(F.col("host").alias("of_host"), F.col("count").alias("pages"))
    least = F.greatest(F.lit(min(2, min_pages)), F.least(F.lit(min_pages), F.col("pages")))
    return (
        counts.where("line is not null")
        .join(totals, F.col("host").eqNullSafe(F.col("of_host")))
        .where((F.col("count") > max_ratio * F.col("pages")) & (F.col("count") >= least))
        .select("host", "line", "count")
    )


def _near_copies(docs: DataFrame, frequent: DataFrame, host: str, text: str) -> DataFrame:
    """``host, line, copies, texts``: on how many near copies a line is, and of how many texts.

    Near copies share nearly all their lines, so these are frequent if there
    are many copies. Pages that consist of frequent lines are versions of one
    text when the rarest of these lines is the same. A line that some versions
    lack splits off only those, so a text counts a few times at most.
    """
    listed = frequent.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("count", "line"))).alias("lines"))
    own = F.array_distinct(F.filter(F.transform(_lines(F.col(f"docs.`{text}`")), lambda line: F.trim(line)), lambda line: line != ""))
    pages = _by_host(docs, listed, host, "inner").select("known.host", F.xxhash64(f"docs.`{text}`").alias("page"), own.alias("own"), F.col("known.lines.line").alias("frequent"))
    shared = F.filter("own", lambda line: F.array_contains("frequent", F.xxhash64(line)))
    pages = pages.where(F.length(F.array_join(shared, "")) > NEAR_COPY * F.length(F.array_join("own", "")))
    # Intersections keep the order of the first list, which starts with the rarest line.
    pages = pages.select("host", "page", F.array_intersect("frequent", F.transform("own", lambda line: F.xxhash64(line))).alias("shared"))
    lines = pages.select("host", "page", F.get("shared", F.lit(0)).alias("rarest"), F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "shared")).alias("line"))
    versions = lines.distinct().groupBy("host", "line", "rarest").count()
    return versions.groupBy("host", "line").agg(F.sum("count").alias("copies"), F.count("*").alias("texts"))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``host, boilerplate``: per host, the ids of the lines on over ``max_ratio`` of its pages.

    A line must also occur on ``min_pages`` pages, so that chance repeats stay;
    on hosts with fewer pages it must occur on all pages, which are two at
    least. Copies and near copies of a page count as one page. A host has at
    most (lines per page / ``max_ratio``) such lines. Lines are compared within
    a host only, which makes a clash of their 64-bit hashes improbable even
    over trillions of lines. Null hosts form one host.
    """
    # Every page also gets a null line, whose count is the host's number of pages.
    lines = F.filter(_lines(F.col(text)), lambda line: F.trim(line) != "")
    page_lines = F.concat(F.array(F.lit(None).cast("bigint")), F.array_distinct(F.transform(lines, _line_id)))
    counts = (
        docs.where(F.col(text).isNotNull())
        .select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.explode(page_lines).alias("line"))
        .distinct()
        .groupBy("host", "line").count()
        .where(F.col("count") >= min(2, min_pages))
    )
    repeated = stored(counts, "repeated_lines")
    frequent = stored(_frequent(repeated, max_ratio, min_pages), "frequent_lines")
    copied = stored(_near_copies(docs, frequent, host, text), "near_copied_lines").alias("copied")
    same = F.col("repeated.host").eqNullSafe(F.col("copied.host")) & F.col("repeated.line").eqNullSafe(F.col("copied.line"))
    once = F.col("count") - F.coalesce(F.col("copies") - F.col("texts"), F.lit(0))
    corrected = repeated.alias("repeated").join(copied, same, "left").select("repeated.host", "repeated.line", once.alias("count"))
    return _frequent(corrected, max_ratio, min_pages).groupBy("host").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.01, min_pages: int = 5, dropped: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each row's host taken out of its text.

    Every row stays, also one whose text becomes empty; null texts stay null
    and blank lines stay in place. ``dropped`` names an optional new column for
    the number of lines taken out.
    """
    known = stored(boilerplate_lines(docs, host, text, max_ratio, min_pages), "boilerplate")
    listed, old = F.col("known.boilerplate"), F.col(f"docs.`{text}`")
    kept = F.filter(_lines(old), lambda line: ~F.array_contains(listed, _line_id(line)) | (F.trim(line) == ""))
    new = F.when(listed.isNull(), old).otherwise(F.array_join(kept, "\n"))
    columns = [new.alias(c) if c == text else F.col(f"docs.`{c}`") for c in docs.columns]
    if dropped:
        columns.append(F.when(listed.isNull() | old.isNull(), 0).otherwise(F.size(_lines(old)) - F.size(kept)).alias(dropped))
    return _by_host(docs, known, host, "left").select(*columns)
