"""Categories for sites that the labelled list lacks, learned from the texts of listed sites.

A multinomial naive Bayes model made of joins and sums: words are hashed into a
fixed number of buckets, so neither a site with very many pages nor a large
vocabulary makes any group grow without bound.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.config import stored
from linkloom.functions.urls import url_host

log = logging.getLogger(__name__)

BUCKETS = 1 << 16
#: Words assumed for each bucket of a category; small, as most buckets stay unused.
SMOOTHING = 0.01
#: Buckets of their own for each site's constant and its number of words.
CONSTANT, LENGTH = -1, -2


def site_words(texts: DataFrame) -> DataFrame:
    """``host, bucket, n``: how often each site with some text uses the words of a bucket, on a log scale."""
    pages = texts.select(url_host("url").alias("host"), "text").where(F.col("host").isNotNull() & F.col("text").rlike(r"\S"))
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    buckets = F.concat(F.array(F.lit(CONSTANT).cast("bigint")), F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS))))
    counts = pages.select("host", F.explode(buckets).alias("bucket")).groupBy("host", "bucket").count()
    return counts.select("host", "bucket", F.when(F.col("bucket") == CONSTANT, 1.0).otherwise(F.log1p("count")).alias("n"))


def _weights(examples: DataFrame) -> DataFrame:
    """``bucket, category, weight`` of a naive Bayes model over ``host, bucket, n, category``.

    The smoothed share of a bucket the category never uses is the same for
    all such buckets, so it is kept once per category, for each word of a site.
    """
    sums = examples.groupBy("category", "bucket").agg(F.sum("n").alias("n"))
    words = F.sum(F.when(F.col("bucket") != CONSTANT, F.col("n")).otherwise(0.0))
    unseen = F.log(SMOOTHING / (words + SMOOTHING * BUCKETS))
    return (
        sums.select("bucket", "category", F.when(F.col("bucket") == CONSTANT, F.log("n")).otherwise(F.log1p(F.col("n") / SMOOTHING)).alias("weight"))
        .union(sums.groupBy("category").agg(unseen.alias("weight")).select(F.lit(LENGTH).cast("bigint"), "category", "weight"))
    )


def site_categories_from_text(texts: DataFrame, categories: DataFrame) -> DataFrame:
    """``primary_link, category, held_out`` for each site with text that the model did not learn from.

    ``texts`` has ``url, text``, ``categories`` one ``category`` per
    ``primary_link``. Listed sites whose name has a number of characters
    divisible by five are held out; the share of them that gets its listed
    category is logged. Without any site to learn from there are no rows.
    """
    listed = categories.where("category is not null").select(F.col("primary_link").alias("host"), "category")
    sites = stored(site_words(texts).join(listed, "host", "left"), "site_words")
    held_out = F.col("category").isNotNull() & (F.length("host") % 5 == 0)
    weights = stored(_weights(sites.where(F.col("category").isNotNull() & ~held_out)), "topic_weights")
    asked = sites.where(F.col("category").isNull() | held_out).select("host", F.col("category").alias("listed"), "bucket", "n")
    lengths = asked.groupBy("host", "listed").agg(F.sum(F.when(F.col("bucket") != CONSTANT, F.col("n")).otherwise(0.0)).alias("n"))
    asked = asked.unionByName(lengths.withColumn("bucket", F.lit(LENGTH).cast("bigint")))
    scores = asked.join(weights, "bucket").groupBy("host", "listed", "category").agg(F.sum(F.col("n") * F.col("weight")).alias("score"))
    best = stored(scores.groupBy("host", "listed").agg(F.max(F.struct("score", "category")).alias("best")), "site_categories")
    right = best.where("listed is not null").agg(F.count("*").alias("sites"), F.avg((F.col("listed") == F.col("best.category")).cast("int")).alias("share")).first()
    log.info("site categories from text: %s held-out sites, share predicted right %s", right["sites"], right["share"])
    return best.select(F.col("host").alias("primary_link"), "best.category", F.col("listed").isNotNull().alias("held_out"))
