"""The operators of this package over a folder of tables, with their production settings.

Each function takes ``(spark, tables_dir)``; ``tables_dir`` holds ``documents``,
``pages``, ``embeddings``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.config import stored
from linkloom.llm import bpe, decontaminate, lines, main_text, pseudonyms, quality, shards, simhash, token_counts, top_k, toxicity
from linkloom.operators.sizing import padded_for_python

#: Tokens of a model's context, above which a text has to be cut.
TOKEN_LIMIT = 1024
SHARDS = 24
#: Embedding components are compared in steps of 1 / VECTOR_SCALE.
VECTOR_SCALE = 256
NEIGHBOURS = 5
#: Names the key of the pseudonyms; runs without it get a fixed key and are only fit for tests.
PSEUDONYM_KEY = "PSEUDONYM_KEY"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), width=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a hundredth of its pages."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return lines.drop_boilerplate(docs, dropped="dropped_lines")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text.main_text_column(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = bpe.read_ranks(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = _table(spark, tables_dir, "documents").select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.bytes", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's context."""
    tokenizer = token_counts.read_tokenizer(spark, _tokenizer_file("byte_bpe_50k.json"))
    docs = _table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in contiguous shards of nearly equal size in bytes."""
    placed = shards.balanced_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar other vectors of every fiftieth embedding."""
    vectors = top_k.whole_vectors(_table(spark, tables_dir, "embeddings"), VECTOR_SCALE)
    return top_k.nearest(vectors, vectors.where("vec_id % 50 = 0"), NEIGHBOURS)


def _toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels to learn from; a fifth of the documents, by a checksum of the id, is held out."""
    return _table(spark, tables_dir, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is toxic, for every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.fit(docs, _toxicity_labels(spark, tables_dir)).score(docs)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal numbers, dates, mail names and secrets replaced by linked pseudonyms."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, os.environ.get(PSEUDONYM_KEY, "no secret"), replaced="n_replaced")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, as it is or with other numbers and names."""
    return decontaminate.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document measures, and whether it is kept by the limits of its language and source."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    judged = quality.judge(stored(quality.measure(docs).drop("text"), "measured_texts"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *[f"text_quality.{f}" for f in fields], "kept")


def keep_clean_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    model = toxicity.fit(docs, _toxicity_labels(spark, tables_dir))
    return model.score(docs, score_col="toxicity_score").where("toxicity_score < 0.5").drop("toxicity_score")


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with their token ids, packed as little-endian unsigned 32-bit integers, and how many there are."""
    ranks = bpe.read_ranks(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = padded_for_python(docs, "text").withColumn("ids", bpe.encode(F.col("text"), ranks)).where("_row = 0").drop("_row")
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))
