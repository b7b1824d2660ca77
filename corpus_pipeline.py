"""Turns crawled documents into token ids for training a language model.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``,
works on what the step before it kept, and returns the columns of
``documents``; the last one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.config import stored
from linkloom.llm import decontaminate, lines, queries, simhash


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out toxic documents."""
    return queries.keep_clean_language(spark, docs, tables_dir)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out the lines that a source repeats on many pages; every document stays."""
    return lines.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: three-word shingles, at most three bits apart."""
    return simhash.keep_one_per_group(docs, width=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that contain a benchmark question."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds token ids."""
    return queries.encode_documents(spark, docs)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
