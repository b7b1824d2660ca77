"""Structured Streaming jobs over arriving link rows and archive records.

Every job writes through ``foreachBatch`` into a table partitioned by the
micro-batch id, overwriting its own partition. A batch that is replayed
after a failure (Spark re-runs the last uncommitted batch from its
checkpoint) therefore replaces its earlier attempt instead of adding to it,
and anything a batch reads from its own output is restricted to earlier
batch ids. Runs use ``trigger(availableNow=True)``: they process what has
arrived and stop, which is how a scheduled refresh consumes a stream.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.functions.urls import url_host
from linkloom.plans import jobs
from linkloom.plans.gold_table import GoldTable
from linkloom.sources.registry import FileRegistry

log = logging.getLogger(__name__)

# --- sources ---------------------------------------------------------------


def link_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Link rows (``id, url, crawled_at``) arriving as Parquet files in a folder."""
    reader = spark.readStream.schema(schemas.LINKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def record_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Archive records arriving as Parquet files in a folder, one file per archive."""
    reader = spark.readStream.schema(schemas.WARC_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


# --- plumbing --------------------------------------------------------------


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Run ``handler`` on every micro-batch of what has arrived, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_partition(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={int(batch_id)}")


def _earlier(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote to ``table``; None before the first."""
    try:
        df = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    except AnalysisException:  # the table does not exist before the first batch
        return None
    return df.where(F.col("batch_id") < batch_id)


# --- running host counts ---------------------------------------------------


def host_frequency_stream(links: DataFrame, table: str, checkpoint: str) -> None:
    """Keep a running link count per host (NULL host one group).

    The count lives in Spark's checkpointed state store; each batch emits the
    hosts whose count changed (update mode) and appends them to ``table``.
    Counts only grow, so the current value of a host is its largest.
    """
    counts = links.groupBy(url_host(F.col("url")).alias("primary_link")).agg(
        F.count(F.lit(1)).alias("frequency")
    )
    run_until_caught_up(
        counts, lambda df, n: _write_partition(df, table, n), checkpoint, output_mode="update"
    )


def read_host_frequency(spark: SparkSession, table: str) -> DataFrame:
    """Current running counts: ``primary_link, frequency``."""
    return (
        spark.read.schema("primary_link string, frequency bigint, batch_id bigint")
        .parquet(table)
        .groupBy("primary_link")
        .agg(F.max("frequency").alias("frequency"))
    )


# --- hourly windows ----------------------------------------------------------


def hourly_link_stream(links: DataFrame, table: str, checkpoint: str) -> None:
    """Per UTC hour of load time and host: rows and https rows.

    Each batch writes the counts of its own rows as one partition, which a
    replayed batch overwrites. Counts are added up on reading, so a row counts
    however late it arrives and no state is kept between batches.
    """

    def write_counts(df: DataFrame, batch_id: int) -> None:
        counts = df.where(F.col("crawled_at").isNotNull()).groupBy(
            F.window("crawled_at", "1 hour")["start"].alias("window_start"), url_host(F.col("url")).alias("host")
        ).agg(
            F.count(F.lit(1)).alias("links"),
            F.count_if(F.col("url").startswith("https://")).alias("https_links"),
        )
        _write_partition(counts, table, batch_id)

    run_until_caught_up(links, write_counts, checkpoint)


def read_hourly_link_counts(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, links, https_links, hosts`` over the counts of all batches."""
    counts = spark.read.schema(
        "window_start timestamp, host string, links bigint, https_links bigint, batch_id bigint"
    ).parquet(table)
    by_host = counts.groupBy("window_start", "host").agg(F.sum("links").alias("links"), F.sum("https_links").alias("https_links"))
    return by_host.groupBy("window_start").agg(
        F.sum("links").cast("bigint").alias("links"),
        F.sum("https_links").cast("bigint").alias("https_links"),
        F.count("host").alias("hosts"),
    )


# --- first appearance ------------------------------------------------------


def first_rows_stream(
    stream: DataFrame,
    key: Column | str,
    key_name: str,
    columns: list[tuple[str, str]],
    table: str,
    checkpoint: str,
) -> None:
    """Report each key once, with its smallest row in ``columns`` order (the
    first column decides) among the rows of the batch where it first appears.

    A streaming aggregation keeps, per key, its smallest row and the first
    and latest micro-batch time it was seen (``current_timestamp()`` is the
    batch's trigger time, kept in the offset log, so a replay sees the same
    value). Update mode hands each batch every key that received rows; only
    keys whose first and latest batch are this one are written, so each key
    is written once and no batch re-reads earlier output. Partial aggregation
    runs before the shuffle, so a key with many rows never gathers in one task.
    """
    k = F.col(key) if isinstance(key, str) else key
    best = (
        stream.select(k.alias(key_name), *[F.col(c) for c, _ in columns], F.current_timestamp().alias("_t"))
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(
            F.min(F.struct(*[F.col(c) for c, _ in columns])).alias("b"),
            F.min("_t").alias("_first"),
            F.max("_t").alias("_last"),
        )
    )

    def handle(df: DataFrame, batch_id: int) -> None:
        fresh = df.where(F.col("_first") == F.col("_last")).select(
            key_name, *[F.col(f"b.{c}").alias(c) for c, _ in columns]
        )
        _write_partition(fresh, table, batch_id)

    run_until_caught_up(best, handle, checkpoint, output_mode="update")


def read_first_rows(spark: SparkSession, table: str, key_name: str, columns: list[tuple[str, str]]) -> DataFrame:
    """The reported rows, one per key."""
    schema = f"{key_name} string, " + ", ".join(f"{c} {t}" for c, t in columns) + ", batch_id bigint"
    return spark.read.schema(schema).parquet(table).select(key_name, *[c for c, _ in columns])


_FIRST_HOST_COLUMNS = [("id", "bigint"), ("url", "string"), ("crawled_at", "timestamp")]
_FIRST_URL_COLUMNS = [("id", "bigint"), ("crawled_at", "timestamp")]


def first_seen_hosts_stream(links: DataFrame, table: str, checkpoint: str) -> None:
    """Each host once, with the id, url and load time of its smallest id."""
    first_rows_stream(
        links, url_host(F.col("url")), "primary_link", _FIRST_HOST_COLUMNS, table, checkpoint,
    )


def read_first_seen_hosts(spark: SparkSession, table: str) -> DataFrame:
    return read_first_rows(spark, table, "primary_link", _FIRST_HOST_COLUMNS).select(
        "primary_link", F.col("id").alias("first_id"), F.col("url").alias("first_url"), F.col("crawled_at").alias("first_at")
    )


def first_url_loads_stream(links: DataFrame, table: str, checkpoint: str) -> None:
    """A de-duplicated link table: each URL's first load (smallest id) only."""
    first_rows_stream(
        links, "url", "url", _FIRST_URL_COLUMNS, table, checkpoint
    )


def read_first_url_loads(spark: SparkSession, table: str) -> DataFrame:
    return read_first_rows(spark, table, "url", _FIRST_URL_COLUMNS).select("id", "url", "crawled_at")


# --- gold maintained by merge ------------------------------------------------


def gold_merge_stream(links: DataFrame, lookups, gold_root: str, checkpoint: str) -> DataFrame:
    """Maintain gold by adding each batch of links to it; returns gold after the last batch.

    Every batch is in the table at ``gold_root`` once it is done (see
    ``GoldTable``), so other jobs can read gold while the stream runs. The run
    ends by summing up its batches, partitioned by country.
    """
    table = GoldTable(links.sparkSession, gold_root, lookups)
    run_until_caught_up(links.select("url"), table.add, checkpoint)
    table.merge()
    return table.read()


# --- ingestion of arriving archives ----------------------------------------


class ArchiveIngest:
    """Ingest archive records as their files arrive, each file once.

    Each micro-batch skips files named in the base ledger or in this job's
    own ledger (earlier batches only), writes link rows and rejects for its
    batch id, and then one ledger row per handled file. The streaming
    checkpoint remembers which files were read, so a rerun with nothing new
    does nothing.
    """

    def __init__(self, spark: SparkSession, base_ledger: DataFrame, out_dir: str):
        self.spark = spark
        self.base_ledger = base_ledger
        self.out_dir = out_dir
        self.tables = jobs.LinkTables(out_dir)
        self.checkpoint = f"{out_dir}/_checkpoint"

    def ledger(self, before_batch: int | None = None) -> DataFrame:
        own = _earlier(self.spark, self.tables.ledger, "path string, n_links bigint, processed_at timestamp",
                       before_batch if before_batch is not None else 1 << 62)
        if own is None:
            return self.base_ledger
        return self.base_ledger.unionByName(own.select("path", "batch_id", "n_links", "processed_at"))

    def write_links(self, df: DataFrame, batch_id: int, loaded_at=None) -> tuple[DataFrame, DataFrame]:
        loaded_at = loaded_at or datetime.now(timezone.utc)
        files = jobs.pending_files(df, self.ledger(batch_id))
        return files, jobs.write_batch_links(df, files, self.tables, batch_id, loaded_at)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        loaded_at = datetime.now(timezone.utc)
        files, links = self.write_links(df, batch_id, loaded_at)
        jobs.write_batch_ledger(files, links, self.tables.ledger, batch_id, loaded_at)

    def number_files(self, listed: DataFrame) -> None:
        """Number the files of a listing (``path``) that are still to be read.

        Link ids follow from these numbers. Numbered before the first run, they
        do not depend on the batches in which files arrive; a file that was not
        listed gets its number on arrival.
        """
        FileRegistry(self.spark, self.tables.files).add(jobs.pending_paths(listed, self.ledger()))

    def run(self, records: DataFrame) -> None:
        run_until_caught_up(records, self.handle, self.checkpoint)

    def link_rows(self) -> DataFrame:
        try:
            return jobs.read_link_rows(self.spark, self.tables.links)
        except AnalysisException:  # nothing ingested yet
            return self.spark.createDataFrame(
                [], "path string, record_index bigint, url string, id bigint, crawled_at timestamp, batch_id bigint"
            )

    def refresh(self, lookups, base_links: DataFrame | None = None) -> DataFrame:
        """Rebuild silver and gold from the base link table plus everything ingested."""
        links = self.link_rows().select("id", "url", "crawled_at")
        if base_links is not None:
            links = base_links.select("id", "url", "crawled_at").unionByName(links)
        return jobs.host_profile_job(links, lookups, f"{self.out_dir}/tables")
