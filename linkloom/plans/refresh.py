"""One scheduled run of the whole pipeline.

1. Wait (with a timeout) until the archive input exists.
2. Write a sorted manifest of the archive files not yet in the ledger.
3. Ingest those files: link rows, rejects, then ledger rows.
4. Rebuild silver and gold from the whole link table (base plus ingested).
5. Recompute the five metrics from the stored gold.

All state (link rows, ledger, manifests, tables) lives under ``state_dir``;
a second run with no new files ingests nothing and returns the same metrics.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import metrics
from linkloom.plans import jobs
from linkloom.plans.gold_table import GoldTable
from linkloom.sources import listing, tables

log = logging.getLogger(__name__)


def wait_for_files(spark: SparkSession, path: str, timeout_s: float = 600.0, poll_s: float = 5.0) -> None:
    """Block until ``path`` holds at least one non-empty file, or raise ``TimeoutError``."""
    deadline = time.monotonic() + timeout_s
    while True:
        try:
            found = spark.read.format("binaryFile").load(path).select("path").limit(1).count()
        except AnalysisException:  # the path does not exist yet
            found = 0
        if found:
            return
        if time.monotonic() >= deadline:
            raise TimeoutError(f"no input files at {path} after {timeout_s:.0f}s")
        time.sleep(poll_s)


def _own(spark: SparkSession, reader, location: str) -> DataFrame | None:
    try:
        df = reader(spark, location)
        df.schema  # resolves the path
        return df
    except AnalysisException:  # nothing written by an earlier run
        return None


def scheduled_refresh(
    spark: SparkSession,
    records: DataFrame,
    base_ledger: DataFrame,
    base_links: DataFrame,
    lookups,
    state_dir: str,
    rebuild: bool = True,
) -> DataFrame:
    """Run steps 2 to 5 and return the metrics (``metric, country, category, value``).

    Without ``rebuild`` the first run counts ``base_links`` and each later one
    reads only the links that it ingested: silver gets a partition for them and
    gold their counts. The result is that of a rebuild as long as base links
    and lookups stay the same.
    """
    state = jobs.LinkTables(state_dir)
    own_ledger = _own(spark, jobs.read_ledger, state.ledger)
    ledger = base_ledger if own_ledger is None else base_ledger.unionByName(own_ledger)
    batch_id = 0
    if own_ledger is not None:
        last = own_ledger.agg(F.max("batch_id")).first()[0]
        batch_id = 0 if last is None else int(last) + 1

    listing.write_manifest(jobs.pending_paths(records, ledger), f"{state_dir}/manifests/batch_id={batch_id}")

    new_links = jobs.ingest_archives(records, ledger, state_dir, batch_id, loaded_at=datetime.now(timezone.utc))
    if not rebuild:
        table = GoldTable(spark, f"{state_dir}/growing_gold", lookups)
        for number, links in ((0, base_links), (batch_id + 1, new_links)):
            if not table.holds(number):
                stored_silver = jobs.write_silver(links.select("id", "url", "crawled_at"), f"{state_dir}/growing_silver/number={number}")
                table.add(stored_silver, number)
        return metrics.metrics_report(table.read())
    ingested = jobs.read_link_rows(spark, state.links).select("id", "url", "crawled_at")
    all_links = base_links.select("id", "url", "crawled_at").unionByName(ingested)
    gold = jobs.host_profile_job(all_links, lookups, f"{state_dir}/tables")
    return metrics.metrics_report(gold)


def scheduled_refresh_from_tables(
    spark: SparkSession, tables_dir: str, state_dir: str, wait_timeout_s: float = 600.0
) -> DataFrame:
    """A scheduled run over the tables in ``tables_dir``, keeping state in ``state_dir``."""
    wait_for_files(spark, f"{tables_dir.rstrip('/')}/warc_records.parquet", wait_timeout_s)
    return scheduled_refresh(
        spark,
        tables.warc_records(spark, tables_dir),
        tables.ledger(spark, tables_dir),
        tables.links(spark, tables_dir),
        tables.Lookups(spark, tables_dir),
        state_dir,
    )
