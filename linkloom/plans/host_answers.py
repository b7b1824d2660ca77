"""Answers to host lookups, kept over scheduled runs.

Every run adds its answers, failed ones too, and changes no earlier one. What
holds for a host is its latest answer with an address, so a failed lookup never
replaces an address, and runs that overlap still leave one answer for each host.
Failed lookups are due again in the next run, answers once they are too old.

Runs have names that sort by time, such as ``2026-09-01`` or
``2026-09-01T12:00:00``. A host is asked once in a run, also when a run is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.config import stored

_ANSWER = "host string, ip string, country_code string, country string, error string"


class HostAnswers:
    """The answer table at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    def rows(self) -> DataFrame:
        """Every answer of every run: ``host, ip, country_code, country, error, run``."""
        schema = f"{_ANSWER}, run string"
        try:
            return self.spark.read.schema(schema).parquet(self.location)
        except AnalysisException:  # no run yet
            return self.spark.createDataFrame([], schema)

    def due(self, hosts: DataFrame, run: str, since: str | None = None) -> DataFrame:
        """The distinct ``hosts`` (``host``) to ask in ``run``.

        Left out are those already asked in this run and those with an address
        from the run ``since`` or a later one; without ``since`` addresses never
        grow old.
        """
        fresh = F.col("ip").isNotNull() & (F.lit(True) if since is None else F.col("run") >= since)
        known = self.rows().where((F.col("run") == run) | fresh).select("host")
        return hosts.select("host").where(F.col("host").isNotNull()).distinct().join(known, "host", "left_anti")

    def refresh(self, hosts: DataFrame, resolve: Callable[[DataFrame], DataFrame], run: str, since: str | None = None) -> None:
        """Ask for the hosts that are due and store what comes back.

        ``resolve`` answers each host with ``host, ip, country_code, country,
        error``: from a snapshot (``geo.resolve_hosts``) or by live lookups
        (``geo.resolve_hosts_with``). Its answers become visible together.
        """
        asked = stored(self.due(hosts, run, since), "hosts_to_resolve")
        if not asked.isEmpty():
            answers = resolve(asked).select("host", "ip", "country_code", "country", "error")
            answers.withColumn("run", F.lit(run)).write.mode("append").parquet(self.location)

    def current(self) -> DataFrame:
        """What holds for each host: ``host, ip, country_code, country, error, answered_run, failed_runs``.

        ``answered_run`` is the latest run with an address and ``failed_runs``
        counts the runs that failed since, or all if none had one. ``error`` is
        the last one, and null while there is an address.
        """
        valid = F.col("ip").isNotNull()
        answered = F.max(F.when(valid, F.col("run"))).over(Window.partitionBy("host"))
        later = F.col("answered").isNull() | (F.col("run") > F.col("answered"))
        best = F.max(F.when(valid, F.struct("run", "ip", "country_code", "country")))
        found = self.rows().withColumn("answered", answered).groupBy("host").agg(
            best.alias("best"),
            F.count_distinct(F.when(later, F.col("run"))).alias("failed_runs"),
            F.max_by("error", "run").alias("last_error"),
        )
        return found.select(
            "host", "best.ip", "best.country_code", "best.country",
            F.when(F.col("best").isNull(), F.col("last_error")).alias("error"), F.col("best.run").alias("answered_run"), "failed_runs",
        )
