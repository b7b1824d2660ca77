"""A gold table that grows batch by batch.

Each batch stores the labelled link counts of its own hosts; a host's frequency
is the sum over all batches. So a batch costs what its links cost, however large
the table is. Readers see the batches that have
been closed, each one whole or not at all; a batch that was stopped is written
again. After a number of batches their sums become a new base, partitioned by
country.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.operators.gold import HostLabeler, host_frequency
from linkloom.plans.jobs import write_gold


class GoldTable:
    """The gold table at ``location``, written by one job at a time.

    ``lookups`` are read once, when the first batch is added. After a change of
    lookups, start a new table. ``merge_after`` batches are summed up into a new
    base; what the base holds under ``batches`` is read no more.
    """

    def __init__(self, spark: SparkSession, location: str, lookups=None, merge_after: int = 24) -> None:
        self.spark, self.location, self.lookups, self.merge_after = spark, location, lookups, merge_after
        self._labeler: HostLabeler | None = None

    def _closed(self, kind: str) -> list[int]:
        """Numbers of the batches or bases that are complete."""
        try:
            return [r["number"] for r in self.spark.read.schema("number bigint").parquet(f"{self.location}/closed_{kind}").collect()]
        except AnalysisException:  # none yet
            return []

    def _close(self, kind: str, number: int) -> None:
        one = self.spark.range(number, number + 1, numPartitions=1).select(F.col("id").alias("number"))
        one.write.mode("overwrite").parquet(f"{self.location}/closed_{kind}/at={number}")

    def _state(self) -> tuple[int | None, list[int]]:
        """The last batch that the base holds, and the closed batches behind it."""
        base = max(self._closed("bases"), default=None)
        return base, sorted(n for n in self._closed("batches") if base is None or n > base)

    def holds(self, batch_id: int) -> bool:
        """Whether a batch is part of the table."""
        return batch_id in self._closed("batches")

    def add(self, links: DataFrame, batch_id: int) -> None:
        """Count the links (``url``) of a batch into gold. Batch numbers rise; a closed batch is not counted again."""
        if self.holds(batch_id):
            return
        if self._labeler is None:
            lk = self.lookups
            self._labeler = HostLabeler(lk.tlds, lk.dns, lk.ip_ranges, lk.country_names, lk.categories, lk.ad_lines, materialize=True)
        counted = self._labeler.label(host_frequency(links))
        counted.write.mode("overwrite").parquet(f"{self.location}/batches/number={int(batch_id)}")
        self._close("batches", int(batch_id))
        if len(self._state()[1]) >= self.merge_after:
            self.merge()

    def merge(self) -> None:
        """Sum up all closed batches into a new base, partitioned by country."""
        _, batches = self._state()
        if batches:
            write_gold(self.read(), f"{self.location}/bases/number={batches[-1]}")
            self._close("bases", batches[-1])

    def read(self) -> DataFrame:
        """``primary_link, country, frequency, category, is_ad`` over all closed batches."""
        base, batches = self._state()
        folders = ([] if base is None else [f"{self.location}/bases/number={base}"]) + [f"{self.location}/batches/number={n}" for n in batches]
        parts = [self.spark.read.schema(schemas.GOLD).parquet(folder) for folder in folders]
        if not parts:
            return self.spark.createDataFrame([], schemas.GOLD).select(*schemas.GOLD_COLUMNS)
        if len(parts) == 1:
            return parts[0].select(*schemas.GOLD_COLUMNS)
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        summed = rows.groupBy("primary_link", "country").agg(
            F.sum("frequency").alias("frequency"), F.first("category").alias("category"), F.first("is_ad").alias("is_ad")
        )
        return summed.select(*schemas.GOLD_COLUMNS)
