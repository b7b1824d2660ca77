"""Numbers for archive files, so that the id of a link says which file it came from.

A registry gives each file a number, once and for good. A link's id is its
file's number and its place in the file, so two links never share an id and a
file that is read again gives the ids that it gave before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.config import stored

#: Bits of an id for the place of a link in its file; the rest numbers about two billion files.
PLACE_BITS = 32

_SCHEMA = "path string, file_no bigint"


class FileRegistry:
    """The numbered files of one link table, stored at ``location``. One run at a time may add files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    def files(self) -> DataFrame:
        """``path, file_no`` of every file numbered so far."""
        try:
            return self.spark.read.schema(_SCHEMA).parquet(self.location)
        except AnalysisException:  # no file has a number yet
            return self.spark.createDataFrame([], _SCHEMA)

    def add(self, paths: DataFrame) -> DataFrame:
        """Number the files of ``paths`` (``path``) that have no number yet, in path order, and return all numbers.

        To number files by a listing, whatever order they arrive in, add the
        whole listing before the first of them is read. Sorting and counting
        are spread over all tasks; only one count for each goes through one.
        """
        known = self.files()
        fresh = paths.select("path").distinct().join(known, "path", "left_anti")
        dealt = stored(fresh.repartitionByRange("path").select("path", F.spark_partition_id().alias("part")), "new_files")
        if dealt.isEmpty():
            return known
        last = known.agg(F.max("file_no")).first()[0]
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
        place = F.row_number().over(Window.partitionBy("part").orderBy("path"))
        numbered = dealt.withColumn("place", place).join(offsets, "part")
        start = 0 if last is None else int(last) + 1
        numbered.select("path", (F.col("offset") + F.col("place") - 1 + start).alias("file_no")).write.mode("append").parquet(self.location)
        return self.files()


def with_link_ids(links: DataFrame, files: DataFrame) -> DataFrame:
    """``links`` (``path, record_index, url``) with a 64-bit ``id`` each.

    A link's place in its file follows from the page's position and the URL,
    so it does not depend on how the file was read.
    """
    place = F.row_number().over(Window.partitionBy("path").orderBy("record_index", "url"))
    numbered = links.withColumn("_place", place).join(files, "path")
    return numbered.withColumn("id", F.shiftleft("file_no", PLACE_BITS) + F.col("_place")).drop("_place", "file_no")
