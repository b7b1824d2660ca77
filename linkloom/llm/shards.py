"""Cuts a corpus into contiguous shards of nearly equal size in bytes.

Rows are dealt out by id range. The totals of these ranges give every range its
starting offset, a running sum inside each range gives every row its place in
the whole corpus, and the corpus is cut at equal distances. Only ids and sizes
are shuffled, never texts, and no task sees more than one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.config import stored

#: Bytes that each row takes besides its text.
ROW_BYTES = 8


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row.

    Ids never fall from one shard to the next, and a shard's size is off the
    mean by at most one row's size. ``slot`` counts a shard's rows from 0. A
    null text has size ``ROW_BYTES`` and checksum 0. Null ids come first, and
    rows with equal ids, however many, keep the order they are read in.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("read"),
        ),
        "sizes",
    )
    ranged = stored(rows.repartitionByRange("doc_id", "read").withColumn("part", F.spark_partition_id()), "ranged_sizes")
    # One row per range, so these two tables are bounded by the number of partitions.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"), F.sum("bytes").over(whole).alias("bytes"),
    )
    place = Window.partitionBy("part").orderBy("doc_id", "read")
    middle = F.col("bytes_before") + F.sum("size").over(place) - F.col("size") / 2
    placed = (
        ranged.join(F.broadcast(offsets), "part")
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("bytes")), F.lit(shards - 1)).cast("int"))
        .withColumn("row", F.col("rows_before") + F.row_number().over(place))
    )
    placed = stored(placed.select("doc_id", "size", "text_crc32", "shard", "row"), "placed")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
