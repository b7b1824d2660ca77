"""Fitting joins and partitions to the size of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 256 << 20
#: Bytes of large values for each row that is handed to Python.
BYTES_PER_ROW = 1024


def broadcast_names(names: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast a stored one-column table of texts if they hold at most ``max_bytes``.

    Meant for lists that select rows with large bodies, where Spark's own limit
    would make it shuffle the bodies. Beyond ``max_bytes`` Spark picks the join.
    """
    held = names.select(F.sum(F.octet_length(names.columns[0]))).first()[0] or 0
    return F.broadcast(names) if held <= max_bytes else names


def spread_for_python(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before a Python stage when the input has
    fewer partitions than the cluster has task slots (a file stored as one
    row group arrives as one partition). Inputs already split that finely
    are left alone, so large scans pay no extra shuffle.

    ``df`` should be a scan with filters or joins to small stored tables, as
    Spark runs any shuffle in it to tell its partitions."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def padded_for_python(df: DataFrame, column: str) -> DataFrame:
    """``df`` with an empty row after each row for every ``BYTES_PER_ROW`` of ``column``, and ``_row``, which is 0 in the real rows.

    Spark hands Python a fixed number of rows at a time, however large they
    are. Among empty rows a worker holds few large ones at a time, and its
    memory follows neither their size nor their number. Keep the rows where
    ``_row`` is 0 afterwards. The Python function has to be marked as not
    deterministic, or Spark drops the empty rows before it.
    """
    size = F.coalesce(F.octet_length(column), F.lit(0))
    rows = df.select("*", F.explode(F.sequence(F.lit(0), F.floor(size / BYTES_PER_ROW).cast("int"))).alias("_row"))
    return rows.select("_row", *[F.when(F.col("_row") == 0, F.col(c)).alias(c) for c in df.columns])
