"""Session-level helpers: where jobs keep their intermediate tables.

Jobs that write tables (silver, gold, ledgers, streaming checkpoints) put them
under the shared folder the session names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark).rstrip('/')}/linkloom/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder that later runs find again, in later sessions too if they set ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/linkloom/{name}"


def local_path(path: str) -> str:
    """Turn a ``file:`` URI into a plain path for Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder and return it as read back.

    The plan runs once however often the result is used, a lost executor costs
    a re-read instead of a recomputation, and joins see the real size of the
    files when Spark picks between broadcasting and shuffling. Adaptive
    execution sizes the written partitions by their bytes.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settings_for_input(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of link or archive data.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    (at least two per core); scan splits are 256 MiB; adaptive execution
    coalesces small partitions and splits skewed join partitions at runtime.
    Streaming state (running counts, first appearances) grows with distinct
    hosts and URLs, so it is kept in RocksDB on local disk rather than on the
    JVM heap. A stream lists the files of each batch again, with a task for each
    file unless their number is set.
    Pass the result to ``SparkSession.builder.config(map=...)`` when building
    the session; the library itself never changes session settings.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
