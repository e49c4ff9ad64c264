"""Session helpers: the shared working folder and recommended settings.

Intermediate tables and streaming checkpoints go under the shared folder the cluster names in
`spark.checkpoint.dir`. Only a local session without that setting gets a fresh private temporary
folder; a cluster session without it is an error, because a machine-local folder is not visible to
other executors and does not survive losing one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings the plans rely on at scale: adaptive execution re-plans joins and partition counts
# from runtime sizes and splits skewed join partitions; streaming state (the survivor of every
# transaction id) lives in RocksDB off the JVM heap rather than in executor memory.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A few years of daily partitions are listed by the driver; a distributed listing job only
    # pays off for far more folders.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

# Shuffle partitions are sized so that each holds about this much data before adaptive
# execution coalesces small ones; large enough partitions keep task overhead low, small enough
# ones fit in executor memory without spilling.
# Sizes are Catalyst estimates of the (compressed) input. Sorting feed rows takes 15 to 40 times as much memory.
TARGET_SHUFFLE_PARTITION_BYTES = 16 * 1024 * 1024


def apply_recommended_settings(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_SETTINGS.items():
        spark.conf.set(k, v)


def size_shuffle_partitions(spark: SparkSession, input_bytes: int | None, target_bytes: int = TARGET_SHUFFLE_PARTITION_BYTES) -> int:
    """Set the shuffle partition count for an input of `input_bytes` (at least the cluster's
    parallelism); adaptive execution starts from it and coalesces partitions that turn out small.
    Returns the count used."""
    cores = spark.sparkContext.defaultParallelism
    wanted = cores if not input_bytes else max(cores, -(-int(input_bytes) // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(wanted))
    return wanted


def raise_shuffle_partitions(spark: SparkSession, input_bytes: int | None, target_bytes: int = TARGET_SHUFFLE_PARTITION_BYTES) -> None:
    """Let shuffles have as many partitions as an input of `input_bytes` asks for. With a fixed number, the
    memory of a task grows with the input. A session that has more partitions keeps them."""
    wanted = -(-int(input_bytes or 0) // target_bytes)
    for setting in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"):
        present = spark.conf.get(setting, None)
        if present is not None and int(present) < wanted:
            spark.conf.set(setting, str(wanted))


def limit_scan_partitions(spark: SparkSession, input_bytes: int | None, target_bytes: int = TARGET_SHUFFLE_PARTITION_BYTES) -> None:
    """Let a task read at most `target_bytes` of files, if an input of `input_bytes` keeps all cores busy that way.
    Tasks sort or count the rows they scan before a shuffle, so their memory grows with what they read.
    A session that reads less at once keeps its setting. Small files are counted with less overhead then, so that
    a task still takes as many of them, and a folder of many files doesn't fall into as many tasks."""
    present = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if present > target_bytes and int(input_bytes or 0) > target_bytes * spark.sparkContext.defaultParallelism:
        opening = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
        spark.conf.set("spark.sql.files.openCostInBytes", str(opening * target_bytes // present))
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables or checkpoints under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/starledger-{purpose}-{uuid.uuid4().hex[:12]}"
