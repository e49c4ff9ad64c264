"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.operators.lookup import estimated_size_bytes

# Below this estimated size a narrow scan is cheaper to process where it is than to redistribute.
SPREAD_MIN_BYTES = 4 * 1024 * 1024


def spread_narrow_scan(df: DataFrame, min_bytes: int = SPREAD_MIN_BYTES) -> DataFrame:
    """Round-robin a scan over all cores when it yields fewer tasks than the cluster has cores
    and is large enough to matter (a single large file with one row group is read by one task,
    and everything fused with the scan would run in that task too). A scan that already has
    enough splits, as data sets of many files do, is returned unchanged, adding no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    size = estimated_size_bytes(df)
    if size is None or size < min_bytes:
        return df
    return df.repartition(cores)
