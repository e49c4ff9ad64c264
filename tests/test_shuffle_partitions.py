"""Scan and shuffle partitions that follow the size of the tables read."""

from __future__ import annotations

import pytest

from starledger.session import TARGET_SHUFFLE_PARTITION_BYTES, limit_scan_partitions, raise_shuffle_partitions
from starledger.sources import snapshot

SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture
def partitions(spark):
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, "8")
    yield lambda: int(spark.conf.get(SETTING))
    spark.conf.set(SETTING, before)


def test_large_inputs_get_more_partitions_and_small_ones_take_none_away(spark, partitions):
    raise_shuffle_partitions(spark, 20 * TARGET_SHUFFLE_PARTITION_BYTES + 1)
    assert partitions() == 21
    for size in (TARGET_SHUFFLE_PARTITION_BYTES, 0, None):
        raise_shuffle_partitions(spark, size)
        assert partitions() == 21


def test_reading_a_large_table_raises_the_number(spark, partitions, tmp_path, monkeypatch):
    spark.range(1000).write.parquet(str(tmp_path / "txn_feed.parquet"))
    monkeypatch.setattr(snapshot, "estimated_size_bytes", lambda table: 30 * TARGET_SHUFFLE_PARTITION_BYTES)
    assert snapshot.read_feed_table(spark, str(tmp_path), "transactions").count() == 1000
    assert partitions() == 30


@pytest.fixture
def scan_bytes(spark):
    setting, opening = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = {s: spark.conf.get(s) for s in (setting, opening)}
    spark.conf.set(setting, str(8 * TARGET_SHUFFLE_PARTITION_BYTES))
    yield lambda: int(spark.conf.get(setting))
    for name, value in before.items():
        spark.conf.set(name, value)


def test_tasks_read_less_at_once_of_a_large_table(spark, partitions, scan_bytes, tmp_path, monkeypatch):
    spark.range(1000).write.parquet(str(tmp_path / "txn_feed.parquet"))
    for times, wanted in ((1, 8), (3, 1)):
        size = times * spark.sparkContext.defaultParallelism * TARGET_SHUFFLE_PARTITION_BYTES
        monkeypatch.setattr(snapshot, "estimated_size_bytes", lambda table, size=size: size)
        assert snapshot.read_feed_table(spark, str(tmp_path), "transactions").count() == 1000
        assert scan_bytes() == wanted * TARGET_SHUFFLE_PARTITION_BYTES
    limit_scan_partitions(spark, size, 2 * TARGET_SHUFFLE_PARTITION_BYTES)
    assert scan_bytes() == TARGET_SHUFFLE_PARTITION_BYTES


def test_small_files_still_share_tasks(spark, scan_bytes, tmp_path):
    spark.range(40).repartition(40).write.parquet(str(tmp_path / "rows"))

    def tasks() -> int:
        return spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions()

    before = tasks()
    limit_scan_partitions(spark, 1 << 40, 1 << 20)
    assert scan_bytes() == 1 << 20
    assert tasks() <= before
