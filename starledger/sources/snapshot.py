"""Landing-folder snapshots stored as Parquet tables.

A snapshot folder holds one Parquet table per landing table: `customer_feed`, `account_feed` and
`txn_feed` (the rows of each feed file exactly as text, with the base name of the file in
`source_file`) and `feed_files` (the folder listing with `file_id`, `file_name`, `landed_at`).
Account statements, delivered to a folder of their own, are in `balance_feed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.lookup import estimated_size_bytes
from starledger.operators.partitioning import spread_narrow_scan
from starledger.session import limit_scan_partitions, raise_shuffle_partitions

FEED_TABLES = {"customers": "customer_feed", "accounts": "account_feed", "transactions": "txn_feed"}
LISTING_TABLE = "feed_files"
BALANCE_TABLE = "balance_feed"
LANDING_TABLES = ("customer_feed", "account_feed", "txn_feed", "feed_files")


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the snapshot. The session gets scan and shuffle partitions that suit its size."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    size = estimated_size_bytes(table)
    raise_shuffle_partitions(spark, size)
    limit_scan_partitions(spark, size)
    return spread_narrow_scan(table)


def read_feed_table(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return read_snapshot_table(spark, folder, FEED_TABLES[feed])


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshot_table(spark, folder, LISTING_TABLE)
