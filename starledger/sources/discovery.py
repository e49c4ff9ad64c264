"""File routing and the incremental file-name mark.

The landing folder is seen as a listing table (`file_id`, `file_name`, `landed_at`), whether it
comes from a snapshot or from `list_landing_folder`. Files are routed to feeds by case-sensitive
name pattern, and a feed's new files are those whose base name sorts strictly after its mark, in
binary (code point) order, which is Spark's string order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starledger.sources.feeds import FEEDS, SOURCE_FILE, feed, feed_of


def route_files(listing: DataFrame) -> DataFrame:
    """Listed files that belong to a feed, with the feed name; other names are left out."""
    return listing.select("file_id", feed_of("file_name").alias("feed"), "file_name", "landed_at").where(
        F.col("feed").isNotNull()
    )


def files_after_mark(listing: DataFrame, feed_name: str, mark: str | None) -> DataFrame:
    """Files of one feed whose name sorts strictly after `mark`; every file of the feed when there
    is no mark."""
    f = feed(feed_name)
    files = listing.where(f.owns("file_name"))
    if mark is not None:
        files = files.where(F.col("file_name") > F.lit(mark))
    return files.select("file_id", "file_name")


def mark_of(staged: DataFrame, feed_name: str) -> DataFrame:
    """One row (feed, mark): the greatest source_file among the feed's staged rows, NULL if none.
    A filter on `source_file` above a stored mark prunes Parquet row groups by their statistics."""
    f = feed(feed_name)
    return staged.where(f.owns(SOURCE_FILE)).agg(F.max(SOURCE_FILE).alias("mark")).select(
        F.lit(f.name).alias("feed"), "mark"
    )


def marks_from_staging(spark: SparkSession, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Each feed's mark derived from what its staging table holds. Header-only files leave no
    staged row, so they never set the mark."""
    parts = [mark_of(staged[f.name], f.name) for f in FEEDS if f.name in staged]
    if not parts:
        schema = StructType([StructField("feed", StringType()), StructField("mark", StringType())])
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
