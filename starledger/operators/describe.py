"""Table description: counts, schema summaries, previews and distinct values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its total row count, repeats and NULL rows included.
    The counts run as one distributed job: a union of per-table global aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    if not parts:
        schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column in schema order: 1-based position, name, simple SQL type name, and the
    table's total row count on every row. The column list is plan metadata, so it is exploded from
    literals next to the single global count: one aggregate over the data, no join."""
    columns = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast(IntegerType()).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(columns), "row_count")


def preview(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first `n` rows in a fixed order (ascending, NULL first). Spark plans this as a
    distributed top-k: each partition keeps its best `n` rows before a single merge."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of one column, compared exactly."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()
