"""Incremental ingest (batch and streaming) and stored tables, on small CSV files written here.

The CSV rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starledger.sources.tables import STAGING, TRANSFORMED, TableStore

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
HEADER = "account_id,customer_id,account_type,opening_date,balance\n"


def write(folder, name, body):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(body)


def scratch(spark, purpose):
    from starledger.session import ensure_checkpoint_dir

    base = ensure_checkpoint_dir(spark).removeprefix("file:")
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{purpose}-", dir=base)


def staged_files(df):
    return sorted({r[0] for r in df.select("source_file").collect()})


def stopped_before_its_switch(spark, warehouse: str) -> TableStore:
    """A store whose writes end before they come into force."""

    def stop(*_):
        raise InterruptedError

    store = TableStore(spark, warehouse)
    store._switch = stop
    return store


def test_failed_overwrite_leaves_the_table(spark):
    store = TableStore(spark, scratch(spark, "warehouse"))
    rows = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, day string")
    store.overwrite(rows, TRANSFORMED, "t", ("day",))
    broken = rows.withColumn("v", F.when(F.col("v") == 2, F.raise_error(F.lit("made up for the test")).cast("int")).otherwise(9))
    for replace in (None, ["2024-01-01", "2024-01-02"]):
        with pytest.raises(Exception, match="made up"):
            store.overwrite(broken, TRANSFORMED, "t", ("day",), replace=replace)
        assert sorted(r.v for r in store.read(TRANSFORMED, "t").collect()) == [1, 2]


def test_a_table_can_be_written_back_to_itself(spark):
    store = TableStore(spark, scratch(spark, "warehouse"))
    schema = T.StructType().add("v", "integer").add("day", "string")
    store.overwrite(spark.createDataFrame([(1, "a=b/c"), (2, "x"), (3, None)], schema), TRANSFORMED, "t", ("day",))
    stored = store.read(TRANSFORMED, "t", schema)
    store.overwrite(stored.where("v != 2").withColumn("v", F.col("v") * 10), TRANSFORMED, "t", ("day",), replace=["a=b/c", None, "x"])
    store.append(spark.createDataFrame([(4, "y")], schema), TRANSFORMED, "t", ("day",))
    store.overwrite(spark.createDataFrame([(5, None)], schema), TRANSFORMED, "t", ("day",), replace=[None])
    assert sorted(map(tuple, store.read(TRANSFORMED, "t", schema).collect()), key=str) == [(10, "a=b/c"), (4, "y"), (5, None)]
    store.overwrite(stored.limit(0), TRANSFORMED, "t", ("day",), replace=["a=b/c", "y", None])
    assert store.read(TRANSFORMED, "t", schema).count() == 0


def test_partitioned_overwrite_leaves_no_stale_partition(spark):
    store = TableStore(spark, scratch(spark, "warehouse"))
    old = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "v int, transaction_date date")
    new = spark.createDataFrame([(3, dt.date(2024, 12, 1))], "v int, transaction_date date")
    store.overwrite(old, TRANSFORMED, "t", ("transaction_date",))
    store.overwrite(new, TRANSFORMED, "t", ("transaction_date",))
    rows = store.read(TRANSFORMED, "t").collect()
    assert [(r.v, r.transaction_date) for r in rows] == [(3, dt.date(2024, 12, 1))]


def test_append_widens_schema(spark):
    store = TableStore(spark, scratch(spark, "warehouse"))
    store.append(spark.createDataFrame([("a",)], "x string"), STAGING, "s")
    store.append(spark.createDataFrame([("b", "2")], "x string, y string"), STAGING, "s")
    rows = sorted(tuple(r) for r in store.read(STAGING, "s", merge_schema=True).select("x", "y").collect())
    assert rows == [("a", None), ("b", "2")]


def test_empty_partitioned_write_is_measured(spark):
    from pyspark.sql import Observation

    store = TableStore(spark, scratch(spark, "warehouse"))
    observed = Observation("empty-write")
    empty = spark.createDataFrame([], "v int, transaction_date date")
    store.overwrite(empty, TRANSFORMED, "t", ("transaction_date",), observe=(observed, [F.count(F.lit(1)).alias("rows")]))
    assert observed.get["rows"] == 0
