"""How many files partitioned writes make, and what they move."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import partial

from pyspark.sql import functions as F

from starledger.plans import star
from starledger.sources.tables import TableStore

RUN = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def test_without_adaptive_execution_a_partition_is_one_file(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        store.overwrite(spark.range(0, 400, 1, 8).select("id", (F.col("id") % 5).alias("day")), "transformed", "t", ("day",))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 5
    assert store.read("transformed", "t").count() == 400


def test_keys_of_a_stored_fact_are_made_after_its_rows_are_dealt_out(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    transactions = spark.createDataFrame(
        [("t1", "a1", "fee", Decimal(1), day), ("t2", "a2", "fee", Decimal(2), day), ("t3", None, None, Decimal(3), day)],
        "transaction_id string, account_id string, transaction_type string, amount decimal(38,22), transaction_date date",
    )
    accounts = spark.createDataFrame([("k1", "a1", "c1"), ("k3", "a3", "c1")], "dim_account_id string, account_id string, customer_id string")
    customers = spark.createDataFrame([("k", "c1")], "dim_customer_id string, customer_id string")
    matched = star.matched_transactions(transactions, accounts, customers)
    assert not [c for c in matched.columns if c.startswith(("dim_", "fact_"))]
    store = TableStore(spark, str(tmp_path))
    store.overwrite(matched, "curated", "fact", ("transaction_date",), complete=partial(star.with_keys, run_ts=RUN))
    want = star.fact_transactions(transactions, accounts, customers, RUN)
    stored = store.read("curated", "fact", want.schema)
    assert sorted(map(str, stored.collect())) == sorted(map(str, want.collect()))
    assert {r.transaction_id: r.dim_customer_id is not None for r in stored.collect()} == {"t1": True, "t2": False, "t3": False}
