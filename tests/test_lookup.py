"""Joins with a few rows chosen from a large table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger.operators.lookup import broadcast_if_small
from starledger.sources.tables import materialise


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_few_keys_are_sent_to_the_other_table(spark, limit, broadcast):
    table = spark.range(5_000_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("name"))
    keys = broadcast_if_small(materialise(table.where("name is null or name < '1000001'").select(F.col("name").alias("key"))), limit)
    found = table.join(keys, table["name"].eqNullSafe(keys["key"]), "left_semi")
    assert ("BroadcastHashJoin" in found._jdf.queryExecution().sparkPlan().toString()) == broadcast
    assert {r.name for r in found.collect()} == {None, "1", "10", "100", "1000", "10000", "100000", "1000000"}
