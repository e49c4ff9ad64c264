"""Plan shapes, approximate reports within their error bounds, and operators without reference SQL
checked against brute force. Hand-written rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from starledger.operators.components import connected_components
from starledger.operators.lookup import left_lookup
from starledger.plans import catalog
from starledger.sources import replay


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_stays_in_the_jvm(spark, sf001):
    s = catalog.Star(spark, sf001)
    for df in (s.int_customers, s.fact):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_dedup_limits_before_the_shuffle(spark, sf001):
    text = catalog.Star(spark, sf001).int_transactions._jdf.queryExecution().executedPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_fact_broadcasts_its_small_lookup(spark, sf001):
    text = catalog.Star(spark, sf001).fact._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_feed_filter_reaches_the_scan(spark, sf001):
    text = catalog.Star(spark, sf001).int_accounts._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(source_file,accounts)" in text


def test_hot_key_split_matches_plain_join(spark):
    probe = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 1), (None, 2), ("zz", 3)], "k string, v int")
    lookup = spark.createDataFrame([("hot", "H"), ("a", "A")], "k string, name string")
    split = left_lookup(probe, lookup, "k", broadcast_limit=0, hot_keys=["hot"])
    plain = probe.join(lookup, "k", "left")
    assert sorted(map(tuple, split.select("k", "v", "name").collect()), key=str) == sorted(
        map(tuple, plain.select("k", "v", "name").collect()), key=str
    )


def test_approx_distinct_within_five_percent(spark, sf01):
    s = catalog.Star(spark, sf01)
    exact = {
        r[0]: r[1]
        for r in s.fact.groupBy("transaction_date").agg(F.countDistinct("dim_account_id")).collect()
    }
    for r in catalog.approx_distinct_accounts_per_day(spark, sf01).collect():
        assert abs(r["approx_accounts"] - exact[r["transaction_date"]]) <= 0.05 * exact[r["transaction_date"]]


def test_approx_quantiles_within_one_percent_of_rank(spark, sf01):
    s = catalog.Star(spark, sf01)
    named = s.fact.join(s.dim_transaction_type, "dim_transaction_type_id", "left")
    groups = defaultdict(list)
    for r in named.select("transaction_type", F.col("amount").cast("double")).collect():
        groups[r[0]].append(r[1])
    for r in catalog.approx_amount_quantiles_by_type(spark, sf01).collect():
        values = sorted(groups[r["transaction_type"]])
        n = len(values)
        assert r["row_count"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_segments_cover_active_customers(spark, sf001):
    seg = catalog.customer_activity_segments(spark, sf001)
    rows = seg.collect()
    active = catalog.Star(spark, sf001).fact.where(F.col("dim_customer_id").isNotNull()).select("dim_customer_id").distinct().count()
    assert len(rows) == active == len({r["customer_id"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(4))


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    groups = defaultdict(list)
    for node, group in edges:
        groups[group].append(node)
        find(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_components_match_union_find(spark):
    edges = [(f"n{i:02d}", "hot") for i in range(30)]
    edges += [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("c", "g3"), ("d", "g3"), ("e", "g4"), ("f", "g5")]
    df = spark.createDataFrame(edges, "node string, group string")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert got == brute_components(edges)


CUST = "customer_id string, first_name string, last_name string, date_of_birth string, address string, city string, state string, zip string, source_file string"


def brute_replay(listing, first=dt.date(2024, 1, 2), last=dt.date(2025, 6, 30)):
    marks, selected = {}, []
    day = first
    while day <= last:
        run_at = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        for feed in ("accounts", "customers", "transactions"):
            visible = [n for n, at in listing if n.startswith(feed) and n.endswith(".csv") and at < run_at]
            new = [n for n in visible if feed not in marks or n > marks[feed]]
            selected += [(feed, n, day) for n in new]
            if new:
                marks[feed] = max(new + ([marks[feed]] if feed in marks else []))
        day += dt.timedelta(days=1)
    return selected


def test_replay_matches_day_by_day_runs(spark):
    utc = dt.timezone.utc
    listing = [
        ("accounts_20240101_0001.csv", dt.datetime(2024, 1, 1, 3, tzinfo=utc)),
        ("accounts_20240103_0001.csv", dt.datetime(2024, 1, 3, 3, tzinfo=utc)),
        ("accounts_20240102_0001.csv", dt.datetime(2024, 1, 9, 3, tzinfo=utc)),
        ("accounts_20240110_0001.csv", dt.datetime(2024, 1, 10, 0, tzinfo=utc)),
        ("transactions_20240105_0001.csv", dt.datetime(2024, 1, 5, 23, 59, tzinfo=utc)),
        ("transactions_20240105_0001.csv.tmp", dt.datetime(2024, 1, 5, 23, 0, tzinfo=utc)),
        ("Transactions_20240106_0001.csv", dt.datetime(2024, 1, 6, tzinfo=utc)),
    ]
    df = spark.createDataFrame([(i, n, at) for i, (n, at) in enumerate(listing)], "file_id long, file_name string, landed_at timestamp")
    whole = replay.replay(df)
    got = sorted(tuple(r) for r in replay.replay_daily_ingest(whole).collect())
    assert got == sorted(brute_replay(listing))
    late = {r["file_name"]: r["mark"] for r in replay.late_file_audit(whole).collect()}
    assert late == {"accounts_20240102_0001.csv": "accounts_20240103_0001.csv"}
    from starledger.sources.tables import TableStore
    from tests.test_ingest_tables import scratch

    for restart in (dt.date(2024, 1, 3), dt.date(2024, 1, 9), dt.date(2024, 1, 10)):
        store = TableStore(spark, scratch(spark, "replay"))
        replay.replay_stretch(store, df, replay.DEFAULT_FIRST_RUN, restart)
        replay.replay_stretch(store, df, replay.DEFAULT_FIRST_RUN, replay.DEFAULT_LAST_RUN)
        decisions = replay.replayed_decisions(store, df)
        assert sorted(tuple(r) for r in replay.replay_daily_ingest(decisions).collect()) == got
        assert {r["file_name"]: r["mark"] for r in replay.late_file_audit(decisions).collect()} == late


def test_segments_assign_the_nearest_centre(spark, sf001):
    import numpy as np

    from starledger.plans import segments

    s = catalog.Star(spark, sf001)
    features = segments.activity_features(s.fact, s.dim_customers)
    model = segments.fit_segments(features)
    centres = np.array(model.stages[-1].clusterCenters())
    scored = model.transform(features).select("features", "segment").collect()
    for row in scored:
        distances = ((centres - row["features"].toArray()) ** 2).sum(axis=1)
        assert distances[row["segment"]] <= distances.min() + 1e-9


def test_table_summary_matches_the_schema(spark, sf001):
    from starledger.sources.snapshot import read_feed_table

    table = read_feed_table(spark, sf001, "accounts")
    rows = catalog.table_summary(spark, sf001).orderBy("position").collect()
    total = table.count()
    assert [(r.position, r.column_name, r.data_type, r.row_count) for r in rows] == [
        (i + 1, f.name, f.dataType.simpleString(), total) for i, f in enumerate(table.schema.fields)
    ]


def test_large_lookup_shuffles_and_splits_hot_accounts(spark, sf001):
    from starledger.plans import star

    s = catalog.Star(spark, sf001)
    hot = ["900000000101"]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.fact_transactions(s.int_transactions, s.dim_accounts, s.dim_customers, broadcast_limit=0, hot_account_ids=hot)
        text = fact._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in text and "Union" in text
        split_rows = sorted(map(tuple, fact.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert split_rows == sorted(map(tuple, s.fact.collect()), key=str)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    def run():
        s = catalog.Star(spark, sf001)
        listing = catalog.read_listing(spark, sf001)
        frames = [s.int_transactions, s.fact, replay.feed_arrival_lateness(listing), replay.replay(listing)]
        return [sorted(map(tuple, df.collect()), key=str) for df in frames]

    previous = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        pacific = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == pacific
