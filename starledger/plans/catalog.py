"""Query catalogue over a landing snapshot folder.

Each function takes a SparkSession and the folder holding the landing tables (see
`starledger.sources.snapshot`) and returns a lazy DataFrame; nothing is collected. Run parameters
use their documented defaults: run timestamp 2025-01-01 00:00:00 UTC, the default allowed account
types, and the pseudonymisation key from the session setting `spark.starledger.hmacKey`, falling
back to the sample key below, which the published checks of the sample tables use. Production
callers of the plan functions always pass their own key; the plan functions have no default.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_key, date_parts, date_with_fallback, parse_iso_date, timestamp_literal
from starledger.functions.numbers import money_or_zero
from starledger.functions.privacy import hmac_sha256, mask_middle, surrogate_key
from starledger.functions.text import account_category, digits_only, transaction_category, trim_spaces
from starledger.operators import describe, filters
from starledger.operators.dedup import latest_by_key
from starledger.operators.lookup import left_lookup
from starledger.plans import (
    cleanse, corrections, customers, day_summaries, incremental, pipeline, reports, segments, star, transaction_index,
)
from starledger.plans.cleanse import DEFAULT_ALLOWED_ACCOUNT_TYPES, DEFAULT_RUN_TS
from starledger.plans.schemas import HISTORY_SCHEMA
from starledger.session import work_dir
from starledger.sources import discovery, replay
from starledger.sources.ingest import read_staging, read_staging_raw
from starledger.sources.landing import staging_rows
from starledger.sources.tables import CURATED, STAGING, TRANSFORMED, TableStore, materialise
from starledger.sources.feeds import ACCOUNTS, CUSTOMERS, SOURCE_FILE, TRANSACTIONS
from starledger.sources.snapshot import BALANCE_TABLE, LANDING_TABLES, read_feed_table, read_listing, read_snapshot_table

HMAC_KEY_SETTING = "spark.starledger.hmacKey"
# Key used by the published checks of the sample landing tables.
SAMPLE_HMAC_KEY = "test_salt"
PREVIEW_ORDER = ("transaction_id", SOURCE_FILE, "account_id", "transaction_date", "transaction_type", "amount", "description")


def hmac_key(spark: SparkSession) -> str:
    """The pseudonymisation key of the session. A setting that is there but empty is an error."""
    key = spark.conf.get(HMAC_KEY_SETTING, SAMPLE_HMAC_KEY)
    if not key:
        raise ValueError(f"{HMAC_KEY_SETTING} is empty")
    return key


class Star:
    """The cleansed tables and star schema of one snapshot, built lazily with default parameters."""

    def __init__(self, spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS):
        self.spark = spark
        self.folder = folder
        self.run_ts = run_ts
        self.customer_feed = read_feed_table(spark, folder, "customers")
        self.account_feed = read_feed_table(spark, folder, "accounts")
        self.txn_feed = read_feed_table(spark, folder, "transactions")
        self.int_customers = cleanse.cleanse_customers(self.customer_feed, hmac_key(spark), run_ts)
        self.int_accounts = cleanse.cleanse_accounts(self.account_feed, run_ts)
        self.int_transactions = cleanse.cleanse_transactions(self.txn_feed, run_ts)
        self.dim_customers = star.dim_customers(self.int_customers)
        self.dim_accounts = star.dim_accounts(self.int_accounts)
        self.dim_date = star.dim_date(self.int_transactions)
        self.dim_transaction_type = star.dim_transaction_type(self.int_transactions)
        self.matched_transactions = star.matched_transactions(self.int_transactions, self.dim_accounts, self.dim_customers)
        self.fact = star.with_keys(self.matched_transactions, run_ts)

    def store_fact(self, store: TableStore) -> DataFrame:
        """Overwrite the stored fact and return it."""
        store.overwrite(self.matched_transactions, CURATED, "fact_transactions", ("transaction_date",), complete=partial(star.with_keys, run_ts=self.run_ts))
        return pipeline.read_curated(store, "fact_transactions")


# Landing tables and file routing


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return describe.row_counts(spark, {t: read_snapshot_table(spark, folder, t) for t in LANDING_TABLES})


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe.table_summary(read_feed_table(spark, folder, "accounts"))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    txn = read_feed_table(spark, folder, "transactions")
    return describe.preview(txn, PREVIEW_ORDER, 10).select(*TRANSACTIONS.columns, SOURCE_FILE)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return describe.distinct_values(read_feed_table(spark, folder, "transactions"), "transaction_type")


def feed_file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.route_files(read_listing(spark, folder))


def incremental_file_filter(
    spark: SparkSession, folder: str, feed: str = "transactions", mark: str | None = "transactions_20240601_0001.csv"
) -> DataFrame:
    return discovery.files_after_mark(read_listing(spark, folder), feed, mark)


def ingest_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    staged = {f: read_feed_table(spark, folder, f) for f in ("customers", "accounts", "transactions")}
    return discovery.marks_from_staging(spark, staged)


# Scalar functions over whole tables


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    cust = read_feed_table(spark, folder, "customers")
    cols = ["customer_id", "first_name", "last_name", "city", "state"]
    return cust.select(*[trim_spaces(c).alias(c) for c in cols], SOURCE_FILE)


def lowercase_category(spark: SparkSession, folder: str) -> DataFrame:
    acc = describe.distinct_values(read_feed_table(spark, folder, "accounts"), "account_type")
    txn = describe.distinct_values(read_feed_table(spark, folder, "transactions"), "transaction_type")
    return acc.select(
        F.lit("account_type").alias("source"),
        F.col("account_type").alias("raw_value"),
        account_category("account_type").alias("category"),
    ).unionByName(
        txn.select(
            F.lit("transaction_type").alias("source"),
            F.col("transaction_type").alias("raw_value"),
            transaction_category("transaction_type").alias("category"),
        )
    )


def digits_only_query(spark: SparkSession, folder: str) -> DataFrame:
    zips = describe.distinct_values(read_feed_table(spark, folder, "customers"), "zip")
    return zips.select("zip", digits_only("zip").alias("zip_code"))


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    sources = [("customers", "date_of_birth"), ("accounts", "opening_date"), ("transactions", "transaction_date")]
    parts = [
        describe.distinct_values(read_feed_table(spark, folder, f), c).select(
            F.lit(c).alias("source"), F.col(c).alias("raw_value"), parse_iso_date(c).alias("parsed")
        )
        for f, c in sources
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def default_amount(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_feed_table(spark, folder, "transactions").select(F.col("amount").alias("raw_amount")).distinct()
    return raw.select("raw_amount", money_or_zero("raw_amount").alias("amount"))


def date_fallback(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    raw = read_feed_table(spark, folder, "transactions").select(F.col("transaction_date").alias("raw_date")).distinct()
    return raw.select("raw_date", date_with_fallback("raw_date", run_ts).alias("transaction_date"))


def surrogate_key_query(spark: SparkSession, folder: str) -> DataFrame:
    ids = read_feed_table(spark, folder, "transactions").select("transaction_id").distinct()
    return ids.select("transaction_id", surrogate_key("transaction_id").alias("sk"))


def _valid_dates(spark: SparkSession, folder: str) -> DataFrame:
    txn = read_feed_table(spark, folder, "transactions")
    return txn.select(parse_iso_date("transaction_date").alias("transaction_date")).where(
        F.col("transaction_date").isNotNull()
    ).distinct()


def date_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return _valid_dates(spark, folder).select("transaction_date", date_key("transaction_date").alias("date_key"))


def date_parts_query(spark: SparkSession, folder: str) -> DataFrame:
    return _valid_dates(spark, folder).select("transaction_date", *date_parts("transaction_date"))


# Privacy over whole tables


def pseudonymise_columns(spark: SparkSession, folder: str) -> DataFrame:
    cust = read_feed_table(spark, folder, "customers")
    key = hmac_key(spark)
    return cust.select(
        "customer_id",
        hmac_sha256("first_name", key).alias("first_name"),
        hmac_sha256("last_name", key).alias("last_name"),
        SOURCE_FILE,
    )


def mask_columns(spark: SparkSession, folder: str) -> DataFrame:
    cust = read_feed_table(spark, folder, "customers")
    return cust.select("customer_id", mask_middle("address").alias("address"), SOURCE_FILE)


def apply_pii_policy(spark: SparkSession, folder: str) -> DataFrame:
    from starledger.plans.privacy_policy import CUSTOMER_POLICY, apply_policy

    cust = read_feed_table(spark, folder, "customers")
    return apply_policy(cust, CUSTOMER_POLICY, hmac_key(spark)).select(*CUSTOMERS.columns, SOURCE_FILE)


# Row operators


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    txn = read_feed_table(spark, folder, "transactions").where(TRANSACTIONS.owns(SOURCE_FILE))
    order = [SOURCE_FILE, *TRANSACTIONS.columns]
    return latest_by_key(txn, F.col("transaction_id"), order).select(*TRANSACTIONS.columns, SOURCE_FILE)


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    acc = read_feed_table(spark, folder, "accounts")
    return filters.require_not_null(acc, ["account_id", "customer_id", "opening_date", "balance"])


def allow_list_filter(spark: SparkSession, folder: str, allowed=DEFAULT_ALLOWED_ACCOUNT_TYPES) -> DataFrame:
    acc = read_feed_table(spark, folder, "accounts")
    normed = acc.select("account_id", "account_type", account_category("account_type").alias("account_type_norm"), SOURCE_FILE)
    return filters.allow_list_filter(normed, "account_type_norm", allowed)


# Cleansing and the star schema, stored


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, work_dir(spark, "warehouse"))


def _stored_cleansed(spark: SparkSession, folder: str, feed_name: str) -> tuple[TableStore, DataFrame]:
    """Cleanse one feed, overwrite its cleansed table, and return the store and the stored table."""
    store = _store(spark)
    s = Star(spark, folder)
    df = {"customers": s.int_customers, "accounts": s.int_accounts, "transactions": s.int_transactions}[feed_name]
    pipeline.write_cleansed(store, feed_name, df)
    return store, pipeline.read_cleansed(store, feed_name)


def cleanse_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_cleansed(spark, folder, "customers")[1]


def cleanse_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_cleansed(spark, folder, "accounts")[1]


def cleanse_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_cleansed(spark, folder, "transactions")[1]


def quarantine_invalid_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Writes int_accounts and, beside it, the quarantine of the accounts it leaves out."""
    store, _ = _stored_cleansed(spark, folder, "accounts")
    pipeline.write_quarantine(store, cleanse.quarantine_accounts(read_feed_table(spark, folder, "accounts")))
    return pipeline.read_quarantine(store)


def _stored_curated(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one curated table with `df` and return the stored table."""
    store = _store(spark)
    store.overwrite(df, CURATED, name)
    return pipeline.read_curated(store, name)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_curated(spark, "dim_customers", Star(spark, folder).dim_customers)


def dim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_curated(spark, "dim_accounts", Star(spark, folder).dim_accounts)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_curated(spark, "dim_date", Star(spark, folder).dim_date)


def dim_transaction_type(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_curated(spark, "dim_transaction_type", Star(spark, folder).dim_transaction_type)


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrites the stored fact, partitioned by transaction_date, and returns it. The whole
    star is stored, dimensions first, by `build_star_schema`."""
    return Star(spark, folder).store_fact(_store(spark))


def join_account_lookup(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    lookup = s.dim_accounts.select("account_id", "dim_account_id", "customer_id")
    return star.resolve_accounts(s.int_transactions, lookup).select(
        "transaction_id", "account_id", "dim_account_id", "customer_id"
    )


def join_customer_via_account(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    lookup = star.account_customer_lookup(s.dim_accounts, s.dim_customers)
    return star.resolve_accounts(s.int_transactions, lookup).select(
        "transaction_id", "dim_account_id", "customer_id", "dim_customer_id"
    )


def join_date_lookup(spark: SparkSession, folder: str) -> DataFrame:
    # The stored dimension has its own size, and is small; that of a derived one is taken for the feed's.
    return star.attach_date_key(Star(spark, folder).int_transactions, dim_date(spark, folder)).select("transaction_id", "transaction_date", "dim_date_id")


def join_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return star.attach_type_key(Star(spark, folder).int_transactions, dim_transaction_type(spark, folder)).select(
        "transaction_id", "transaction_type", "dim_transaction_type_id"
    )


# Reports


def daily_totals_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_totals_by_type(Star(spark, folder).int_transactions)


def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.account_activity_summary(s.fact, s.dim_accounts)


def customer_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.customer_monthly_totals(s.fact, s.dim_customers)


def top_accounts_by_volume(spark: SparkSession, folder: str, k: int = reports.DEFAULT_TOP_K) -> DataFrame:
    s = Star(spark, folder)
    return reports.top_accounts_by_volume(s.fact, s.dim_accounts, k)


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.account_running_balance(s.fact, s.dim_accounts)


def monthly_type_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_type_rollup(Star(spark, folder).int_transactions)


def approx_distinct_accounts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_accounts_per_day(Star(spark, folder).fact)


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_amount_quantiles_by_type(Star(spark, folder).int_transactions)


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.customer_360(s.fact, s.dim_accounts, s.dim_customers)


def account_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_type_mix(Star(spark, folder).dim_accounts)


def dormant_accounts(spark: SparkSession, folder: str, cutoff=reports.DEFAULT_DORMANCY_CUTOFF) -> DataFrame:
    s = Star(spark, folder)
    return reports.dormant_accounts(s.fact, s.dim_accounts, cutoff)


def large_transaction_alerts(spark: SparkSession, folder: str, threshold=reports.DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    return reports.large_transaction_alerts(Star(spark, folder).fact, threshold)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_active_customers(Star(spark, folder).fact)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    lookup = s.dim_accounts.select("account_id", "dim_account_id")
    resolved = star.resolve_accounts(s.int_transactions, lookup)
    return reports.orphan_transactions(resolved, s.dim_accounts, s.account_feed)


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.referential_integrity_check(s.dim_accounts, s.dim_customers)


def late_transaction_report(spark: SparkSession, folder: str, max_lag_days: int = reports.DEFAULT_MAX_LAG_DAYS) -> DataFrame:
    return reports.late_transaction_report(read_feed_table(spark, folder, "transactions"), max_lag_days)


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_transaction_report(read_feed_table(spark, folder, "transactions"))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_quality_report(
        read_listing(spark, folder),
        read_feed_table(spark, folder, "customers"),
        read_feed_table(spark, folder, "accounts"),
        read_feed_table(spark, folder, "transactions"),
    )


def structuring_alerts(
    spark: SparkSession, folder: str, threshold=reports.DEFAULT_REPORTING_THRESHOLD, window_days: int = reports.DEFAULT_STRUCTURING_DAYS
) -> DataFrame:
    s = Star(spark, folder)
    return reports.structuring_alerts(s.fact, s.dim_accounts, threshold, window_days)


def account_balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return reports.account_balance_reconciliation(s.fact, s.dim_accounts, read_snapshot_table(spark, folder, BALANCE_TABLE))


# File history


REPLAY_RESTART = dt.date(2024, 6, 30)


def _replayed(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the landing history in two stretches, the second restarting from stored marks."""
    store = _store(spark)
    listing = read_listing(spark, folder)
    replay.replay_stretch(store, listing, replay.DEFAULT_FIRST_RUN, REPLAY_RESTART)
    replay.replay_stretch(store, listing, replay.DEFAULT_FIRST_RUN, replay.DEFAULT_LAST_RUN)
    return replay.replayed_decisions(store, listing)


def replay_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return replay.replay_daily_ingest(_replayed(spark, folder))


def late_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return replay.late_file_audit(_replayed(spark, folder))


# Stored tables

BATCH_SPLIT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
LATER_RUN_TS = DEFAULT_RUN_TS


def landed_batches(rows: DataFrame, listing: DataFrame, split: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Feed rows split by when their file first landed: before `split`, and the rest (which
    includes rows of files missing from the listing). The listing is reduced to one row per file
    name, so the lookup is checked for broadcast like any other."""
    first_landing = listing.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(F.min("landed_at").alias("landed_at"))
    landed = left_lookup(rows, first_landing, SOURCE_FILE)
    early_cond = F.coalesce(F.col("landed_at") < timestamp_literal(split), F.lit(False))
    early = landed.where(early_cond).drop("landed_at")
    late = landed.where(~early_cond).drop("landed_at")
    return early, late


def read_staged_table(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    accounts = read_feed_table(spark, folder, "accounts").where(ACCOUNTS.owns(SOURCE_FILE))
    staged = accounts.select(
        *ACCOUNTS.typed_columns(), timestamp_literal(DEFAULT_RUN_TS).alias("ingestion_timestamp"), SOURCE_FILE
    )
    store.append(staged, STAGING, ACCOUNTS.staging_table)
    return describe.row_counts(
        spark,
        {
            ACCOUNTS.staging_table: read_staging(store, ACCOUNTS),
            TRANSACTIONS.staging_table: read_staging(store, TRANSACTIONS),
        },
    )


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    store.overwrite(read_feed_table(spark, folder, "customers"), TRANSFORMED, ACCOUNTS.cleansed_table)
    store.overwrite(Star(spark, folder).int_accounts, TRANSFORMED, ACCOUNTS.cleansed_table)
    return store.read(TRANSFORMED, ACCOUNTS.cleansed_table)


def overwrite_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    transactions = Star(spark, folder).int_transactions
    store.overwrite(transactions, TRANSFORMED, TRANSACTIONS.cleansed_table, partition_by=("transaction_date",))
    december = transactions.where(
        (F.col("transaction_date") >= F.lit(dt.date(2024, 12, 1))) & (F.col("transaction_date") < F.lit(dt.date(2025, 1, 1)))
    )
    store.overwrite(december, TRANSFORMED, TRANSACTIONS.cleansed_table, partition_by=("transaction_date",))
    stored = pipeline.read_cleansed(store, "transactions")
    return stored.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("row_count"))


def append_merge_schema(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    rows = read_feed_table(spark, folder, "customers").where(CUSTOMERS.owns(SOURCE_FILE))
    early, late = landed_batches(rows, read_listing(spark, folder), BATCH_SPLIT)
    first = early.select(*CUSTOMERS.columns, timestamp_literal(BATCH_SPLIT).alias("ingestion_timestamp"), SOURCE_FILE)
    second = late.select(
        *CUSTOMERS.columns,
        timestamp_literal(LATER_RUN_TS).alias("ingestion_timestamp"),
        SOURCE_FILE,
        F.lit("2").alias("feed_version"),
    )
    store.append(first, STAGING, CUSTOMERS.staging_table)
    store.append(second, STAGING, CUSTOMERS.staging_table)
    merged = store.read(STAGING, CUSTOMERS.staging_table, merge_schema=True)
    return merged.select(*CUSTOMERS.columns, "ingestion_timestamp", SOURCE_FILE, "feed_version")


def append_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    rows = read_feed_table(spark, folder, "transactions").where(TRANSACTIONS.owns(SOURCE_FILE))
    early, late = landed_batches(rows, read_listing(spark, folder), BATCH_SPLIT)
    for batch in (early, late):
        store.append(batch, STAGING, TRANSACTIONS.staging_table, partition_by=TRANSACTIONS.partition_columns)
    schema = rows.schema
    stored = store.read(STAGING, TRANSACTIONS.staging_table, schema)
    return stored.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("row_count"))


# Stage runners


def cleanse_all(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    staged = {f: read_feed_table(spark, folder, f) for f in ("customers", "accounts", "transactions")}
    return pipeline.cleanse_all(store, staged, hmac_key(spark), DEFAULT_RUN_TS)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    staged = {f: read_feed_table(spark, folder, f) for f in ("customers", "accounts", "transactions")}
    pipeline.cleanse_all(store, staged, hmac_key(spark), DEFAULT_RUN_TS)
    return pipeline.build_star_schema(store, DEFAULT_RUN_TS)


# Incremental maintenance

UPSERT_SPLIT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
REFRESH_SPLIT = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def upsert_int_accounts(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    rows = read_feed_table(spark, folder, "accounts")
    first, second = landed_batches(rows, read_listing(spark, folder), UPSERT_SPLIT)
    incremental.upsert_cleansed(store, ACCOUNTS, first, UPSERT_SPLIT)
    incremental.upsert_cleansed(store, ACCOUNTS, second, DEFAULT_RUN_TS)
    return pipeline.read_cleansed(store, "accounts")


def refresh_fact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "warehouse"))
    listing = read_listing(spark, folder)
    split = {f: landed_batches(read_feed_table(spark, folder, f), listing, REFRESH_SPLIT) for f in ("customers", "accounts", "transactions")}
    key = hmac_key(spark)
    incremental.build_from_batch(store, {f: b[0] for f, b in split.items()}, DEFAULT_RUN_TS, key)
    incremental.refresh_star(store, {f: b[1] for f, b in split.items()}, DEFAULT_RUN_TS, key)
    return pipeline.read_curated(store, "fact_transactions")


def transaction_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where the stored fact of the first batch keeps the transactions that the second one names again. The
    second batch is then stored and indexed as well."""
    store, listing, key = _store(spark), read_listing(spark, folder), hmac_key(spark)
    split = {f: landed_batches(read_feed_table(spark, folder, f), listing, REFRESH_SPLIT) for f in ("customers", "accounts", "transactions")}
    incremental.build_from_batch(store, {f: b[0] for f, b in split.items()}, DEFAULT_RUN_TS, key)
    found = transaction_index.find_transactions(store, split["transactions"][1].where(TRANSACTIONS.owns(SOURCE_FILE)))
    incremental.refresh_star(store, {f: b[1] for f, b in split.items()}, DEFAULT_RUN_TS, key)
    return found


def amount_sketches_by_day(spark: SparkSession, folder: str, window_days: int = 28) -> DataFrame:
    """Active accounts and the spread of amounts in the `window_days` days up to each date, from stored daily
    summaries. The last day is added to those of the days before it."""
    store = _store(spark)
    fact = Star(spark, folder).store_fact(store)
    last = fact.agg(F.max("transaction_date")).first()[0]
    day_summaries.update_day_summaries(store, fact.where(F.col("transaction_date") < F.lit(last)))
    day_summaries.update_day_summaries(store, fact, [last])
    summaries = store.read(CURATED, day_summaries.TABLE)
    ranges = summaries.select(F.date_sub("transaction_date", window_days - 1).alias("first_date"), F.col("transaction_date").alias("last_date"))
    answers = day_summaries.summarise_ranges(summaries, ranges)
    return answers.select(F.col("last_date").alias("transaction_date"), "row_count", "approx_accounts", *day_summaries.SHARES)


def withdraw_feed_file(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """The fact after one transactions file, by default the last by name, was taken back out of the
    stored tables."""
    store = _store(spark)
    feeds = {f: read_feed_table(spark, folder, f) for f in ("customers", "accounts", "transactions")}
    staged = staging_rows(feeds["transactions"], TRANSACTIONS, DEFAULT_RUN_TS)
    store.append(staged, STAGING, TRANSACTIONS.staging_table, TRANSACTIONS.partition_columns)
    pipeline.cleanse_all(store, feeds, hmac_key(spark), DEFAULT_RUN_TS)
    pipeline.build_star_schema(store, DEFAULT_RUN_TS)
    chosen = file_name or feeds["transactions"].where(TRANSACTIONS.owns(SOURCE_FILE)).agg(F.max(SOURCE_FILE)).first()[0]
    corrections.withdraw_transactions_file(store, chosen, DEFAULT_RUN_TS)
    return pipeline.read_curated(store, "fact_transactions")


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer rows after everyone without an account was erased from all stored tables."""
    store, key = _store(spark), hmac_key(spark)
    rows = read_feed_table(spark, folder, "customers").where(CUSTOMERS.owns(SOURCE_FILE))
    store.append(staging_rows(rows, CUSTOMERS, DEFAULT_RUN_TS), STAGING, CUSTOMERS.staging_table)
    pipeline.write_cleansed(store, "customers", cleanse.cleanse_customers(read_staging_raw(store, CUSTOMERS), key))
    store.overwrite(star.dim_customers(pipeline.read_cleansed(store, "customers")), CURATED, "dim_customers")
    accounts = read_feed_table(spark, folder, "accounts").where(ACCOUNTS.owns(SOURCE_FILE))
    owners = accounts.select(trim_spaces("customer_id").alias("customer_id")).where("customer_id is not null")
    requests = rows.select(trim_spaces("customer_id").alias("customer_id")).distinct().join(owners, "customer_id", "left_anti")
    corrections.erase_customers(store, requests, key)
    return read_staging_raw(store, CUSTOMERS).select(*CUSTOMERS.columns, SOURCE_FILE)


# Customer views



def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_identity_clusters(Star(spark, folder).dim_customers)


def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """History built and stored from files landed before mid-year, then merged with the rest:
    the stored history is rewritten with superseded versions closed."""
    store = _store(spark)
    rows = read_feed_table(spark, folder, "customers")
    first, second = landed_batches(rows, read_listing(spark, folder), BATCH_SPLIT)
    history, days = customers.build_scd2_history(first)
    store.overwrite(history, CURATED, customers.HISTORY_TABLE)
    store.overwrite(days, TRANSFORMED, customers.HISTORY_DAYS_TABLE)
    stored_history = store.read(CURATED, customers.HISTORY_TABLE, HISTORY_SCHEMA)
    stored_days = store.read(TRANSFORMED, customers.HISTORY_DAYS_TABLE)
    merged, merged_days = customers.merge_scd2_history(stored_history, stored_days, second)
    store.overwrite(merged, CURATED, customers.HISTORY_TABLE)
    store.overwrite(merged_days, TRANSFORMED, customers.HISTORY_DAYS_TABLE)
    return store.read(CURATED, customers.HISTORY_TABLE, HISTORY_SCHEMA)


def transactions_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    history, _ = customers.build_scd2_history(s.customer_feed)
    return customers.transactions_customer_as_of(s.fact, s.dim_customers, history)


def customer_activity_segments(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return segments.customer_activity_segments(s.fact, s.dim_customers)


def feed_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return replay.feed_arrival_lateness(read_listing(spark, folder))
