"""Stage runners: cleanse staging into the transformed layer, model the curated star schema, and
the daily entry point that ingests, cleanses and models in one session.

Every stage reads what the previous stage stored and overwrites its own tables (the transaction
tables partitioned by transaction date). Each written table's size and money total are measured
while it is written (`Observation` metrics of the write job, counted once per committed task),
so reporting costs no second pass over the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from starledger.functions.numbers import money_sum
from starledger.operators.lookup import DEFAULT_BROADCAST_LIMIT, estimated_size_bytes, fits_broadcast, frequent_keys
from starledger.plans import cleanse, star
from starledger.plans.cleanse import DEFAULT_ALLOWED_ACCOUNT_TYPES, DEFAULT_RUN_TS
from starledger.session import limit_scan_partitions, size_shuffle_partitions
from starledger.sources.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from starledger.sources.ingest import ingest_all, read_staging, read_staging_raw
from starledger.sources.tables import CURATED, TRANSFORMED, TableStore

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("amount_total", DecimalType(38, 2)),
    ]
)


def table_report(df: DataFrame, name: str, money: str | None, zero_invalid: bool = False) -> DataFrame:
    """One row: table name, row count and (when the table holds money) its exact total."""
    if money is None:
        total = F.lit(None).cast(DecimalType(38, 2))
    elif zero_invalid:
        total = F.coalesce(money_sum(money), F.lit(0).cast(DecimalType(38, 2)))
    else:
        total = money_sum(money)
    return df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("amount_total")).select(
        F.lit(name).alias("table_name"), "row_count", "amount_total"
    )


def write_measured(
    store: TableStore,
    df: DataFrame,
    layer: str,
    name: str,
    money: str | None,
    partition_by: Sequence[str] = (),
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite a table and report its row count and money total, measured during the write."""
    observed = Observation(f"{layer}_{name}_{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("row_count")]
    if money is not None:
        metrics.append(money_sum(money).alias("amount_total"))
    store.overwrite(df, layer, name, partition_by, observe=(observed, metrics), complete=complete)
    values = observed.get
    row = (name, int(values["row_count"]), values.get("amount_total") if money is not None else None)
    return store.spark.createDataFrame([row], REPORT_SCHEMA)


def union_reports(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleanse_all(
    store: TableStore,
    staged: Mapping[str, DataFrame],
    key: str | bytes,
    run_ts: dt.datetime | str = DEFAULT_RUN_TS,
    allowed_types: Sequence[str] = DEFAULT_ALLOWED_ACCOUNT_TYPES,
) -> DataFrame:
    """Rebuild int_customers, int_accounts and int_transactions from all of staging with one run
    timestamp and key; report their sizes. A feed without rows yields an empty table."""
    customers = cleanse.cleanse_customers(staged["customers"], key, run_ts)
    accounts = cleanse.cleanse_accounts(staged["accounts"], run_ts, allowed_types)
    transactions = cleanse.cleanse_transactions(staged["transactions"], run_ts)
    return union_reports(
        [
            write_measured(store, customers, TRANSFORMED, CUSTOMERS.cleansed_table, None),
            write_measured(store, accounts, TRANSFORMED, ACCOUNTS.cleansed_table, "balance"),
            write_measured(store, transactions, TRANSFORMED, TRANSACTIONS.cleansed_table, "amount", ("transaction_date",)),
        ]
    )


CLEANSED_PARTITIONS = {"customers": (), "accounts": (), "transactions": ("transaction_date",)}
QUARANTINE_TABLE = "int_accounts_quarantine"


def write_cleansed(store: TableStore, feed_name: str, df: DataFrame) -> None:
    """Overwrite one cleansed table (transactions partitioned by transaction_date)."""
    f = {"customers": CUSTOMERS, "accounts": ACCOUNTS, "transactions": TRANSACTIONS}[feed_name]
    store.overwrite(df, TRANSFORMED, f.cleansed_table, CLEANSED_PARTITIONS[feed_name])


def write_quarantine(store: TableStore, quarantined: DataFrame) -> None:
    """Overwrite the quarantine table kept beside int_accounts."""
    store.overwrite(quarantined, TRANSFORMED, QUARANTINE_TABLE)


def read_quarantine(store: TableStore) -> DataFrame:
    from starledger.plans.schemas import QUARANTINE_SCHEMA

    return store.read(TRANSFORMED, QUARANTINE_TABLE, QUARANTINE_SCHEMA)


def read_cleansed(store: TableStore, feed_name: str) -> DataFrame:
    from starledger.plans.schemas import CLEANSED_SCHEMAS

    f = {"customers": CUSTOMERS, "accounts": ACCOUNTS, "transactions": TRANSACTIONS}[feed_name]
    return store.read(TRANSFORMED, f.cleansed_table, CLEANSED_SCHEMAS[feed_name])


def read_curated(store: TableStore, name: str) -> DataFrame:
    from starledger.plans.schemas import CURATED_SCHEMAS

    return store.read(CURATED, name, CURATED_SCHEMAS[name])


def build_star_schema(
    store: TableStore,
    run_ts: dt.datetime | str = DEFAULT_RUN_TS,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    hot_key_share: float = 0.01,
) -> DataFrame:
    """Write the four dimensions, then the fact (partitioned by transaction_date), from the
    stored cleansed tables; report each table's size. The fact reads the stored dimensions.
    When the account lookup is too large to broadcast, accounts carrying at least
    `hot_key_share` of the transactions are found with one aggregate over the stored
    account_id column and joined separately."""
    transactions = read_cleansed(store, "transactions")
    reports = [
        write_measured(store, star.dim_customers(read_cleansed(store, "customers")), CURATED, "dim_customers", None),
        write_measured(store, star.dim_accounts(read_cleansed(store, "accounts")), CURATED, "dim_accounts", "balance"),
        write_measured(store, star.dim_date(transactions), CURATED, "dim_date", None),
        write_measured(store, star.dim_transaction_type(transactions), CURATED, "dim_transaction_type", None),
    ]
    dim_acc = read_curated(store, "dim_accounts")
    dim_cust = read_curated(store, "dim_customers")
    lookup = star.account_customer_lookup(dim_acc, dim_cust)
    fits = fits_broadcast(lookup, broadcast_limit, star.lookup_size_bound(dim_acc))
    hot = None if fits else frequent_keys(transactions, "account_id", hot_key_share)
    matched = star.matched_transactions(transactions, dim_acc, dim_cust, broadcast_limit, hot)
    with_keys = partial(star.with_keys, run_ts=run_ts)
    reports.append(write_measured(store, matched, CURATED, "fact_transactions", "amount", ("transaction_date",), with_keys))
    return union_reports(reports)


def staging_report(store: TableStore) -> DataFrame:
    """Staging sizes; unreadable amounts and balances count as zero."""
    return union_reports(
        [
            table_report(read_staging(store, ACCOUNTS), ACCOUNTS.staging_table, "balance", zero_invalid=True),
            table_report(read_staging(store, CUSTOMERS), CUSTOMERS.staging_table, None),
            table_report(read_staging(store, TRANSACTIONS), TRANSACTIONS.staging_table, "amount", zero_invalid=True),
        ]
    )


def daily_star_refresh(
    spark: SparkSession,
    store: TableStore,
    landing_dir: str,
    key: str | bytes,
    run_ts: dt.datetime | str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Ingest new landing files, rebuild the cleansed tables from all of staging, and rebuild the
    star schema; report every written table. Rerunning without new files changes nothing.
    The session's scan and shuffle partitions are sized from the staged data before cleansing."""
    ingest_all(spark, store, landing_dir, run_ts, key)
    staged = {f.name: read_staging_raw(store, f) for f in (CUSTOMERS, ACCOUNTS, TRANSACTIONS)}
    size = sum(estimated_size_bytes(df) or 0 for df in staged.values())
    size_shuffle_partitions(spark, size)
    limit_scan_partitions(spark, size)
    cleansed = cleanse_all(store, staged, key, run_ts)
    modelled = build_star_schema(store, run_ts)
    return union_reports([staging_report(store), cleansed, modelled])
