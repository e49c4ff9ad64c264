"""Star schema: four dimensions and the transaction fact, with hashed surrogate keys.

Surrogate keys are deterministic (SHA-256 hex of the business key, `yyyyMMdd` for dates), so the
fact computes its date and type keys directly from its own columns: both dimensions are built from
the same cleansed transactions, every non-NULL value is present, and a join would only confirm
what the hash already says. The account and customer keys depend on membership (invalid accounts
and unknown customers miss), so they come from one lookup: accounts resolved to their customers
first (both dimension-sized), then a single left join of the fact to that lookup, broadcast only
when its checked size allows and split for hot accounts otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import as_utc, date_key, date_parts, timestamp_literal
from starledger.functions.privacy import surrogate_key
from starledger.operators.describe import distinct_values
from starledger.operators.lookup import DEFAULT_BROADCAST_LIMIT, estimated_size_bytes, left_lookup
from starledger.plans.cleanse import DEFAULT_RUN_TS

FACT_COLUMNS = (
    "fact_transaction_id",
    "transaction_id",
    "dim_transaction_type_id",
    "dim_account_id",
    "dim_customer_id",
    "dim_date_id",
    "amount",
    "transaction_date",
    "processed_timestamp",
)


def dim_customers(int_customers: DataFrame) -> DataFrame:
    """Cleansed customers with a hashed key; the masked address is not carried."""
    return int_customers.select(
        surrogate_key("customer_id").alias("dim_customer_id"),
        "customer_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "city",
        "state",
        "zip_code",
        "processed_timestamp",
    )


def dim_accounts(int_accounts: DataFrame) -> DataFrame:
    """Valid accounts with a hashed key and the owning customer id."""
    return int_accounts.select(
        surrogate_key("account_id").alias("dim_account_id"),
        "account_id",
        "customer_id",
        "account_type",
        "opening_date",
        "balance",
        "processed_timestamp",
    )


def dim_date(int_transactions: DataFrame) -> DataFrame:
    """One row per distinct transaction date seen (not a calendar), with its key and parts."""
    dates = distinct_values(int_transactions, "transaction_date")
    return dates.select(
        date_key("transaction_date").alias("dim_date_id"),
        F.col("transaction_date").alias("date"),
        *date_parts("transaction_date"),
    )


def dim_transaction_type(int_transactions: DataFrame) -> DataFrame:
    """Distinct non-NULL (lower-cased, untrimmed) type texts with a hashed key."""
    types = distinct_values(int_transactions, "transaction_type")
    return types.select(surrogate_key("transaction_type").alias("dim_transaction_type_id"), "transaction_type")


def account_customer_lookup(dim_acc: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """account_id -> (dim_account_id, customer_id, dim_customer_id). Both inputs are dimensions,
    so this join is small next to the fact; a NULL customer id never matches."""
    customers = dim_cust.where(F.col("customer_id").isNotNull()).select("customer_id", "dim_customer_id")
    accounts = dim_acc.select("account_id", "dim_account_id", "customer_id")
    return left_lookup(accounts, customers, "customer_id")


def lookup_size_bound(dim_acc: DataFrame) -> int | None:
    """Upper bound for the account lookup: one row per account (customer keys are unique), each
    at most its account columns plus one 64-character customer key, itself no longer than the
    account's own 64-character key, so twice the accounts' projected size."""
    size = estimated_size_bytes(dim_acc.select("account_id", "dim_account_id", "customer_id"))
    return None if size is None else 2 * size


def resolve_accounts(
    int_transactions: DataFrame,
    lookup: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    hot_account_ids: Sequence[str] | None = None,
    size_bound: int | None = None,
) -> DataFrame:
    """Left lookup of transactions into accounts on the exact account_id text: one output row per
    transaction, NULL keys on a miss (padded, invalid, unknown or NULL account ids)."""
    return left_lookup(int_transactions, lookup, "account_id", broadcast_limit, hot_account_ids, size_bound)


def matched_transactions(
    int_transactions: DataFrame,
    dim_acc: DataFrame,
    dim_cust: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    hot_account_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Each cleansed transaction with the ids of its account and customer where the dimensions hold them.
    These rows are a fraction of the fact's size, as hashed keys are long and don't compress."""
    customers = dim_cust.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("customer_id").alias("known_customer"))
    accounts = dim_acc.select("account_id", F.col("account_id").alias("known_account"), "customer_id")
    lookup = left_lookup(accounts, customers, "customer_id").select("account_id", "known_account", "known_customer")
    joined = resolve_accounts(int_transactions, lookup, broadcast_limit, hot_account_ids, lookup_size_bound(dim_acc))
    return joined.select("transaction_id", "transaction_type", "known_account", "known_customer", "amount", "transaction_date")


def fact_transactions(
    int_transactions: DataFrame,
    dim_acc: DataFrame,
    dim_cust: DataFrame,
    run_ts: dt.datetime | str = DEFAULT_RUN_TS,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    hot_account_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Exactly one fact row per cleansed transaction with its four dimension keys and its own
    hashed key. Lookups never add or drop rows."""
    return with_keys(matched_transactions(int_transactions, dim_acc, dim_cust, broadcast_limit, hot_account_ids), run_ts)


def with_keys(matched: DataFrame, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """The fact's rows from those of `matched_transactions`. Stored facts get their keys last, after all shuffles."""
    return matched.select(
        surrogate_key("transaction_id").alias("fact_transaction_id"),
        "transaction_id",
        surrogate_key("transaction_type").alias("dim_transaction_type_id"),
        surrogate_key("known_account").alias("dim_account_id"),
        surrogate_key("known_customer").alias("dim_customer_id"),
        date_key("transaction_date").alias("dim_date_id"),
        "amount",
        "transaction_date",
        timestamp_literal(as_utc(run_ts)).alias("processed_timestamp"),
    )


def attach_date_key(int_transactions: DataFrame, dates: DataFrame) -> DataFrame:
    """Lookup into the date dimension on transaction_date = date. The dimension has one row per
    date, so a day with n transactions yields n rows, never n squared."""
    lookup = dates.select(F.col("date").alias("transaction_date"), "dim_date_id")
    return left_lookup(int_transactions, lookup, "transaction_date")


def attach_type_key(int_transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Lookup into the type dimension on equal type text; NULL types get a NULL key."""
    return left_lookup(int_transactions, types.select("transaction_type", "dim_transaction_type_id"), "transaction_type")
