"""Cleansing: staged feed rows to one normalised row per business key.

Each cleanser takes staged rows (raw feed text plus `source_file`, or typed staging rows) and
returns the cleansed table. The survivor of a key is its row from the greatest file name, then the
greatest raw feed columns in feed order (NULL lowest), so a correction in a later file wins and the
result is independent of arrival order and partitioning. Deduplication happens before
normalisation, so the expensive per-column work runs once per key, and before validation, so an
invalid latest row removes its account.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from starledger.functions.dates import as_utc, date_with_fallback, parse_iso_date, timestamp_literal
from starledger.functions.numbers import MONEY, parse_money
from starledger.functions.privacy import hmac_sha256, mask_middle
from starledger.functions.text import account_category, digits_only, transaction_category, trim_spaces
from starledger.operators.dedup import latest_by_key
from starledger.operators.filters import in_allow_list
from starledger.sources.feeds import ACCOUNTS, CUSTOMERS, SOURCE_FILE, TRANSACTIONS, Feed

DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_ALLOWED_ACCOUNT_TYPES = ("savings", "checking", "loan", "investment")

QUARANTINE_REASONS = (
    "missing_account_id",
    "missing_customer_id",
    "bad_opening_date",
    "missing_balance",
    "type_not_allowed",
)


def feed_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """Rows that came from files of the feed (`<feed>*.csv`, case-sensitive)."""
    return staged.where(feed.owns(SOURCE_FILE))


def latest_per_key(staged: DataFrame, feed: Feed, key: Column, unused: Sequence[str] = ()) -> DataFrame:
    """Survivor per key: greatest source_file, then greatest raw feed columns in feed order. Columns
    named in `unused` are neither read nor returned; they must be the last of the feed, so that
    rows which differ only there are interchangeable."""
    order = [SOURCE_FILE, *[c for c in feed.columns if c not in unused]]
    return latest_by_key(feed_rows(staged, feed).drop(*unused), key, order)


def _as_date(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, DateType):
        return F.col(c)
    return parse_iso_date(c)


def _as_money(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, DecimalType):
        return F.col(c).cast(MONEY)
    return parse_money(c)


def cleanse_customers(
    staged: DataFrame,
    key: str | bytes,
    run_ts: dt.datetime | str = DEFAULT_RUN_TS,
    hmac_method: str = "expression",
) -> DataFrame:
    """One row per trimmed customer_id (NULL ids form one group). Names become keyed HMAC-SHA256
    digests of the trimmed text, the address is masked, the postal code reduced to digits. No row
    is rejected. A missing key raises before any work is planned."""
    first = hmac_sha256(trim_spaces("first_name"), key, hmac_method)
    last = hmac_sha256(trim_spaces("last_name"), key, hmac_method)
    survivors = latest_per_key(staged, CUSTOMERS, trim_spaces("customer_id"))
    return survivors.select(
        trim_spaces("customer_id").alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        _as_date(survivors, "date_of_birth").alias("date_of_birth"),
        mask_middle(trim_spaces("address")).alias("address"),
        trim_spaces("city").alias("city"),
        trim_spaces("state").alias("state"),
        digits_only(trim_spaces("zip")).alias("zip_code"),
        timestamp_literal(as_utc(run_ts)).alias("processed_timestamp"),
    )


def normalised_accounts(staged: DataFrame, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Latest row per trimmed account_id, normalised but not yet validated."""
    survivors = latest_per_key(staged, ACCOUNTS, trim_spaces("account_id"))
    return survivors.select(
        trim_spaces("account_id").alias("account_id"),
        trim_spaces("customer_id").alias("customer_id"),
        account_category("account_type").alias("account_type"),
        _as_date(survivors, "opening_date").alias("opening_date"),
        _as_money(survivors, "balance").alias("balance"),
        timestamp_literal(as_utc(run_ts)).alias("processed_timestamp"),
    )


def account_failures(allowed: Sequence[str]) -> Column:
    """Array of failed validation checks, in a fixed order, for normalised account columns."""
    checks = [
        F.when(F.col("account_id").isNull(), F.lit("missing_account_id")),
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer_id")),
        F.when(F.col("opening_date").isNull(), F.lit("bad_opening_date")),
        F.when(F.col("balance").isNull(), F.lit("missing_balance")),
        F.when(~in_allow_list("account_type", allowed), F.lit("type_not_allowed")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def account_is_valid(allowed: Sequence[str]) -> Column:
    return (
        F.col("account_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("opening_date").isNotNull()
        & F.col("balance").isNotNull()
        & in_allow_list("account_type", allowed)
    )


def cleanse_accounts(
    staged: DataFrame,
    run_ts: dt.datetime | str = DEFAULT_RUN_TS,
    allowed_types: Sequence[str] = DEFAULT_ALLOWED_ACCOUNT_TYPES,
) -> DataFrame:
    """Valid accounts: the latest row per account, kept only when complete and of an allowed type.
    Empty text passes; negative balances pass."""
    return normalised_accounts(staged, run_ts).where(account_is_valid(allowed_types))


def quarantine_accounts(
    staged: DataFrame,
    run_ts: dt.datetime | str = DEFAULT_RUN_TS,
    allowed_types: Sequence[str] = DEFAULT_ALLOWED_ACCOUNT_TYPES,
) -> DataFrame:
    """Accounts whose latest row fails validation, with every failed check. Together with
    `cleanse_accounts` this covers each deduplicated account exactly once."""
    normal = normalised_accounts(staged, run_ts)
    return normal.where(~account_is_valid(allowed_types)).select(
        "account_id",
        "customer_id",
        "account_type",
        "opening_date",
        "balance",
        account_failures(allowed_types).alias("reasons"),
    )


def cleanse_transactions(staged: DataFrame, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """One row per raw transaction_id (untrimmed, case-sensitive; NULL ids form one group). The
    type is lower-cased but not trimmed, a missing or unreadable amount becomes zero, and a missing
    or invalid date becomes the UTC date of the run. No row is rejected."""
    survivors = latest_per_key(staged, TRANSACTIONS, F.col("transaction_id"), unused=("description",))
    return cleansed_transaction_columns(survivors, run_ts)


def cleansed_transaction_columns(survivors: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    if isinstance(survivors.schema["transaction_date"].dataType, DateType):
        tx_date = F.coalesce(F.col("transaction_date"), F.lit(as_utc(run_ts).date()))
    else:
        tx_date = date_with_fallback("transaction_date", run_ts)
    return survivors.select(
        F.col("transaction_id"),
        F.col("account_id"),
        transaction_category("transaction_type").alias("transaction_type"),
        F.coalesce(_as_money(survivors, "amount"), F.lit(0).cast(MONEY)).alias("amount"),
        tx_date.alias("transaction_date"),
        timestamp_literal(as_utc(run_ts)).alias("processed_timestamp"),
    )
