"""Reports over the star schema and the feeds.

Every report aggregates before it joins: fact rows are first reduced to the grain of the report
(partial aggregation runs map-side, so the hot settlement account is combined per partition before
the shuffle), and only that reduced result meets a dimension. Money totals are exact decimals,
reported to the cent.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import date_from_file_name, parse_iso_date
from starledger.functions.numbers import REPORT_MONEY, SUM_MONEY, is_plain_decimal_text, money_sum, parse_money, to_cents
from starledger.functions.text import trim_spaces
from starledger.operators.lookup import left_lookup
from starledger.plans.cleanse import latest_per_key
from starledger.sources.feeds import ACCOUNTS, CUSTOMERS, SOURCE_FILE, TRANSACTIONS, feed_of

DEFAULT_TOP_K = 10
DEFAULT_DORMANCY_CUTOFF = dt.date(2024, 10, 1)
DEFAULT_ALERT_THRESHOLD = 10000
DEFAULT_MAX_LAG_DAYS = 3
DEFAULT_REPORTING_THRESHOLD = 10000
DEFAULT_STRUCTURING_DAYS = 7
DEFAULT_BALANCE_TOLERANCE = Decimal("0.01")
QUANTILE_ACCURACY = 10000


def daily_totals_by_type(transactions: DataFrame) -> DataFrame:
    """Count and amount of cleansed transactions per (transaction_date, transaction_type); NULL types
    form one group."""
    return transactions.groupBy("transaction_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("amount_total")
    )


def _per_account(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("dim_account_id").isNotNull())
        .groupBy("dim_account_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            money_sum("amount").alias("amount_total"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def account_activity_summary(fact: DataFrame, dim_acc: DataFrame) -> DataFrame:
    """Per account with transactions: count, total, first and last dates."""
    agg = _per_account(fact)
    ids = dim_acc.select("dim_account_id", "account_id")
    return agg.join(ids, "dim_account_id").select("account_id", "txn_count", "amount_total", "first_date", "last_date")


def customer_monthly_totals(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per customer and calendar month with transactions: count and amount."""
    agg = (
        fact.where(F.col("dim_customer_id").isNotNull())
        .groupBy(
            "dim_customer_id",
            F.year("transaction_date").cast("int").alias("year"),
            F.month("transaction_date").cast("int").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("amount_total"))
    )
    ids = dim_cust.where(F.col("customer_id").isNotNull()).select("dim_customer_id", "customer_id")
    return agg.join(ids, "dim_customer_id").select("customer_id", "year", "month", "txn_count", "amount_total")


def top_accounts_by_volume(fact: DataFrame, dim_acc: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k accounts with most transactions (ties by account_id ascending), ranked 1..k.
    The top-k is distributed (each partition keeps its best k); only k rows are ranked."""
    agg = fact.where(F.col("dim_account_id").isNotNull()).groupBy("dim_account_id").agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("amount_total")
    )
    ranked = agg.join(dim_acc.select("dim_account_id", "account_id"), "dim_account_id")
    order = [F.col("txn_count").desc(), F.col("account_id").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("volume_rank"),
        "account_id",
        "txn_count",
        "amount_total",
    )


def account_running_balance(fact: DataFrame, dim_acc: DataFrame) -> DataFrame:
    """Per account and day: the day's net amount and the cumulative net amount to date. The
    window runs over one row per account-day, so an account's partition is bounded by its active
    days, however many transactions it has."""
    daily = (
        fact.where(F.col("dim_account_id").isNotNull())
        .groupBy("dim_account_id", "transaction_date")
        .agg(F.sum(F.col("amount").cast("decimal(28,10)")).alias("day_sum"))
    )
    w = Window.partitionBy("dim_account_id").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_running = daily.select(
        "dim_account_id",
        "transaction_date",
        F.col("day_sum").cast(REPORT_MONEY).alias("day_amount"),
        F.sum("day_sum").over(w).cast(REPORT_MONEY).alias("running_total"),
    )
    return with_running.join(dim_acc.select("dim_account_id", "account_id"), "dim_account_id").select(
        "account_id", "transaction_date", "day_amount", "running_total"
    )


def monthly_type_rollup(transactions: DataFrame) -> DataFrame:
    """Count and amount by (year, month, type) with month, year and grand subtotals. Transactions are
    first reduced to one row per (year, month, type), so the rollup's row expansion runs on
    that small set rather than on every transaction."""
    base = (
        transactions.groupBy(
            F.year("transaction_date").cast("int").alias("year"),
            F.month("transaction_date").cast("int").alias("month"),
            "transaction_type",
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("decimal(28,10)")).alias("s"))
    )
    rolled = base.rollup("year", "month", "transaction_type").agg(
        F.grouping_id().alias("gid"),
        F.sum("n").alias("txn_count"),
        F.sum("s").cast(REPORT_MONEY).alias("amount_total"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("grouping_level"),
        "year",
        "month",
        "transaction_type",
        F.col("txn_count").cast("bigint").alias("txn_count"),
        "amount_total",
    )


def approx_distinct_accounts_per_day(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct account keys per day (partial sketches merge map-side)."""
    return fact.groupBy("transaction_date").agg(
        F.approx_count_distinct("dim_account_id", relative_sd).cast("double").alias("approx_accounts")
    )


def approx_amount_quantiles_by_type(transactions: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per type (Greenwald-Khanna
    summaries with rank error 1/accuracy, merged map-side)."""
    agg = transactions.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "transaction_type",
        "row_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def customer_360(fact: DataFrame, dim_acc: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """One profile row per customer: accounts held, their balance total and transaction activity."""
    accounts = dim_acc.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), money_sum("balance").alias("balance_total")
    )
    activity = (
        fact.where(F.col("dim_customer_id").isNotNull())
        .groupBy("dim_customer_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("amount_total"))
    )
    customers = dim_cust.where(F.col("customer_id").isNotNull()).select("customer_id", "dim_customer_id")
    zero = F.lit(0).cast(REPORT_MONEY)
    return (
        customers.join(accounts, "customer_id", "left")
        .join(activity, "dim_customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            F.coalesce("balance_total", zero).alias("balance_total"),
            F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
            F.coalesce("amount_total", zero).alias("amount_total"),
        )
    )


def account_type_mix(dim_acc: DataFrame) -> DataFrame:
    """Valid accounts and balances per account type, with the number of negative balances."""
    return dim_acc.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        money_sum("balance").alias("balance_total"),
        F.count(F.when(F.col("balance") < 0, 1)).alias("negative_accounts"),
    )


def dormant_accounts(fact: DataFrame, dim_acc: DataFrame, cutoff: dt.date = DEFAULT_DORMANCY_CUTOFF) -> DataFrame:
    """Valid accounts with no transaction on or after `cutoff`, with their last transaction date."""
    last = (
        fact.where(F.col("dim_account_id").isNotNull())
        .groupBy("dim_account_id")
        .agg(F.max("transaction_date").alias("last_transaction_date"))
    )
    joined = dim_acc.select("dim_account_id", "account_id", "customer_id").join(last, "dim_account_id", "left")
    return joined.where(
        F.col("last_transaction_date").isNull() | (F.col("last_transaction_date") < F.lit(cutoff))
    ).select("account_id", "customer_id", "last_transaction_date")


def large_transaction_alerts(fact: DataFrame, threshold=DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Fact rows whose absolute amount reaches the threshold, compared as decimals."""
    return fact.where(F.abs("amount") >= F.lit(threshold).cast("decimal(38,2)")).select(
        "transaction_id", "dim_account_id", "dim_customer_id", "amount", "transaction_date"
    )


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Distinct customers with a transaction, and all transactions, per calendar month."""
    return fact.groupBy(
        F.year("transaction_date").cast("int").alias("year"),
        F.month("transaction_date").cast("int").alias("month"),
    ).agg(
        F.countDistinct("dim_customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def orphan_transactions(resolved: DataFrame, dim_acc: DataFrame, account_feed: DataFrame) -> DataFrame:
    """Explain each transaction whose account lookup missed. `resolved` is the cleansed
    transactions after the account lookup (account_id and dim_account_id present)."""
    orphans = resolved.where(F.col("dim_account_id").isNull()).select(
        "transaction_id", "account_id", trim_spaces("account_id").alias("trimmed")
    )
    valid = dim_acc.select(F.col("account_id").alias("trimmed"), F.lit(True).alias("is_valid")).distinct()
    seen = (
        account_feed.where(ACCOUNTS.owns(SOURCE_FILE))
        .select(trim_spaces("account_id").alias("trimmed"))
        .where(F.col("trimmed").isNotNull())
        .distinct()
        .withColumn("is_seen", F.lit(True))
    )
    flagged = left_lookup(left_lookup(orphans, valid, "trimmed"), seen, "trimmed")
    reason = (
        F.when(F.col("account_id").isNull(), "null_account_id")
        .when(F.col("is_valid"), "padded_account_id")
        .when(F.col("is_seen"), "invalid_account")
        .otherwise("unknown_account")
    )
    return flagged.select("transaction_id", "account_id", reason.alias("reason"))


def referential_integrity_check(dim_acc: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Valid accounts whose owner is missing from the customer dimension (exact text)."""
    customers = dim_cust.where(F.col("customer_id").isNotNull()).select("customer_id")
    return dim_acc.join(customers, "customer_id", "left_anti").select("account_id", "customer_id")


def late_transaction_report(txn_feed: DataFrame, max_lag_days: int = DEFAULT_MAX_LAG_DAYS) -> DataFrame:
    """Cleansed survivors dated more than `max_lag_days` before the date in their file's name."""
    survivors = latest_per_key(txn_feed, TRANSACTIONS, F.col("transaction_id"))
    dated = survivors.select(
        "transaction_id",
        SOURCE_FILE,
        parse_iso_date("transaction_date").alias("transaction_date"),
        date_from_file_name(SOURCE_FILE, TRANSACTIONS.name).alias("file_date"),
    )
    lagged = dated.withColumn("lag_days", F.datediff("file_date", "transaction_date").cast("int"))
    return lagged.where(F.col("lag_days") > max_lag_days).select(
        "transaction_id", SOURCE_FILE, "transaction_date", "file_date", "lag_days"
    )


def duplicate_transaction_report(txn_feed: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, distinct versions and distinct files."""
    rows = txn_feed.where(TRANSACTIONS.owns(SOURCE_FILE) & F.col("transaction_id").isNotNull())
    version = F.struct(*[c for c in TRANSACTIONS.columns if c != "transaction_id"])
    return (
        rows.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(version).alias("versions"),
            F.countDistinct(SOURCE_FILE).alias("files"),
        )
        .where(F.col("copies") > 1)
    )


def _file_quality(df: DataFrame, feed, key: str, date_col: str, number_col: str | None) -> DataFrame:
    null_key = F.col(key).isNull() | (trim_spaces(key) == "")
    bad_date = F.col(date_col).isNull() | parse_iso_date(date_col).isNull()
    bad_number = (
        (F.col(number_col).isNull() | ~F.coalesce(is_plain_decimal_text(number_col), F.lit(False)))
        if number_col
        else F.lit(False)
    )
    return (
        df.where(feed.owns(SOURCE_FILE))
        .groupBy(SOURCE_FILE)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(null_key, 1)).alias("null_key_rows"),
            F.count(F.when(bad_date, 1)).alias("bad_date_rows"),
            F.count(F.when(bad_number, 1)).alias("bad_number_rows"),
        )
        .withColumn("feed", F.lit(feed.name))
    )


def feed_quality_report(
    feed_files: DataFrame, customer_feed: DataFrame, account_feed: DataFrame, txn_feed: DataFrame
) -> DataFrame:
    """Per landed feed file (header-only ones included): rows, and rows with a missing key, an
    unreadable date or an unreadable number. Each feed table is reduced to one row per file
    before the join with the listing."""
    per_file = (
        _file_quality(customer_feed, CUSTOMERS, "customer_id", "date_of_birth", None)
        .unionByName(_file_quality(account_feed, ACCOUNTS, "account_id", "opening_date", "balance"))
        .unionByName(_file_quality(txn_feed, TRANSACTIONS, "transaction_id", "transaction_date", "amount"))
        .withColumnRenamed(SOURCE_FILE, "file_name")
    )
    files = feed_files.select(feed_of("file_name").alias("feed"), "file_name", "landed_at").where(
        F.col("feed").isNotNull()
    )
    joined = files.join(per_file, ["feed", "file_name"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "feed",
        "file_name",
        "landed_at",
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "null_key_rows", "bad_date_rows", "bad_number_rows")],
    )


def structuring_alerts(
    fact: DataFrame, dim_acc: DataFrame, threshold=DEFAULT_REPORTING_THRESHOLD, window_days: int = DEFAULT_STRUCTURING_DAYS
) -> DataFrame:
    """Accounts that take in at least `threshold` within `window_days` days through amounts that each
    stay below it: one row per account and last day of such a window. The window runs over one row
    per account and day."""
    small = fact.where(F.col("dim_account_id").isNotNull() & (F.col("amount") > 0) & (F.col("amount") < threshold))
    daily = small.groupBy("dim_account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("day_count"), F.sum(F.col("amount").cast(SUM_MONEY)).alias("day_total")
    )
    days = Window.partitionBy("dim_account_id").orderBy(F.unix_date("transaction_date")).rangeBetween(1 - window_days, 0)
    windows = daily.select(
        "dim_account_id",
        "transaction_date",
        F.sum("day_count").over(days).alias("txn_count"),
        F.sum("day_total").over(days).alias("total"),
    ).where(F.col("total") >= threshold)
    return windows.join(dim_acc.select("dim_account_id", "account_id"), "dim_account_id").select(
        "account_id", "transaction_date", "txn_count", to_cents("total").alias("window_total")
    )


def account_statements(balance_feed: DataFrame) -> DataFrame:
    """The stated balance per account and date: that of the greatest file name, then the greatest
    balance. Lines without a readable date or balance are left out."""
    lines = balance_feed.where(F.col(SOURCE_FILE).startswith("balances") & F.col(SOURCE_FILE).endswith(".csv")).select(
        trim_spaces("account_id").alias("account_id"),
        parse_iso_date("balance_date").alias("balance_date"),
        parse_money("balance").alias("balance"),
        SOURCE_FILE,
    )
    latest = lines.dropna().groupBy("account_id", "balance_date").agg(F.max(F.struct(SOURCE_FILE, "balance")).alias("latest"))
    return latest.select("account_id", "balance_date", "latest.balance")


def account_balance_reconciliation(
    fact: DataFrame, dim_acc: DataFrame, balance_feed: DataFrame, tolerance: Decimal = DEFAULT_BALANCE_TOLERANCE
) -> DataFrame:
    """Every statement but an account's first, checked against the one before it plus the transactions
    dated in between: `matched`, or `break` if they differ by more than `tolerance`. Accounts with
    fewer than two statements give one row, `no_statement`. Transactions are summed per account and
    day before they meet the statements."""
    accounts = dim_acc.select("dim_account_id", "account_id")
    statements = account_statements(balance_feed).join(accounts, "account_id")
    moved = (
        fact.where(F.col("dim_account_id").isNotNull())
        .groupBy("dim_account_id", F.col("transaction_date").alias("balance_date"))
        .agg(F.sum(F.col("amount").cast(SUM_MONEY)).alias("moved"))
    )
    days = statements.select("dim_account_id", "balance_date", F.col("balance").cast(SUM_MONEY).alias("balance")).unionByName(
        moved, allowMissingColumns=True
    )
    by_date = Window.partitionBy("dim_account_id").orderBy("balance_date")
    # Rows of one date share a frame, so a statement includes the transactions of its own day.
    stated = days.withColumn("moved", F.coalesce(F.sum("moved").over(by_date), F.lit(0))).where("balance is not null")
    checked = stated.select(
        "dim_account_id",
        "balance_date",
        "balance",
        F.lag("balance").over(by_date).alias("opening_balance"),
        (F.col("moved") - F.lag("moved").over(by_date)).alias("net_amount"),
    ).where("opening_balance is not null")
    checked = checked.withColumn("difference", F.col("balance") - F.col("opening_balance") - F.col("net_amount"))
    status = F.when(F.col("balance_date").isNull(), "no_statement").when(F.abs("difference") > F.lit(tolerance), "break").otherwise("matched")
    money = [to_cents(c).alias(c) for c in ("opening_balance", "net_amount", "balance", "difference")]
    return accounts.join(checked, "dim_account_id", "left").select("account_id", "balance_date", *money, status.alias("status"))
