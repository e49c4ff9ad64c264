"""Cleansing and the star schema on small hand-written feeds.

All names, addresses and ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starledger.functions import MissingKeyError
from starledger.plans import cleanse, star
from starledger.plans.schemas import CURATED_SCHEMAS

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
KEY = "test_salt"
CUST = "customer_id string, first_name string, last_name string, date_of_birth string, address string, city string, state string, zip string, source_file string"
ACC = "account_id string, customer_id string, account_type string, opening_date string, balance string, source_file string"
TXN = "transaction_id string, account_id string, transaction_date string, transaction_type string, amount string, description string, source_file string"
F1, F2 = "customers_20240101_0001.csv", "customers_20240201_0001.csv"
A1, A2 = "accounts_20240101_0001.csv", "accounts_20240201_0001.csv"
T1 = "transactions_20240101_0001.csv"


def customers(spark):
    rows = [
        (" 7 ", " Ana ", "Lee", "1990-01-01", "12 Elm St", "Town", "AA", "01234", F1),
        ("7", "Ana", "Lee", "1990-01-01", "12 Elm St", "Town", "AA", "01234", F2),
        ("8", "ana", "Moe", "1980-02-30", "  x  ", " City ", "BB", "12345-6789", F1),
        ("9", None, None, None, None, None, None, "n/a", F1),
        (None, "Zed", "Null", "2000-01-01", "1 Road", "C", "CC", "99999", F1),
        (None, "Zed", "Null", "2000-01-01", "1 Road", "C", "CC", "99999", F2),
        ("10", "Old", "Row", "2000-01-01", "1 Road", "C", "CC", "99999", "customers_20240101_0001.csv.tmp"),
    ]
    return spark.createDataFrame(rows, CUST)


def accounts(spark):
    rows = [
        ("101", "7", " SAVINGS ", "2020-01-01", "-50.25", A1),
        ("102", "7", "Credit", "2020-01-01", "10", A1),
        ("103", "7", None, "2020-01-01", "10", A1),
        ("104", "7", "checking", "junk", "10", A1),
        ("105", "7", "checking", "2024-02-30", "10", A1),
        ("106", "7", "checking", "2024-1-5", "10", A1),
        ("107", None, "loan", "2020-01-01", "10", A1),
        ("108", "7", "loan", "2020-01-01", None, A1),
        ("109", "7", "loan", "2020-01-01", "10", A1),
        ("109", "7", "Closed", "2020-01-01", "10", A2),
        ("110", "404", "loan", "2020-01-01", "", A1),
        ("111", "404", "investment", "2020-01-01", "1,000.00", A1),
        ("112", "404", "investment", "2020-01-01", "5", A1),
    ]
    return spark.createDataFrame(rows, ACC)


def transactions(spark):
    rows = [
        ("t1", "101", "2024-01-02", "Deposit", "10.00", "a", T1),
        ("t2", "101", "2024-01-02", "DEPOSIT", None, "b", T1),
        ("t3", "101", "2024-01-02", "deposit ", "abc", "c", T1),
        ("t4", " 101", None, None, "5", "d", T1),
        ("t5", "999", "junk", "Fee", "-1", "e", T1),
        ("t6", "112", "2024-01-03", "Fee", "2", "f", T1),
        ("t7", None, "2024-01-03", "Fee", "3", "g", T1),
    ]
    return spark.createDataFrame(rows, TXN)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customers(spark):
    out = by_key(cleanse.cleanse_customers(customers(spark), KEY, RUN), "customer_id")
    assert set(out) == {"7", "8", "9", None}
    assert out["7"]["address"] == "12*****St"
    assert out["8"]["address"] == "*"
    assert out["8"]["zip_code"] == "123456789" and out["9"]["zip_code"] == ""
    assert out["8"]["date_of_birth"] is None
    assert out["8"]["city"] == "City"
    assert out["7"]["first_name"] != out["8"]["first_name"]
    assert out["9"]["first_name"] is None
    assert out["7"]["processed_timestamp"] == dt.datetime(2025, 1, 1)


def test_customer_names_hash_after_trimming(spark):
    rows = [(" Ana ",), ("Ana",), ("ana",)]
    df = spark.createDataFrame([(str(i), n, "x", None, None, None, None, None, F1) for i, (n,) in enumerate(rows)], CUST)
    names = [r["first_name"] for r in cleanse.cleanse_customers(df, KEY, RUN).orderBy("customer_id").collect()]
    assert names[0] == names[1] != names[2]


def test_customers_need_a_key(spark):
    with pytest.raises(MissingKeyError):
        cleanse.cleanse_customers(customers(spark), None, RUN)


def test_accounts_validation_after_dedup(spark):
    out = by_key(cleanse.cleanse_accounts(accounts(spark), RUN), "account_id")
    assert set(out) == {"101", "112"}
    assert out["101"]["account_type"] == "savings"
    assert out["101"]["balance"] == decimal.Decimal("-50.25")
    quarantined = by_key(cleanse.quarantine_accounts(accounts(spark), RUN), "account_id")
    assert quarantined["102"]["reasons"] == ["type_not_allowed"]
    assert quarantined["104"]["reasons"] == ["bad_opening_date"]
    assert quarantined["107"]["reasons"] == ["missing_customer_id"]
    assert quarantined["108"]["reasons"] == ["missing_balance"]
    assert quarantined["109"]["reasons"] == ["type_not_allowed"]
    assert quarantined["110"]["reasons"] == ["missing_balance"]
    assert set(out).isdisjoint(quarantined)


def test_transactions_and_star(spark):
    txn = cleanse.cleanse_transactions(transactions(spark), RUN)
    cleaned = by_key(txn, "transaction_id")
    assert cleaned["t2"]["amount"] == 0 and cleaned["t3"]["amount"] == 0
    assert cleaned["t3"]["transaction_type"] == "deposit "
    assert cleaned["t4"]["transaction_date"] == dt.date(2025, 1, 1)
    dim_cust = star.dim_customers(cleanse.cleanse_customers(customers(spark), KEY, RUN))
    dim_acc = star.dim_accounts(cleanse.cleanse_accounts(accounts(spark), RUN))
    fact = by_key(star.fact_transactions(txn, dim_acc, dim_cust, RUN), "transaction_id")
    assert len(fact) == 7
    assert fact["t1"]["dim_account_id"] == "16dc368a89b428b2485484313ba67a3912ca03f2b2b42429174a4f8b3dc84e44"
    assert fact["t1"]["dim_customer_id"] is not None
    assert fact["t4"]["dim_account_id"] is None and fact["t4"]["dim_date_id"] == "20250101"
    assert fact["t5"]["dim_account_id"] is None and fact["t5"]["dim_customer_id"] is None
    assert fact["t6"]["dim_account_id"] is not None and fact["t6"]["dim_customer_id"] is None
    assert fact["t4"]["dim_transaction_type_id"] is None
    assert fact["t1"]["dim_transaction_type_id"] == fact["t2"]["dim_transaction_type_id"] != fact["t3"]["dim_transaction_type_id"]
    assert star.dim_transaction_type(txn).count() == 3
    dates = star.dim_date(txn)
    assert dates.count() == 3
    assert star.attach_date_key(txn, dates).count() == 7


def test_null_customer_ids_collapse_to_one_row(spark):
    dim = star.dim_customers(cleanse.cleanse_customers(customers(spark), KEY, RUN))
    nulls = dim.where(F.col("customer_id").isNull()).collect()
    assert len(nulls) == 1 and nulls[0]["dim_customer_id"] is None


def test_empty_feed_gives_empty_fact_with_schema(spark):
    empty = spark.createDataFrame([], TXN)
    txn = cleanse.cleanse_transactions(empty, RUN)
    dim_cust = star.dim_customers(cleanse.cleanse_customers(customers(spark), KEY, RUN))
    dim_acc = star.dim_accounts(cleanse.cleanse_accounts(accounts(spark), RUN))
    fact = star.fact_transactions(txn, dim_acc, dim_cust, RUN)
    assert fact.count() == 0
    assert fact.columns == CURATED_SCHEMAS["fact_transactions"].fieldNames()


def test_dedup_ignores_partitioning(spark):
    rows = transactions(spark).unionByName(transactions(spark).withColumn("source_file", F.lit("transactions_20240102_0001.csv")))
    a = cleanse.cleanse_transactions(rows.coalesce(1), RUN).orderBy("transaction_id").collect()
    b = cleanse.cleanse_transactions(rows.repartition(7), RUN).orderBy("transaction_id").collect()
    assert a == b
