"""Declared schemas of the cleansed and curated tables, used to read them back with their
column order and types (partition values included), and to read a table never written as empty."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, TS, INT = StringType(), DateType(), TimestampType(), IntegerType()
MONEY = DecimalType(38, 22)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CLEANSED_SCHEMAS = {
    "customers": _schema(
        ("customer_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", D), ("address", S),
        ("city", S), ("state", S), ("zip_code", S), ("processed_timestamp", TS),
    ),
    "accounts": _schema(
        ("account_id", S), ("customer_id", S), ("account_type", S), ("opening_date", D), ("balance", MONEY),
        ("processed_timestamp", TS),
    ),
    "transactions": _schema(
        ("transaction_id", S), ("account_id", S), ("transaction_type", S), ("amount", MONEY),
        ("transaction_date", D), ("processed_timestamp", TS),
    ),
}

CURATED_SCHEMAS = {
    "dim_customers": _schema(
        ("dim_customer_id", S), ("customer_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", D),
        ("city", S), ("state", S), ("zip_code", S), ("processed_timestamp", TS),
    ),
    "dim_accounts": _schema(
        ("dim_account_id", S), ("account_id", S), ("customer_id", S), ("account_type", S), ("opening_date", D),
        ("balance", MONEY), ("processed_timestamp", TS),
    ),
    "dim_date": _schema(("dim_date_id", S), ("date", D), ("year", INT), ("month", INT), ("day", INT)),
    "dim_transaction_type": _schema(("dim_transaction_type_id", S), ("transaction_type", S)),
    "fact_transactions": _schema(
        ("fact_transaction_id", S), ("transaction_id", S), ("dim_transaction_type_id", S), ("dim_account_id", S),
        ("dim_customer_id", S), ("dim_date_id", S), ("amount", MONEY), ("transaction_date", D),
        ("processed_timestamp", TS),
    ),
}

QUARANTINE_SCHEMA = _schema(
    ("account_id", S), ("customer_id", S), ("account_type", S), ("opening_date", D), ("balance", MONEY),
    ("reasons", ArrayType(S)),
)

HISTORY_SCHEMA = _schema(
    ("customer_id", S), ("valid_from", D), ("valid_to", D), ("address", S), ("city", S), ("state", S),
    ("zip_code", S), ("is_current", BooleanType()),
)
