"""Feed definitions: the three CSV feeds of the landing folder and their staging tables.

A feed file is `<feed><anything>.csv`, matched case-sensitively: `transactions_20240105_0001.csv`
belongs to `transactions`, while `Transactions_...`, `*.csv.tmp`, `*.csv.done` and `_SUCCESS_*` belong
to no feed. CSV columns are bound by position under a declared all-text schema (no inference); the
staging table then types dates and money strictly, so a bad field becomes NULL and its row stays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from starledger.functions.dates import parse_iso_date
from starledger.functions.numbers import MONEY, parse_money

INGESTION_TIMESTAMP = "ingestion_timestamp"
SOURCE_FILE = "source_file"
LINEAGE_COLUMNS = (INGESTION_TIMESTAMP, SOURCE_FILE)


def raw_name(column: str) -> str:
    return f"raw_{column}"


@dataclass(frozen=True)
class Feed:
    name: str
    columns: tuple[str, ...]
    key: str
    date_column: str | None
    number_column: str | None
    staging_table: str
    cleansed_table: str
    partition_columns: tuple[str, ...] = field(default=())

    @property
    def file_glob(self) -> str:
        return f"{self.name}*.csv"

    def owns(self, file_name: Column | str) -> Column:
        """True when a base file name belongs to this feed (case-sensitive prefix and `.csv`)."""
        c = F.col(file_name) if isinstance(file_name, str) else file_name
        return c.startswith(self.name) & c.endswith(".csv")

    @property
    def raw_schema(self) -> StructType:
        """All-text schema under which the CSV files are read."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    def staged_type(self, column: str):
        if column == self.number_column:
            return MONEY
        if self.name == "customers" and column == self.date_column:
            return DateType()
        return StringType()

    @property
    def staging_schema(self) -> StructType:
        """Declared staging schema: typed feed columns followed by lineage."""
        fields = [StructField(c, self.staged_type(c), True) for c in self.columns]
        fields += [
            StructField(INGESTION_TIMESTAMP, TimestampType(), True),
            StructField(SOURCE_FILE, StringType(), True),
        ]
        return StructType(fields)

    @property
    def typed_fields(self) -> tuple[str, ...]:
        """Feed columns that staging stores typed rather than as text."""
        return tuple(c for c in self.columns if not isinstance(self.staged_type(c), StringType))

    @property
    def stored_staging_schema(self) -> StructType:
        """Staging schema as stored: the declared columns plus the raw text of each typed field
        (`raw_<column>`), kept so that cleansing sees exactly what the file said."""
        extra = [StructField(raw_name(c), StringType(), True) for c in self.typed_fields]
        return StructType(self.staging_schema.fields + extra)

    def raw_text_columns(self) -> list[Column]:
        """Raw text of the typed fields, to store beside the typed values."""
        return [F.col(c).alias(raw_name(c)) for c in self.typed_fields]

    def as_raw_rows(self, stored: DataFrame) -> DataFrame:
        """Stored staging rows as raw feed rows (all feed columns as text) plus lineage."""
        cols = [F.col(raw_name(c)).alias(c) if c in self.typed_fields else F.col(c) for c in self.columns]
        return stored.select(*cols, INGESTION_TIMESTAMP, SOURCE_FILE)

    def typed_columns(self) -> list[Column]:
        """Strict typing of raw text columns into the staging schema."""
        out = []
        for c in self.columns:
            t = self.staged_type(c)
            if t == MONEY:
                out.append(parse_money(c).alias(c))
            elif isinstance(t, DateType):
                out.append(parse_iso_date(c).alias(c))
            else:
                out.append(F.col(c))
        return out


CUSTOMERS = Feed(
    name="customers",
    columns=("customer_id", "first_name", "last_name", "date_of_birth", "address", "city", "state", "zip"),
    key="customer_id",
    date_column="date_of_birth",
    number_column=None,
    staging_table="stg_customers",
    cleansed_table="int_customers",
)

ACCOUNTS = Feed(
    name="accounts",
    columns=("account_id", "customer_id", "account_type", "opening_date", "balance"),
    key="account_id",
    date_column="opening_date",
    number_column="balance",
    staging_table="stg_accounts",
    cleansed_table="int_accounts",
)

TRANSACTIONS = Feed(
    name="transactions",
    columns=("transaction_id", "account_id", "transaction_date", "transaction_type", "amount", "description"),
    key="transaction_id",
    date_column="transaction_date",
    number_column="amount",
    staging_table="stg_transactions",
    cleansed_table="int_transactions",
    partition_columns=("transaction_date",),
)

# Ingestion order of a full run.
FEEDS: tuple[Feed, ...] = (ACCOUNTS, CUSTOMERS, TRANSACTIONS)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}


def feed(name: str) -> Feed:
    try:
        return FEEDS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS_BY_NAME)}") from None


def feed_of(file_name: Column | str) -> Column:
    """Name of the feed a base file name belongs to, NULL for none."""
    expr = None
    for f in FEEDS:
        cond = f.owns(file_name)
        expr = F.when(cond, F.lit(f.name)) if expr is None else expr.when(cond, F.lit(f.name))
    return expr
