"""Money parsing.

Amounts and balances stay exact decimals end to end; floating point is never used for money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starledger.functions._cols import as_col
from starledger.functions.text import trim_spaces

MONEY = DecimalType(38, 22)
REPORT_MONEY = DecimalType(38, 2)
# Summing decimal(38,22) keeps only 16 integer digits and raises on overflow under ANSI mode;
# totals are accumulated at 10 decimals, which leaves 28 integer digits of headroom.
SUM_MONEY = DecimalType(28, 10)
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_plain_decimal_text(c: Column | str) -> Column:
    """True for an optional minus, digits, and optionally a point and digits, after trimming
    U+0020 spaces. Thousands separators, currency signs, exponents, `NaN` and '' do not qualify."""
    return trim_spaces(c).rlike(PLAIN_DECIMAL_PATTERN)


def parse_money(c: Column | str) -> Column:
    """Strictly parsed decimal(38,22), NULL when the text is not a plain decimal."""
    c = as_col(c)
    return F.when(is_plain_decimal_text(c), trim_spaces(c).try_cast(MONEY))


def money_or_zero(c: Column | str) -> Column:
    """Strictly parsed decimal, with zero for NULL or unreadable text. Stays decimal(38,22)."""
    return F.coalesce(parse_money(c), F.lit(0).cast(MONEY))


def to_cents(c: Column | str) -> Column:
    """Round a money column to decimal(38,2) for reports."""
    return as_col(c).cast(REPORT_MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of money, reported to the cent."""
    return F.sum(as_col(c).cast(SUM_MONEY)).cast(REPORT_MONEY)
