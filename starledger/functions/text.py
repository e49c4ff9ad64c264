"""Text normalisation expressions.

All helpers return JVM-side Column expressions, so they stay inside whole-stage
code generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions._cols import as_col

SPACE = " "


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs, non-breaking and inner spaces stay.

    NULL stays NULL and all-space text becomes ''. Idempotent.
    """
    return F.trim(as_col(c), F.lit(SPACE))


def lower_text(c: Column | str) -> Column:
    """Lower-case with Unicode default case mapping; spaces are kept."""
    return F.lower(as_col(c))


def account_category(c: Column | str) -> Column:
    """Account type category: trimmed of U+0020 spaces, then lower-cased."""
    return F.lower(trim_spaces(c))


def transaction_category(c: Column | str) -> Column:
    """Transaction type category: lower-cased only, padding kept (`Deposit ` -> `deposit `)."""
    return F.lower(as_col(c))


def digits_only(c: Column | str) -> Column:
    """Remove every character other than ASCII 0-9, keeping order and leading zeros.

    No digits gives ''; NULL stays NULL.
    """
    return F.regexp_replace(as_col(c), "[^0-9]", "")


def strip_all_whitespace(c: Column | str) -> Column:
    """Remove every white-space character (spaces, tabs, line breaks, Unicode spaces)."""
    return F.regexp_replace(as_col(c), r"[\s\x0B\x85\p{Z}]", "")


def blank_to_null(c: Column | str) -> Column:
    """NULL when the text is NULL or only U+0020 spaces."""
    t = trim_spaces(c)
    return F.when(t != "", as_col(c))
