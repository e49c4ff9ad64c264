"""Scalar column expressions: text, dates, money and privacy."""

from starledger.functions.dates import (
    date_key,
    date_parts,
    date_with_fallback,
    parse_iso_date,
    timestamp_literal,
    utc_date_literal,
)
from starledger.functions.numbers import money_or_zero, money_sum, parse_money
from starledger.functions.privacy import MissingKeyError, hmac_sha256, mask_middle, surrogate_key
from starledger.functions.text import (
    account_category,
    digits_only,
    lower_text,
    transaction_category,
    trim_spaces,
)

__all__ = [
    "MissingKeyError",
    "account_category",
    "date_key",
    "date_parts",
    "date_with_fallback",
    "digits_only",
    "hmac_sha256",
    "lower_text",
    "mask_middle",
    "money_or_zero",
    "money_sum",
    "parse_iso_date",
    "parse_money",
    "surrogate_key",
    "timestamp_literal",
    "transaction_category",
    "trim_spaces",
    "utc_date_literal",
]
