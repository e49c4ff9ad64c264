"""Date parsing and date-derived keys.

Parsing is strict: only `yyyy-MM-dd` text naming a real proleptic Gregorian day parses;
everything else is NULL and never raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions._cols import as_col

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_KEY_FORMAT = "yyyyMMdd"

UTC = dt.timezone.utc


def is_iso_date_text(c: Column | str) -> Column:
    """True when the text has exactly the shape dddd-dd-dd (no padding, no line break)."""
    c = as_col(c)
    return (F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN)


def parse_iso_date(c: Column | str) -> Column:
    """Strict `yyyy-MM-dd` parse: `2024-02-30`, `2024-1-5`, `20240105`, '' and junk give NULL."""
    c = as_col(c)
    return F.when(is_iso_date_text(c), F.try_to_date(c, "yyyy-MM-dd"))


def as_utc(ts: dt.datetime | str) -> dt.datetime:
    """Normalise a run timestamp to an aware UTC datetime (naive values are taken as UTC)."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def timestamp_literal(ts: dt.datetime | str) -> Column:
    """A fixed instant as a Spark timestamp literal, independent of the session time zone."""
    return F.lit(as_utc(ts)).cast("timestamp")


def utc_date_literal(ts: dt.datetime | str) -> Column:
    """The UTC calendar date of an instant, as a date literal."""
    return F.lit(as_utc(ts).date())


def date_with_fallback(c: Column | str, run_ts: dt.datetime | str) -> Column:
    """Parsed date, or the UTC date of the run when the text is missing or invalid. Never NULL."""
    return F.coalesce(parse_iso_date(c), utc_date_literal(run_ts))


def date_key(c: Column | str) -> Column:
    """A date as its 8-character `yyyyMMdd` text key; NULL stays NULL."""
    return F.date_format(as_col(c), DATE_KEY_FORMAT)


def date_parts(c: Column | str) -> list[Column]:
    """Calendar year, month (1-12) and day of month (1-31) as integers."""
    c = as_col(c)
    return [
        F.year(c).cast("int").alias("year"),
        F.month(c).cast("int").alias("month"),
        F.dayofmonth(c).cast("int").alias("day"),
    ]


def utc_date_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / 86400).cast("int"))


def date_from_file_name(name: Column | str, prefix: str) -> Column:
    """Date in a file name such as `<prefix>_20240105_0001.csv`; NULL when unreadable."""
    digits = F.regexp_extract(as_col(name), "^" + prefix + r"_([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, DATE_KEY_FORMAT))
