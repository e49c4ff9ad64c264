"""Row filters used by validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions._cols import as_col


def all_present(columns: Sequence[Column | str]) -> Column:
    """True when every column is non-NULL. Empty or blank text counts as present."""
    return reduce(lambda a, b: a & b, [as_col(c).isNotNull() for c in columns])


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose required columns are all non-NULL, unchanged; repeats stay repeated."""
    return df.where(all_present(columns))


def in_allow_list(c: Column | str, allowed: Iterable[str]) -> Column:
    """True when the value is one of `allowed`; NULL is never allowed (the result is false)."""
    c = as_col(c)
    return F.coalesce(c.isin(list(allowed)), F.lit(False))


def allow_list_filter(df: DataFrame, c: Column | str, allowed: Iterable[str]) -> DataFrame:
    return df.where(in_allow_list(c, allowed))
