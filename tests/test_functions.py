"""Scalar expressions on hand-written values, including awkward ones."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import hmac

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.functions import (
    MissingKeyError,
    date_key,
    date_with_fallback,
    digits_only,
    hmac_sha256,
    mask_middle,
    money_or_zero,
    parse_iso_date,
    parse_money,
    surrogate_key,
    trim_spaces,
)
from starledger.functions.dates import date_parts


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mask_keeps_two_at_each_end(spark):
    values = ["1234", "12345", "12", "1", None, "12 Elm St", "", "Ünïcødé"]
    assert one_column(spark, values, mask_middle) == ["****", "12*45", "**", "*", None, "12*****St", "", "Ün***dé"]


def test_hmac_known_digests(spark):
    got = one_column(spark, ["test", "different", "", None], lambda c: hmac_sha256(c, "test_salt"))
    assert got == [
        "f074b822faf3e1c2c0f4023ea145d8165310ef76b81880382d809327d1172f42",
        "430a7180fc7ca6d3ff1363a4d8f136074b2b7e01c1e34feed8ee590599a48816",
        "7809eaafeecd7af42b0437b3b77b922fe63f921c33cb69e7309cd7a507b5707f",
        None,
    ]


def test_hmac_arrow_variant_agrees(spark):
    values = ["test", " Ana", "Ana", "ana", "Ünïcødé", None]
    assert one_column(spark, values, lambda c: hmac_sha256(c, "k", "arrow")) == one_column(
        spark, values, lambda c: hmac_sha256(c, "k")
    )


@pytest.mark.parametrize("key", [None, ""])
def test_hmac_requires_a_key(key):
    with pytest.raises(MissingKeyError):
        hmac_sha256(F.col("v"), key)


@settings(max_examples=5, deadline=None)
@given(
    key=st.text(min_size=1, max_size=120),
    values=st.lists(st.text(max_size=40), min_size=1, max_size=30),
)
def test_hmac_matches_standard_library(spark, key, values):
    got = one_column(spark, values, lambda c: hmac_sha256(c, key))
    want = [hmac.new(key.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(values=st.lists(st.text(max_size=30), min_size=1, max_size=30))
def test_mask_preserves_length(spark, values):
    got = one_column(spark, values, mask_middle)
    assert [len(g) for g in got] == [len(v) for v in values]


def test_surrogate_key_is_plain_sha256(spark):
    assert one_column(spark, ["101", None], surrogate_key) == [
        "16dc368a89b428b2485484313ba67a3912ca03f2b2b42429174a4f8b3dc84e44",
        None,
    ]


def test_strict_dates(spark):
    values = ["2024-02-29", "2024-02-30", "2024-1-5", "31/01/2024", "20240105", "junk", "", " 2024-01-05", "2024-01-05\n", None]
    got = one_column(spark, values, parse_iso_date)
    assert got == [dt.date(2024, 2, 29)] + [None] * 9


def test_date_fallback_uses_the_run_date(spark):
    run_ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    got = one_column(spark, ["2024-03-01", "junk", None], lambda c: date_with_fallback(c, run_ts))
    assert got == [dt.date(2024, 3, 1), dt.date(2025, 1, 1), dt.date(2025, 1, 1)]


def test_date_key_and_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),)], "d date")
    row = df.select(date_key("d"), *date_parts("d")).first()
    assert tuple(row) == ("20240105", 2024, 1, 5)


def test_strict_money(spark):
    values = ["12.30", " -5 ", "7", "1,234.50", "$40.00", "€12.00", "NaN", "1e3", "12.3.4", "abc", "", None]
    got = one_column(spark, values, parse_money)
    assert got[:3] == [decimal.Decimal("12.30"), decimal.Decimal("-5"), decimal.Decimal("7")]
    assert got[3:] == [None] * 9
    zeros = one_column(spark, ["abc", None], money_or_zero)
    assert zeros == [decimal.Decimal(0), decimal.Decimal(0)]


def test_digits_only_and_trim(spark):
    assert one_column(spark, ["01234", "12345-6789", "n/a", " 0 2 1 3 9 ", None], digits_only) == [
        "01234",
        "123456789",
        "",
        "02139",
        None,
    ]
    assert one_column(spark, ["\t7", "  7 ", "   ", "a ", None], trim_spaces) == ["\t7", "7", "", "a ", None]
