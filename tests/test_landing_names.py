"""Feed files with unusual names, and numbers that end in a line break."""

from __future__ import annotations

import datetime as dt

import pytest

from starledger.functions.numbers import parse_money


@pytest.mark.parametrize("ending", ["\n", "\r", "\u0085", " "])
def test_a_number_ends_with_its_last_digit(spark, ending):
    row = spark.createDataFrame([("12.30" + ending, "12.30 ")], "bad string, good string").select(parse_money("bad"), parse_money("good")).first()
    assert row[0] is None
    assert float(row[1]) == 12.3
