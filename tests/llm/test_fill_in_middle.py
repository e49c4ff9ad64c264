"""Boundary sets, and fill-in-the-middle examples against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from starledger.llm.boundaries import Array, Bitmap, BoundarySet, Runs
from starledger.llm.fill_in_middle import Shares, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\t ", "one", " one", "one ", "é à b c", "a<P>b c", "x <M>", "a < P > <S", "<" * 9, "word " * 40_000, "😀 \x0b b\r\n" * 50]


@pytest.mark.parametrize(
    ("positions", "form"),
    [(range(5, 70, 3), Array), (range(0, 65_536, 2), Bitmap), (range(10, 60_000), Runs)],
)
def test_forms_of_a_container(positions, form):
    held = BoundarySet(np.array(positions))
    assert isinstance(held.containers[0], form)
    assert [held.select(k) for k in range(0, len(held), 97)] == list(positions)[::97]


def test_positions_over_many_containers():
    draw = random.Random(1)
    positions = sorted(set(range(60_000, 140_000)) | set(range(200_000, 280_000, 2)) | {draw.randrange(10**9) for _ in range(300)})
    held = BoundarySet(np.array(positions))
    assert {type(c) for c in held.containers} == {Array, Bitmap, Runs}
    assert [held.select(k) for k in range(0, len(held), 41)] == positions[::41]
    with pytest.raises(IndexError):
        held.select(len(held))
    assert len(BoundarySet(np.array([], np.int64))) == 0


def expected(doc_id: int | None, text: str, shares: Shares) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"9:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or three % 100 >= shares.cut:
        return len(units), "plain", None, None, text
    first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if four % 100 < shares.suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("shares", [Shares(), Shares(cut=100, suffix_first=50)])
def test_examples_and_their_restored_texts(spark, shares):
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD * 6)] + [(None, "no id here", "x", 1), (3, "same id", "x", 1), (3, "same id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long").repartition(3)
    got = fill_in_middle(docs, 9, shares).withColumn("again", restored()).collect()
    want = [(i, *expected(i, t or "", shares), t or "") for i, t, _, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_texts(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), 9).count() == 0
