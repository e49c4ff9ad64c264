"""Each document beside its edited text and the next document. All texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from starledger.llm import neighbours
from starledger.llm.neighbours import edited_fingerprints


def check(spark, rows: list[tuple]) -> None:
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, range int").repartition(5)).collect()
    ordered = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for at, (i, text) in enumerate(ordered):
        k, following = len(text) // 4, ordered[(at + 1) % len(ordered)][1]
        edited = text[: len(text) - k] + following[:k]
        want.append((i, len(text), sha256(edited.encode()).hexdigest()))
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("first", [0, 2**60, -(2**62)])
def test_every_document_meets_the_next(spark, monkeypatch, first):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 20)
    draw = random.Random(first)
    ids = draw.sample(range(first, first + 2000), 500)
    rows = [(i, f"é{i} " + " ".join(draw.choice("abcd") * 3 for _ in range(draw.randrange(12))), 1) for i in ids]
    rows += [(ids[0], "same id", 1), (ids[0], "same id", 1), (None, "no id", 1), (None, None, 1), (None, "zz no id", 1)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_few_documents(spark):
    check(spark, [(7, "the only text", 1)])
    check(spark, [(None, "the only text", 1), (None, "another text", 1)])
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
