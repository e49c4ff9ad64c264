"""Hard negatives against a scan of all rows. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starledger.llm import hard_negatives as module
from starledger.llm.hard_negatives import Rules, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, part long, rank int"
COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def vectors() -> list[tuple]:
    """Vectors of three labels with ties, repeated rows, a shorter vector, and rows that can't take part."""
    draw = random.Random(3)
    rows = [(i, [draw.choice((-0.5, 0.1, 0.25, draw.random())) for _ in range(11)], i % 3) for i in range(150)]
    rows += [rows[7], rows[7], (200, rows[10][1], 1), (201, rows[10][1], 2), (205, [0.3, 0.2], 0), (210, [0.0] * 11, 0), (215, [], 1)]
    rows += [(220, None, 1), (225, [1.0, None], 1), (230, [math.nan] * 11, 1), (235, [math.inf] * 11, 1), (240, rows[3][1], None), (None, rows[3][1], 1)]
    return rows


def expected(rows: list[tuple], rules: Rules) -> list[tuple]:
    some = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in (i for i in some if i % 5 == 0):
        label, vector = some[anchor]
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, own) for i, (own, v) in some.items())
        positives = [(i, -s) for s, i, own in scores if own == label and i != anchor][: rules.positives]
        for positive, score in positives:
            found = [(i, -s) for s, i, own in scores if own != label and rules.low * score <= -100 * s <= rules.high * score]
            out += [(anchor, positive, k + 1, i, score, s) for k, (i, s) in enumerate(found[: rules.negatives])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 2048), (20, 7)])
def test_equal_to_a_scan_of_all_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(module, "ANCHOR_BLOCK", blocks[1])
    rows, rules = vectors(), Rules(positives=4, negatives=3)
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    got = hard_negatives(df, F.col("id") % 5 == 0, rules)
    assert sorted(map(tuple, got.select(*COLUMNS).collect())) == expected(rows, rules)


def test_no_rows(spark):
    got = hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert got.count() == 0
