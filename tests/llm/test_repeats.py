"""Segments of windows, with places that outgrow their bits. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starledger.llm import repeats
from starledger.llm.repeated_passages import WORDS, windows_found_again
from starledger.llm.repeated_spans import BYTES


@pytest.mark.parametrize(("alphabet", "length"), [(WORDS, 35), (BYTES, 200)])
def test_equal_windows_of_long_texts_share_their_anchor(monkeypatch, alphabet, length):
    monkeypatch.setattr(repeats, "PLACE_BITS", 10)
    draw = random.Random(2)
    some = lambda n: " ".join(str(draw.randrange(10**6)) for _ in range(n))
    passage = some(90)
    texts = [some(50), " ".join([some(700), passage, some(1900), passage, some(400)]), "", passage]
    symbols, at = alphabet.symbols(pa.array(texts))
    found = repeats.segments(symbols, at, alphabet, length)
    anchors, places = defaultdict(set), []
    for text, start, windows, anchor in zip(*(found[k].tolist() for k in ("text", "start", "windows", "anchor")), strict=True):
        for place in range(start, start + windows):
            places.append((text, place))
            anchors[symbols[at[text] + place : at[text] + place + length].tobytes()].add(anchor)
    assert places == [(text, place) for text, n in enumerate(np.diff(at)) for place in range(n - length + 1)]
    assert len(anchors) < len(places) and all(len(a) == 1 for a in anchors.values())


def test_no_shard_outgrows_its_bound_by_one_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 1000)
    draw = random.Random(4)
    some = lambda n: [str(draw.randrange(10**6)) for _ in range(n)]
    passage = some(60)
    texts = [some(45) + passage + some(45) for _ in range(80)] + [["x"] * 1500]

    def solve(parts, windows):
        if sum(map(len, parts)) > 2000:
            raise ValueError("too much text in one shard")
        return windows_found_again(parts, windows, 35)

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string")
    got = {r.id: sorted(x for a, b in r.stretches for x in range(a, b + 1)) for r in repeats.repeated_stretches(docs, WORDS, 35, solve).collect()}
    assert got == {i: list(range(45, 71)) for i in range(80)} | {80: list(range(1466))}
