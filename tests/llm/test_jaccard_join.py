"""The similarity join against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from starledger.llm import jaccard_join as module
from starledger.llm.jaccard_join import MARK_BITS, signatures, similar_documents, similar_sets


def random_set(draw: np.random.Generator, n: int) -> np.ndarray:
    return np.unique(draw.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))


@pytest.mark.parametrize("frequent", [0.0, 0.4, 1.0])
def test_similar_sets_share_an_index_entry(frequent):
    """However many shingles are frequent."""
    draw, seen = np.random.default_rng(4), 0
    for _ in range(900):
        one = random_set(draw, int(draw.choice([1, 3, 4, 5, 8, 9, 13, 20, 45, 120, 400])))
        changes = int(draw.integers(0, len(one) // 5 + 2))
        two = np.unique(np.concatenate([np.delete(one, draw.choice(len(one), changes // 2, replace=False)), random_set(draw, (changes + 1) // 2)]))
        if len(two) and similar_sets(one, two):
            marks, both = np.zeros(1 << MARK_BITS, bool), np.concatenate([one, two])
            marks[(both[draw.random(len(both)) < frequent] & np.uint64((1 << MARK_BITS) - 1)).astype(int)] = True
            rows, buckets = signatures(both, np.array([0, len(one), len(both)]), marks)
            assert set(buckets[rows == 0].tolist()) & set(buckets[rows == 1].tolist())
            seen += 1
    assert seen > 300


def corpus() -> list[tuple]:
    """Copies, edited copies at every distance, a passage that most texts share, and odd texts."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("aBcdé") for _ in range(5))
    passage = " ".join(word() for _ in range(30))
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three four five", "One two three four five six", "a b " * 300, "x" * 4000]
    for size in (6, 12, 40, 150, 700):
        for _ in range(4):
            words = [word() for _ in range(size)]
            for changes in (0, 1, 1, 2, size // 40, size // 30, size // 20):
                edited = list(words)
                for _ in range(changes):
                    edited[draw.randrange(size)] = word()
                texts.append(" ".join(edited) + (" " + passage if draw.random() < 0.6 else ""))
    draw.shuffle(texts)
    return [(5 * i + 2, t, "x") for i, t in enumerate(texts)]


def expected(rows: list[tuple]) -> dict:
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and label[a] != label[b] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            least, most = sorted((label[a], label[b]))
            label = {i: least if x == most else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("block_rows", [500, 3])
def test_equal_to_comparing_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    rows = corpus()
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, text string, id string").repartition(3)
    got = similar_documents(docs).collect()
    assert len(got) == len(rows) + 2
    want = expected(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len({c for _, c in want.values()}) < len(rows) - 20


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
