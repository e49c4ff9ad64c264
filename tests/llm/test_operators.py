"""The corpus operators against brute-force versions over small tables. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starledger.llm.exact_dedup import exact_duplicates
from starledger.llm.fingerprints import fingerprints
from starledger.llm.line_dedup import drop_repeated_lines
from starledger.llm.mixing import mix_sources, water_fill
from starledger.llm.near_dedup import near_duplicates
from starledger.llm.neighbours import edited_fingerprints
from starledger.llm.packing import best_fit, pack, token_pieces
from starledger.llm.personal_data import learn_field, luhn, personal_data
from starledger.llm.repeated_passages import drop_repeated_passages
from starledger.llm.repeated_spans import drop_repeated_spans
from starledger.llm.toxicity import learn, toxicity_scores

SCHEMA = "doc_id long, text string, source string, id string, key long, label string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    """Copies, edited copies, shared passages, repetitions, and odd texts, with columns whose names operators use too."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    base = [[word() for _ in range(draw.choice((3, 60, 300)))] for _ in range(12)]
    passage = [word() for _ in range(50)]
    texts = [" ".join(b) for b in base] + [None, "", " \n\t", "one", "one", "a b a b " * 200, "x" * 5000, "For " * 90]
    for b in base[:8]:
        for _ in range(8):
            texts.append(" ".join(w if draw.random() > 0.04 else word() for w in b))
        texts.append(" ".join(b[:40] + passage + b[40:]) + "\n" + " ".join(passage))
    return [(3 * i + 1, t, draw.choice(["s", "t", None]), "x", 7, None) for i, t in enumerate(texts)]


ROWS = corpus()
TEXTS = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_passages(docs):
    seen, words = Counter(), {k: WORD.findall(t) for k, t in TEXTS.items()}
    for w in words.values():
        seen.update(tuple(w[i : i + 35]) for i in range(len(w) - 34))
    got = by_id(drop_repeated_passages(docs))
    for k, w in words.items():
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - 34):
            gone[i : i + 35] |= seen[tuple(w[i : i + 35])] > 1
        assert (got[k].n_words, got[k].kept) == (len(w), " ".join(x for x, g in zip(w, gone, strict=True) if not g))


def test_spans(docs):
    seen, data = Counter(), {k: t.encode() for k, t in TEXTS.items()}
    for d in data.values():
        seen.update(d[i : i + 200] for i in range(len(d) - 199))
    got = by_id(drop_repeated_spans(docs))
    for k, d in data.items():
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            gone[i : i + 200] |= seen[d[i : i + 200]] > 1
        assert bytes(got[k].kept) == np.frombuffer(d, np.uint8)[~gone].tobytes()


def test_near_duplicates(docs):
    def shingles(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {k: shingles(t) for k, t in TEXTS.items()}
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = by_id(near_duplicates(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {k: (len(sets[k]), label[k]) for k in sets}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for k, t in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(k)
    got = by_id(exact_duplicates(docs))
    assert all((got[k].keep_id, got[k].group_size, got[k].kept) == (g[0], len(g), k == g[0]) for g in groups.values() for k in g)


def test_packing(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = pack(token_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken", 128, 2), 128).collect()
    held, pieces = defaultdict(list), defaultdict(int)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
        pieces[r.id] += r.length
    assert pieces == {k: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for k, t in TEXTS.items()}
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(held) <= sum(pieces.values()) / 128 + 3


def test_best_fit_uses_the_smallest_gap():
    assert best_fit({6: 1, 5: 1, 4: 1, 3: 1}, 10) == [((5, 3), 1), ((6, 4), 1)]


def test_mixing(docs):
    assert water_fill([10, 100, 100], [5, 2, 1], 210, 3) == pytest.approx([30, 120, 60])
    rows, again = (sorted(mix_sources(docs, lambda i: (5, 2, 1)[i % 3]).collect()) for _ in range(2))
    assert rows == again
    taken = defaultdict(int)
    for r in rows:
        assert r.size == len(WORD.findall(TEXTS[r.doc_id])) and r.repeats <= 3
        taken[r.target] += r.size * r.repeats
    assert all(total == pytest.approx(target, rel=0.05) for target, total in taken.items())


def test_lines(spark):
    line = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew tea near an old stone bridge at dawn"
    texts = [f"{line}\nfirst", f"second\n\n{line}.", line, None, "", "\n\n", "entirely different words stand in this line"]
    rows = [(i, t, "kept", 3) for i, t in enumerate(texts)]
    got = by_id(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, removed string, id int")))
    assert {(r.removed, r.id) for r in got.values()} == {("kept", 3)}
    assert [got[i].text for i in range(7)] == [texts[0], "second\n", "", None, "", "\n\n", texts[6]]
    assert [got[i].n_removed for i in range(7)] == [0, 1, 1, 0, 0, 0, 0]


def test_lines_that_differ_late_in_a_long_word(spark):
    texts = ["https://example.org/a/1", "https://example.org/b/2", "春眠不覚暁処処聞啼鳥夜来風雨声", "春眠不覚暁白日依山尽黄河入海流", f"{'k' * 12}{'ab' * 9}{'cdefgh' * 9}", f"{'k' * 12}{'xy' * 9}{'uvwrst' * 9}"]
    got = by_id(drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].text for i in range(len(texts))] == texts
    long = "/".join(f"part{i * i}" for i in range(40))
    got = by_id(drop_repeated_lines(spark.createDataFrame([(0, long), (1, long + "/x")], "doc_id long, text string")))
    assert [got[i].n_removed for i in range(2)] == [0, 1]


def test_every_near_copy_of_a_template_line_goes(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(8))
    template = " ".join(word() for _ in range(14))
    lines = [f"{template} {word()} {word()} {word()} {word()}" for _ in range(300)]
    texts = lines + [f"{line}!" for line in lines]
    got = by_id(drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].n_removed for i in range(600)] == [0] * 300 + [1] * 300


def test_fingerprints(docs):
    prints = by_id(fingerprints(docs))
    rows = by_id(edited_fingerprints(docs))
    order = sorted(TEXTS)
    for a, b in zip(order, order[1:] + order[:1], strict=True):
        assert rows[a].fingerprint == prints[a].fingerprint
        assert (rows[a].near_next == 1) >= (TEXTS[a] == TEXTS[b])
        assert 0 <= rows[a].near_edited <= 1


def test_personal_data(spark):
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    texts = ["é mail a.b@c.example, ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or +1 (555) 010-9999", None, "", "nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(personal_data(docs, learn_field(docs)))
    found = {k: [(s.kind, texts[k][s.start : s.end]) for s in r.base] for k, r in got.items() if r.base}
    assert found == {0: [("email", "a.b@c.example"), ("ip", "10.0.0.255")], 1: [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]}
    assert all(set(r.base) <= set(r.spans) for r in got.values())


def test_toxicity(spark):
    draw = random.Random(1)
    plain = lambda: " ".join(draw.choice("river stone cloud table green walk seven light paper trash can".split()) for _ in range(30))
    model = learn([(plain() + (" you moron" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(0, 400)] + [(None, 0)])
    texts = ["you M0R0N!", "you mоrоn", "a moronic oxymoron", "trash can", None, ""]
    got = by_id(toxicity_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    assert [got[i].score >= 0.7 for i in range(6)] == [True, True, False, False, False, False]


def test_empty_tables(nothing):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    for result in (
        drop_repeated_passages(nothing), drop_repeated_spans(nothing), near_duplicates(nothing), exact_duplicates(nothing), drop_repeated_lines(nothing),
        fingerprints(nothing), edited_fingerprints(nothing), pack(token_pieces(nothing, ranks, 128, 2), 128), mix_sources(nothing, lambda i: 1),
        personal_data(nothing, learn_field(nothing)), toxicity_scores(nothing, learn([])),
    ):
        assert result.count() == 0
