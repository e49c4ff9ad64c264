"""Patterns of personal data against their plain regular expressions. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from starledger.llm.personal_data import KINDS, pattern_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    emails = [(0, *m.span()) for m in re.finditer(PLAIN["email"], text)]
    return emails + [(1, *m.span()) for m in re.finditer(PLAIN["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_same_spans_as_the_plain_patterns():
    draw = random.Random(5)
    found = 0
    for alphabet in ("a@._ ", "ab.@@é-", "12. ", "19.@a", "a.@1 +"):
        for _ in range(10_000):
            text = "".join(draw.choices(alphabet, k=draw.randrange(1, 40)))
            want = plain_spans(text)
            assert [s for s in pattern_spans(text) if s[0] < 2] == want, text
            found += len(want)
    assert found > 5000


def test_long_runs_are_read_once():
    n = 1_000_000
    text = " ".join(["7" * n, "." * n, "a" * n, "@" * n, "1." * n, "x@y.example", "+" + "1(" * n, "10.0.0.1"])
    assert {KINDS[k] for k, a, b in pattern_spans(text) if b - a < 20} == {"email", "ip"}
