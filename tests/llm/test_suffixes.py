"""Suffix arrays and common prefixes against sorting whole suffixes."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starledger.llm.suffixes import common_prefixes, suffix_ranks


@given(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.integers(1, 4), st.sampled_from([1, 2**20]), st.integers(1, 9))
def test_suffixes_are_sorted_and_their_prefixes_measured(symbols, copies, spread, least):
    text = np.array(symbols * copies) * spread
    order, steps = suffix_ranks(text)
    suffixes = [tuple(text[i:]) for i in order]
    assert suffixes == sorted(suffixes)
    shared = common_prefixes(order, steps, least)
    for i, (a, b) in enumerate(zip(suffixes, suffixes[1:], strict=False), start=1):
        size = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        assert shared[i] == (size if size >= least else 0)
