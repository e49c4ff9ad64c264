"""Suffix arrays by prefix doubling, with what every step told apart. Each step sorts only the suffixes that
the steps before left equal."""

from __future__ import annotations

import numpy as np


def suffix_ranks(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the suffixes of `text`, whose symbols are not negative, and for each power of two
    values that are equal where two suffixes agree in that many symbols."""
    values, size, n = text.astype(np.int64), 1, len(text)
    base, steps = int(values.max()) + 2, [values]

    def after(values: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        out[: max(0, n - size)] = values[size:] + 1
        return out

    while base * base < 2**62 and size < n:  # several symbols fit into one integer
        values, base, size = values * base + after(values), base * base, 2 * size
        steps.append(values)
    order = np.argsort(values)
    open_, keys = np.arange(n), values[order]  # places in `order` that may still change, and what sorts them
    rank = np.empty(n, np.int64)
    while True:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(first, append=len(open_))
        rank[order[open_]] = np.repeat(open_[first], sizes)
        open_ = open_[np.repeat(sizes > 1, sizes)]
        if not len(open_):
            return order, steps
        if size > 1 << (len(steps) - 1):
            steps.append(rank.copy())
        same = order[open_]
        further = same + size
        keys = rank[same] * (n + 1) + np.where(further < n, rank[np.minimum(further, n - 1)] + 1, 0)
        sorting = np.argsort(keys)
        order[open_], keys = same[sorting], keys[sorting]
        size *= 2


def common_prefixes(order: np.ndarray, steps: list[np.ndarray], least: int) -> np.ndarray:
    """How many symbols each suffix in `order` shares with the one before it, or 0 where they are
    fewer than `least`."""
    enough = steps[min(len(steps), least.bit_length()) - 1]
    near = np.flatnonzero(enough[order[1:]] == enough[order[:-1]])
    a, b, n = order[near], order[near + 1], len(order)
    length = np.zeros(len(near), np.int64)
    for k in range(len(steps) - 1, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        same = inside[steps[k][a[inside]] == steps[k][b[inside]]]
        a[same] += 1 << k
        b[same] += 1 << k
        length[same] += 1 << k
    shared = np.zeros(n, np.int64)
    shared[near + 1] = np.where(length >= least, length, 0)
    return shared
