"""Words of Arrow text columns as NumPy arrays.

Tasks of this package split and hash whole batches of texts at once. A word is a run of bytes
other than the ASCII white space U+0020 and U+0009 to U+000D; words are identified by 64-bit
hashes that are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int) -> np.ndarray:
    """The first `n` odd multipliers of the seeded sequence; longer calls extend shorter ones."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about `limit` bytes, so that long texts don't multiply a
    task's memory. A single longer text is a slice of its own."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts, with the end as last entry.
    NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    at = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """`hashes[at[i]:at[i + 1]]` are the words of text i; `starts` and `ends` are byte positions in
    `data`, in which text i begins at `text_at[i]`."""

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    at: np.ndarray


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text; `fold_case` hashes A to Z as a to z."""
    data, text_at = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(WHITE_SPACE)] = False
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[data]
    before = np.concatenate([[False], word[:-1]])
    before[text_at[:-1]] = False
    starts = np.flatnonzero(word & ~before)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[text_at] = True
    ends = np.flatnonzero(word[:-1] & (~word[1:] | breaks[1:])) + 1
    at = np.searchsorted(starts, text_at)
    if not len(starts):
        return Words(data, text_at, starts, ends, np.zeros(0, np.uint64), at)
    code = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        code[65:91] = code[97:123]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = code[data[word[:-1]]] * keys(int(lengths.max()), 1)[place]
    return Words(data, text_at, starts, ends, mix(np.add.reduceat(values, first)), at)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a text, and where each text's runs start. A
    text with fewer words has its whole sequence as its one run; one without words has none."""
    counts = np.diff(words.at)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(at[-1]) - np.repeat(at[:-1] - words.at[:-1], runs)
    last = np.repeat(words.at[1:], runs)
    total = np.zeros(at[-1], np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for j, key in enumerate(keys(size, 2)):
        total += np.where(first + j < last, padded[first + j], np.uint64(0)) * key
    return mix(total), at


def distinct_runs(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts each text's hashes and drops repeats."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return (np.concatenate(sets) if sets else hashes), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
