"""Passages of words that occur more than once, found with compressed full-text indexes.

Each shard indexes its segments as the Burrows-Wheeler transform of their words, kept in a wavelet
tree of packed bits with a count for every 64. Backward search then streams through the windows of the shard's documents from
their last word to the first. At each word it narrows the range of suffixes that continue with
what was read; a window drops out once its range holds only itself. Windows that keep a range of two
or more over their whole length occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.repeats import Alphabet, covered, join_symbols, repeated_stretches, with_own_ids
from starledger.llm.suffixes import suffix_ranks
from starledger.llm.words import chunks, keys, split_words

GRAM_WORDS = 8


class WaveletTree:
    """Counts of a symbol before any place, for symbols below 2^`levels`."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels, self.bits, self.counts, self.zeros = levels, [], [], []
        for level in range(levels - 1, -1, -1):
            ones = (symbols >> level) & 1 == 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, np.uint8)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for k in range(self.levels):
            one = (symbol >> (self.levels - 1 - k)) & 1 == 1
            start, place = (np.where(one, self.zeros[k] + n, p - n) for p in (start, place) for n in (self._ones(k, p),))
        return place - start

    def _ones(self, k: int, place: np.ndarray) -> np.ndarray:
        block, rest = place >> 6, (place & 63).astype(np.uint64)
        return self.counts[k][block] + np.bitwise_count(self.bits[k][block] & ((np.uint64(1) << rest) - np.uint64(1)))


class TextIndex:
    """Full-text index of `text`, whose symbols are ranks without gaps."""

    def __init__(self, text: np.ndarray):
        order, _ = suffix_ranks(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.tree = WaveletTree(text[order - 1], int(text.max()).bit_length() or 1)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with `symbol` and go on with one of the given range."""
        both = self.before[np.tile(symbol, 2)] + self.tree.rank(np.tile(symbol, 2), np.concatenate([low, high]))
        return both[: len(low)], both[len(low) :]


def windows_found_again(parts: list[np.ndarray], windows: list[int], length: int) -> list[np.ndarray]:
    """For each segment, which of its windows of `length` symbols occur twice or more in the shard."""
    text, at = join_symbols(parts)
    index = TextIndex(text)
    counts = np.array(windows)
    first = np.cumsum(counts) - counts
    start = np.arange(counts.sum()) - np.repeat(first - at, counts)
    alive = np.arange(len(start))
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(text))
    for back in range(length - 1, -1, -1):
        low, high = index.extend(text[start[alive] + back], low, high)
        keep = high - low > 1
        alive, low, high = alive[keep], low[keep], high[keep]
    again = np.zeros(len(start), bool)
    again[alive] = True
    return np.split(again, first[1:])


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes, words.at


def _gram_hashes(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - GRAM_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for j, key in enumerate(keys(GRAM_WORDS, 11)):
        total += words[j : j + n] * key
    return total


WORDS = Alphabet(_symbols, _gram_hashes, GRAM_WORDS)


def drop_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_words`, `n_removed` and `kept`, the words outside every
    window of `length` words that also starts elsewhere, joined by spaces. NULL counts as empty.
    Ids may be missing or repeated; texts with fewer words than a window keep them all."""
    texts = with_own_ids(docs.select(F.col(id_col).alias("name"), F.col(text_col).alias("text")))
    found = repeated_stretches(texts.select("id", "text"), WORDS, length, lambda parts, windows: windows_found_again(parts, windows, length))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words, rows = split_words(part.column("text")), []
                raw = words.data.tobytes()
                for i, stretches in enumerate(part.column("stretches").to_pylist()):
                    a, b = words.at[i], words.at[i + 1]
                    gone = covered(b - a, stretches, length)
                    stay = np.flatnonzero(~gone) + a
                    rows.append((b - a, int(gone.sum()), b" ".join([raw[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)]).decode()))
                n, removed, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([part.column("name"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["name", "n_words", "n_removed", "kept"])

    id_type = texts.schema["name"].dataType.simpleString()
    out = texts.join(found, "id", "left").mapInArrow(keep, f"name {id_type}, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("name", id_col)

