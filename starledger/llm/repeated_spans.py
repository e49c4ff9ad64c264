"""Spans of bytes that occur more than once, found with enhanced suffix arrays.

Each shard sorts the suffixes of its segments. A scan over the lengths of their common prefixes, with
a stack, walks the tree of intervals of suffixes that share a prefix. An interval whose occurrences
are preceded by different bytes is a maximal repeat: none of its occurrences can grow without
losing another. Every group is reported with all its occurrences, and the bytes that they cover
are those in some window that occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.repeats import Alphabet, covered, join_symbols, repeated_stretches, with_own_ids
from starledger.llm.suffixes import common_prefixes, suffix_ranks
from starledger.llm.words import chunks, keys, text_bytes

GRAM_BYTES = 40


def maximal_repeats(order: np.ndarray, shared: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of at least `least` symbols as (length, first, end): their occurrences are
    `order[first:end]`. `shared[i]` is the common prefix of suffixes i - 1 and i in `order`, and
    `before[i]` the symbol before suffix i, unique where a text starts."""
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    long = np.flatnonzero(shared >= least)
    breaks = np.flatnonzero(np.diff(long) > 1) + 1
    for run in np.split(long, breaks) if len(long) else ():
        stack: list[tuple[int, int]] = []
        for i, size in zip([*run.tolist(), int(run[-1]) + 1], [*shared[run].tolist(), 0], strict=True):
            first = i - 1
            while stack and stack[-1][0] > size:
                length, first = stack.pop()
                if changes[i - 1] > changes[first]:
                    yield length, first, i
            if size and (not stack or stack[-1][0] < size):
                stack.append((size, first))


def windows_found_again(parts: list[np.ndarray], windows: list[int], length: int) -> list[np.ndarray]:
    """For each segment, which of its windows of `length` bytes lie in a maximal repeat."""
    text, at = join_symbols(parts)
    stops = np.flatnonzero(text == 0)
    text += len(stops)
    text[stops] = np.arange(len(stops))  # no two segments share their end
    order, steps = suffix_ranks(text)
    before = text[order - 1]
    inside = np.zeros(len(text) + 1, np.int64)
    for size, first, end in maximal_repeats(order, common_prefixes(order, steps, length), before, length):
        places = order[first:end]
        np.add.at(inside, places, 1)
        np.add.at(inside, places + size - length + 1, -1)
    again = np.cumsum(inside) > 0
    return [again[a : a + n] for a, n in zip(at, windows, strict=True)]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    n = max(0, len(data) - GRAM_BYTES + 1)
    eight = np.zeros(len(data) + 8, np.uint64)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    for k in range(8):
        part = padded[k : k + (len(data) + 7 - k) // 8 * 8 + 8]
        views = part[: len(part) // 8 * 8].view(np.uint64)
        eight[k::8][: len(views)] = views[: len(eight[k::8])]
    total = np.zeros(n, np.uint64)
    for j, key in enumerate(keys(GRAM_BYTES // 8, 13)):
        total += eight[8 * j : 8 * j + n] * key
    return total


BYTES = Alphabet(text_bytes, _gram_hashes, GRAM_BYTES)


def drop_repeated_spans(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_bytes`, `n_removed`, `n_spans` and `kept`, the bytes outside
    every string of `length` bytes that also starts elsewhere. NULL counts as empty. Ids may be
    missing or repeated. `kept` is binary, since a span may end inside a character."""
    texts = with_own_ids(docs.select(F.col(id_col).alias("name"), F.col(text_col).alias("text")))
    found = repeated_stretches(texts.select("id", "text"), BYTES, length, lambda parts, windows: windows_found_again(parts, windows, length))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, at = text_bytes(part.column("text"))
                rows = []
                for a, b, stretches in zip(at[:-1], at[1:], part.column("stretches").to_pylist(), strict=True):
                    gone = covered(b - a, stretches, length)
                    spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                    rows.append((b - a, int(gone.sum()), spans, data[a:b][~gone].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("name"), *columns], names=["name", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = texts.schema["name"].dataType.simpleString()
    out = texts.join(found, "id", "left").mapInArrow(keep, f"name {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("name", id_col)
