"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once; the high bits choose one of the bins and the bin keeps its
smallest value. Empty bins are filled by optimal densification: each looks through bins in a fixed
pseudo-random order of its own until it finds one with a value. A fingerprint packs the
low-order byte of every bin. Bytes of different values agree by chance once in 256 times, which the
estimate of similarity corrects.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.words import chunks, keys, shingles, split_words

BINS = 256
SHINGLE_WORDS = 5
#: Bins that an empty bin tries before it takes the next one that has a value.
TRIES = 48
CHANCE = 1 / 256


def fingerprint_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of `BINS` bytes for each text, and whether the text has any word. A text without
    words has zeros."""
    hashes, at = shingles(split_words(texts), SHINGLE_WORDS)
    n, empty = len(texts), np.uint64(2**64 - 1)
    bins = np.full(n * BINS, empty)
    row = np.repeat(np.arange(n), np.diff(at))
    np.minimum.at(bins, row * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes << np.uint64(8))
    bins = bins.reshape(n, BINS)
    some = np.diff(at) > 0
    found, filled = bins != empty, bins.copy()
    order = (keys(TRIES * BINS, 3) >> np.uint64(56)).astype(np.int64).reshape(TRIES, BINS)
    r, b = np.nonzero(~found & some[:, None])
    for tried in order:
        hit = found[r, tried[b]]
        filled[r[hit], b[hit]] = bins[r[hit], tried[b[hit]]]
        r, b = r[~hit], b[~hit]
    while len(r):
        filled[r, b] = filled[r, (b + 1) % BINS]
        still = filled[r, b] == empty
        r, b = r[still], b[still]
    out = (filled >> np.uint64(8)).astype(np.uint8)
    out[~some] = 0
    return out, some


def likeness(a: np.ndarray, b: np.ndarray, a_some: np.ndarray, b_some: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, row by row. Two texts without words are alike; one is
    unlike any text with words."""
    same = np.clip(((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE), 0, 1)
    return np.where(a_some & b_some, same, (a_some == b_some).astype(float))


def pack_text(prints: np.ndarray) -> list[str]:
    return [base64.b64encode(p.tobytes()).decode() for p in prints]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `fingerprint`. NULL counts as empty; equal texts have
    equal fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                prints, _ = fingerprint_bytes(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(pack_text(prints), pa.string())], names=["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, fingerprint string")
    return out.withColumnRenamed("id", id_col)
