"""Finding text that occurs more than once, without comparing every document with every index.

A window is a fixed number of consecutive symbols (words or bytes). Each window has an anchor, the
smallest hash among the short grams inside it. Equal windows have equal anchors, so all places
where a window can occur again are found in one shard, that of its anchor. Neighbouring windows mostly
share their anchor and travel as one segment. Segments whose anchor occurs only once are
settled before any text moves; equal segments are counted and sent once; an anchor with a single
distinct segment is settled by that count. Only what remains goes to the shards, whose
method is the caller's: it says which windows of a segment occur again. An anchor with more text than
a shard may hold goes to none: its windows are counted one by one, by their hashes, in any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.words import chunks, mix
from starledger.sources.tables import materialise

#: Places share a number with hashes and take its low bits; more symbols than these can number are cut in slices.
PLACE_BITS = 24
SHARD_SYMBOLS = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


@dataclass(frozen=True)
class Alphabet:
    """`symbols` turns texts into one array of symbols and the places where each text's start;
    `gram_hashes` hashes the gram from each symbol on; `gram` is its length in symbols."""

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    gram_hashes: Callable[[np.ndarray], np.ndarray]
    gram: int


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    factors = np.ones((2, 1 << bits), np.uint64)
    factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments(symbols: np.ndarray, at: np.ndarray, alphabet: Alphabet, length: int, hashed: bool = True) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: `text` (its number), `start` in it, `windows`, `anchor`, `twice`
    where the anchor occurs repeatedly inside, and, if `hashed`, `hash` of the content."""
    if len(symbols) > 1 << PLACE_BITS:
        return _sliced_segments(symbols, at, alphabet, length, hashed)
    width = length - alphabet.gram + 1
    place = np.arange(max(0, len(symbols) - alphabet.gram + 1), dtype=np.uint64)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    full = np.arange(len(symbols)) + length <= at[1:][owner]
    full = np.flatnonzero(full)
    if not len(full):
        return {k: np.zeros(0, t) for k, t in (("text", int), ("start", int), ("windows", int), ("anchor", int), ("twice", bool), ("hash", int))}
    low = np.uint64((1 << PLACE_BITS) - 1)
    high = alphabet.gram_hashes(symbols)[: len(place)] & ~low
    first = _sliding_min(high | place, width)[full]
    last = low - (_sliding_min(high | (low - place), width)[full] & low)
    anchor, first = first >> np.uint64(PLACE_BITS), first & low
    new = np.ones(len(full), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (full[1:] != full[:-1] + 1) | (owner[full[1:]] != owner[full[:-1]])
    runs = np.flatnonzero(new)
    start, windows = full[runs], np.diff(np.append(runs, len(full)))
    found = {
        "text": owner[start], "start": start - at[owner[start]], "windows": windows, "anchor": anchor[runs].astype(np.int64),
        "twice": np.minimum.reduceat(first, runs) != np.maximum.reduceat(last, runs),
    }
    if not hashed:
        return found
    return found | {"hash": _content_hashes(symbols, start, start + windows + length - 1)}


def _content_hashes(symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the symbols from each start to its end."""
    bits = max(16, int(len(symbols)).bit_length())
    power, inverse = _powers(bits)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * power[: len(symbols)])])
    return mix((sums[end] - sums[start]) * inverse[start]).view(np.int64)


def _sliced_segments(symbols: np.ndarray, at: np.ndarray, alphabet: Alphabet, length: int, hashed: bool) -> dict[str, np.ndarray]:
    """Segments of slices that overlap by `length` - 1 symbols, so that each window lies whole in one."""
    found, size = [], 1 << PLACE_BITS
    for begin in range(0, len(symbols) - length + 1, size - length + 1):
        part = segments(symbols[begin : begin + size], np.clip(at - begin, 0, min(size, len(symbols) - begin)), alphabet, length, hashed)
        part["start"] = part["start"] + np.maximum(begin - at[part["text"]], 0)
        found.append(part)
    return {k: np.concatenate([part[k] for part in found]) for k in found[0]}


def _counted_windows(docs: DataFrame, alphabet: Alphabet, length: int, anchors: list[int]) -> DataFrame:
    """(`id`, `hits`): runs of windows with one of the anchors that also start elsewhere."""
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                symbols, at = alphabet.symbols(part.column("text"))
                found = segments(symbols, at, alphabet, length, False)
                of = np.flatnonzero(np.isin(found["anchor"], anchors))
                windows = found["windows"][of]
                text, anchor = (np.repeat(found[c][of], windows) for c in ("text", "anchor"))
                start = np.arange(windows.sum()) + np.repeat(found["start"][of] - np.cumsum(windows) + windows, windows)
                place = at[text] + start
                hashes = _content_hashes(symbols, place, place + length) if len(place) else place
                columns = [part.column("id").take(pa.array(text)), *[pa.array(c, pa.int64()) for c in (start, anchor, hashes)]]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "anchor", "hash"])

    windows = materialise(docs.mapInArrow(run, f"id {id_type}, start long, anchor long, hash long"))
    # Stored before the join, so that Spark can split the places of a frequent window.
    again = materialise(windows.groupBy("anchor", "hash").count().where("count > 1").select("anchor", "hash"))
    places = windows.join(again, ["anchor", "hash"], "left_semi")
    run_of = F.col("start") - F.row_number().over(Window.partitionBy("id").orderBy("start"))
    runs = places.select("id", "start", run_of.alias("run")).groupBy("id", "run").agg(F.array(F.min("start"), F.max("start")).alias("hit"))
    return runs.groupBy("id").agg(F.collect_list("hit").alias("hits"))


def with_own_ids(docs: DataFrame) -> DataFrame:
    """`docs` has `name` and `text`. Adds `id`, which no two rows share: the name, if every row has one of its
    own; otherwise numbers, stored with the rows so that they stay the same in every pass."""
    shared = docs.groupBy("name").count().where("count > 1 or name is null")
    if shared.isEmpty():
        return docs.withColumn("id", F.col("name"))
    return materialise(docs.withColumn("id", F.monotonically_increasing_id()))


def repeated_stretches(docs: DataFrame, alphabet: Alphabet, length: int, solve: Callable[[list[np.ndarray], list[int]], list[np.ndarray]]) -> DataFrame:
    """`docs` has `id` and `text`. Returns (`id`, `stretches`): for each document with a window that
    also starts elsewhere, the runs of such windows as [first, last] pairs of starts, unordered."""
    id_type, most = docs.schema["id"].dataType.simpleString(), SHARD_SYMBOLS

    def cut(columns: str) -> DataFrame:
        names = [c.split()[0] for c in columns.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text", 1 << 20):
                    found = segments(*alphabet.symbols(part.column("text")), alphabet, length, "hash" in names)
                    values = {"id": part.column("id").take(pa.array(found["text"]))} | {c: pa.array(v) for c, v in found.items()}
                    yield pa.RecordBatch.from_arrays([values[c] for c in names], names=names)

        return docs.mapInArrow(run, columns)

    often = cut("anchor long, twice boolean").groupBy("anchor")
    often = often.agg((F.count(F.lit(1)) + F.max("twice").cast("int")).alias("n")).where("n > 1")
    runs = cut(f"id {id_type}, start long, windows long, anchor long, twice boolean, hash long")
    runs = materialise(runs.join(often.select("anchor"), "anchor", "left_semi"))
    key = ["anchor", "hash", "windows"]
    distinct = runs.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("id", "start")).alias("place"))
    distinct = materialise(distinct)
    several = distinct.groupBy("anchor").agg((F.count(F.lit(1)) + F.max("twice").cast("int")).alias("n"), F.sum(F.col("windows") + length - 1).alias("symbols")).where("n > 1")
    large = [r.anchor for r in several.where(F.col("symbols") > most).select("anchor").collect()]  # one for each full shard at most
    open_ = distinct.join(several.where(F.col("symbols") <= most), "anchor", "left_semi")
    wanted = open_.groupBy("place.id").agg(F.collect_list(F.struct("place.start", *key, "copies")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                symbols, at = alphabet.symbols(part.column("text"))
                rows = [(begin, w) for begin, some in zip(at, part.column("wanted").to_pylist(), strict=False) for w in some]
                content = [symbols[b + w["start"] : b + w["start"] + w["windows"] + length - 1].tobytes() for b, w in rows]
                columns = {c: pa.array([w[c] for _, w in rows], pa.int64()) for c in (*key, "copies")}
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(content, pa.binary())], names=[*columns, "content"])

    content = docs.join(wanted, "id").mapInArrow(fetch, "anchor long, hash long, windows long, copies long, content binary")
    kind = np.dtype(alphabet.symbols(pa.array(["a"]))[0].dtype)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Solves anchors in order, as many at a time as make a shard of bounded size."""
        held: list[pd.DataFrame] = []
        size = 0

        def solved(rows: pd.DataFrame) -> pa.RecordBatch:
            again = solve([np.frombuffer(c, kind) for c in rows["content"]], rows["windows"].tolist())
            out = []
            for k, (copies, hits) in enumerate(zip(rows["copies"], again, strict=True)):
                hits = np.ones(len(hits), bool) if copies > 1 else hits
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hits, [False]]).astype(np.int8)))
                out.append([[int(a), int(b) - 1] for a, b in edges.reshape(-1, 2)])
            columns = [pa.array(rows[c].to_numpy(), pa.int64()) for c in key]
            return pa.RecordBatch.from_arrays([*columns, pa.array(out, pa.list_(pa.list_(pa.int64())))], names=[*key, "hits"])

        for batch in batches:
            rows = batch.to_pandas()
            ends = np.flatnonzero(np.diff(rows["anchor"])) + 1
            for a, b in zip([0, *ends], [*ends, len(rows)], strict=True):
                group = rows.iloc[a:b]
                if len(group) and size > most and group["anchor"].iloc[0] != held[-1]["anchor"].iloc[0]:
                    yield solved(pd.concat(held))
                    held, size = [], 0
                held.append(group)
                size += int(group["windows"].sum()) + len(group) * (length - 1)
        if held:
            yield solved(pd.concat(held))

    found = content.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(shard, "anchor long, hash long, windows long, hits array<array<long>>")
    alone = distinct.join(several, "anchor", "left_anti").where("copies > 1")
    alone = alone.select(*key, F.array(F.array(F.lit(0).cast("long"), F.col("windows") - 1)).alias("hits"))
    hits = materialise(found.where(F.size("hits") > 0)).unionByName(alone)
    moved = F.transform("hits", lambda h: F.transform(h, lambda x: x + F.col("start")))
    stretches = runs.join(hits, key).select("id", moved.alias("hits"))
    if large:
        stretches = stretches.unionByName(_counted_windows(docs, alphabet, length, large))
    return stretches.groupBy("id").agg(F.flatten(F.collect_list("hits")).alias("stretches"))


def covered(size: int, stretches: list[list[int]] | None, length: int) -> np.ndarray:
    """Which of `size` symbols lie in a window that starts within one of the stretches."""
    steps = np.zeros(size + 1, np.int64)
    if stretches:
        ends = np.array([list(s) for s in stretches])
        np.add.at(steps, ends[:, 0], 1)
        np.add.at(steps, ends[:, 1] + length, -1)
    return np.cumsum(steps[:-1]) > 0


def join_symbols(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All segments as ranks of their symbols from 1 on, each followed by 0, and where they start."""
    sizes = np.array([len(p) + 1 for p in parts])
    at = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    text = np.zeros(int(sizes.sum()), np.int64)
    inside = np.ones(len(text), bool)
    inside[at + sizes - 1] = False
    text[inside] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    return text, at


