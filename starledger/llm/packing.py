"""Best-fit packing of documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces, the rest going first; every other
document stays whole. Pieces are then packed from the longest to the shortest, each into the smallest
gap of an open sequence that holds it. Pieces that fit nowhere open sequences of their own.

All pieces of one length are alike, so the driver packs the number of pieces of each length,
which the tasks count, and not the pieces: it handles all that go into equal gaps at once. A piece finds its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import base64
import re
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.words import chunks
from starledger.sources.tables import materialise

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Pieces of one length are numbered in so many groups, so that a frequent length is spread.
RANK_GROUPS = 64


#: How byte-level vocabularies of this family split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_SPACE_IN_RUN = re.compile(r"\s \s")


class _Encoder:
    """Ids of texts as little-endian 32-bit integers, from a file of token ranks. The vocabulary
    never joins a word with the space after it, so texts are split there and each distinct part
    is encoded once. A run of white space with a space inside may be one token; such texts are
    encoded whole."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.token_bytes = np.array([len(token) for token in ranks])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        rows = [[t] if _SPACE_IN_RUN.search(t) else t.split(" ") for t in texts]
        known, later = self.known, [r[1:] for r in rows]
        new = set().union(*later).difference(known)
        # Words can be encoded as one text and told apart by the bytes that their tokens stand for.
        words = [w for w in new if w and END_OF_TEXT not in w and not w[-1].isspace()]
        ids = np.array(self.encoding.encode_ordinary("".join([" " + w for w in words])), "<u4")
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([1 + len(w.encode()) for w in words])) + 1
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            known[word] = raw[start:end]
            start = end
        for part in new.difference(words):
            known[part] = self._ids(" " + part)
        return [self._ids(r[0]) + b"".join(map(known.__getitem__, rest)) for r, rest in zip(rows, later, strict=True)]

    def _ids(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()


def token_pieces(docs: DataFrame, ranks: str, length: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of at most `length` ids: `id`, `piece`, `start`, `length`, `ids_crc32`. A
    document's ids are those of its text (NULL: empty) and `end_id`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _Encoder(ranks), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for doc, ids in zip(part.column("id").to_pylist(), encoder.encode(part.column("text").fill_null("").to_pylist()), strict=True):
                    ids += end
                    n = len(ids) // 4
                    starts = [0, *range(n % length or length, n, length)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                        rows.append((doc, k, a, b - a, crc32(ids[4 * a : 4 * b])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE, strict=True)], names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "id long, piece int, start long, length long, ids_crc32 long"
    )


_PIECE = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs `counts[n]` pieces of each length n. Returns kinds of sequences, each as the lengths
    it holds in order and how many sequences are alike."""
    waiting = Counter({n: c for n, c in counts.items() if c})
    gaps: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    sizes: list[int] = []
    done: Counter = Counter()

    def put(kind: tuple[int, ...], gap: int, count: int) -> None:
        if not gap:
            done[kind] += count
            return
        if gap not in gaps:
            insort(sizes, gap)
        gaps[gap][kind] = gaps[gap].get(kind, 0) + count

    for n in sorted(waiting, reverse=True):
        left = waiting[n]
        while left:
            at = bisect_left(sizes, n)
            if at == len(sizes):
                each = capacity // n
                whole, rest = divmod(left, each)
                if whole:
                    put((n,) * each, capacity - n * each, whole)
                if rest:
                    put((n,) * rest, capacity - n * rest, 1)
                break
            gap = sizes[at]
            kind, there = next(iter(gaps[gap].items()))
            each = min(gap // n, left)
            taken = min(there, left // each)
            gaps[gap].pop(kind)
            if there > taken:
                gaps[gap][kind] = there - taken
            if not gaps[gap]:
                gaps.pop(gap)
                sizes.remove(gap)
            put(kind + (n,) * each, gap - n * each, taken)
            left -= taken * each
    for kinds in gaps.values():
        done.update(kinds)
    return sorted(done.items())


def _places(kinds: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, where runs of ranks lie: first rank, first sequence, and offset."""
    places, used, sequence = defaultdict(list), Counter(), 0
    for kind, count in kinds:
        offset = 0
        for n in kind:
            places[n].append((used[n], sequence, offset))
            used[n] += count
            offset += n
        sequence += count
    return {n: tuple(np.array(x, np.int64) for x in zip(*rows, strict=True)) for n, rows in places.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with `id`, `piece` and `length` (1 to `capacity`).
    Sequences hold no gaps and no more than `capacity`. An empty table gives an empty result."""
    pieces = materialise(pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(RANK_GROUPS)).cast("int")))
    counts = sorted(map(tuple, pieces.groupBy("length", "part").count().collect()))  # capacity x groups at most
    totals, before = Counter(), []
    for n, part, count in counts:
        before.append((n, part, totals[n]))
        totals[n] += count
    places = pieces.sparkSession.sparkContext.broadcast(_places(best_fit(totals, capacity), capacity))
    first = pieces.sparkSession.createDataFrame(before or [(0, 0, 0)], "length long, part int, before long")
    in_part = Window.partitionBy("length", "part").orderBy("id", "piece", "start")
    ranked = pieces.join(F.broadcast(first), ["length", "part"]).withColumn("rank", F.col("before") + F.row_number().over(in_part) - 1)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        n, r = length.to_numpy(), rank.to_numpy()
        for value in np.unique(n):
            rows = np.flatnonzero(n == value)
            ranks, sequences, offsets = places.value[int(value)]
            at = np.searchsorted(ranks, r[rows], side="right") - 1
            out[:, rows] = sequences[at] + r[rows] - ranks[at], offsets[at]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    return ranked.withColumn("place", place("length", "rank")).select("*", "place.*").drop("place", "part", "before", "rank")
