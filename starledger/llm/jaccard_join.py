"""Exact similarity join of documents on their sets of word shingles.

Two sets that are similar enough differ in few members, and the limit follows from their sizes. The
universe of shingles is split into segments by hash, more of them for larger sets. If two sets differ
in at most `d` members, then at least one of any `d + 1` segments holds the same subset of both, so a
document is indexed by the subsets in its segments, and no pair can be missed.

Some subsets would bring together documents that have little in common: empty ones, and those made
of shingles that very many documents hold. They cost more than they find, so a document passes over
them and takes further segments instead. A document that runs out of segments is indexed once more by half as
many, larger ones, of which one differs in a single member at most; there each subset is entered
whole and without each of its members in turn. Only documents that ran out can need that.

Candidates are checked on their full sets. A bucket never becomes a list of its pairs: members are
compared with the bucket's first document and the one before them, and only those of still separate
components with all others, in blocks of bounded size.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from starledger.llm.words import chunks, distinct_runs, keys, mix, shingles, split_words
from starledger.operators.components import components_of_links
from starledger.sources.tables import materialise

SHINGLE_WORDS = 5
PERCENT = 80
#: Sizes of one band differ by less than this factor, apart from the smallest.
BAND_RATIO = 1.5
#: Segments beyond those that a document needs, as a share, to take in place of costly ones.
SPARE = 0.15
#: Frequent shingles are marked in a table of fixed size, which other shingles may share a place in.
MARK_BITS = 22
#: Share of documents from which a shingle is frequent.
FREQUENT = 0.005
#: A profile has a bin for so many members of a set at most.
BIN_MEMBERS = 2
BLOCK_ROWS = 500
BLOCK = ["bucket", "low", "high"]


def most_different(size: np.ndarray | int, other: np.ndarray | int) -> np.ndarray | int:
    """The most members in which similar sets of these sizes can differ."""
    return (size + other) * (100 - PERCENT) // (100 + PERCENT)


def _bands() -> np.ndarray:
    """The smallest size of each band."""
    out = [1]
    while out[-1] < 1 << 40:
        out.append(max(out[-1] + 1, int(out[-1] * BAND_RATIO)))
    return np.array(out)


BANDS = _bands()


def text_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of every text as ascending hashes, and where each text's start."""
    return distinct_runs(*shingles(split_words(texts, fold_case=True), SHINGLE_WORDS))


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << MARK_BITS) - 1)).astype(np.int64)


def _segments(hashes: np.ndarray, row: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The segment of each hash, if its row's universe has so many parts. It grows with the hash."""
    return (((hashes >> np.uint64(32)) * parts[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)


def signatures(hashes: np.ndarray, at: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of sets, as places among the sets and buckets. `frequent` marks shingles."""
    sizes = np.diff(at)
    own = np.searchsorted(BANDS, sizes, side="right") - 1
    rows, buckets = [], []
    for lower in range(int(own.max(initial=-1)) + 1):
        band = own - lower
        largest = BANDS[np.maximum(band, 0) + 1] - 1
        taking = np.flatnonzero((sizes > 0) & (band >= 0) & (100 * largest >= PERCENT * sizes))
        if not len(taking):
            break
        size, most = sizes[taking], largest[taking]
        # The partner is larger in the document's own band, smaller in a lower one.
        differ = most_different(size, size * 100 // PERCENT if lower == 0 else most)
        ceiling = most_different(most, most * 100 // PERCENT)
        row = np.repeat(np.arange(len(taking)), size)
        mine = hashes[np.repeat(at[taking] - np.cumsum(size) + size, size) + np.arange(len(row))]
        values, seed = mix(mine ^ keys(1, 11)[0]), keys(len(BANDS), 12)[band[taking]]

        segment = _segments(mine, row, np.ceil((ceiling + 1) * (1 + SPARE)).astype(np.int64) + 1)
        starts = np.flatnonzero((np.diff(segment, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
        worth = np.logical_or.reduceat(~frequent[_place(mine)], starts)
        total = np.add.reduceat(values, starts)[worth]
        of, segment = row[starts][worth], segment[starts][worth]
        counts = np.bincount(of, minlength=len(taking))
        rank = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        taken = rank <= differ[of]
        rows.append(taking[of[taken]])
        buckets.append(mix(total[taken] ^ mix(segment[taken].astype(np.uint64) * np.uint64(2) ^ seed[of[taken]])))

        # Empty segments count too: taking the one member from a partner's leaves nothing.
        needed = np.where(counts <= differ, differ // 2 + 1, 0)
        first = np.cumsum(needed) - needed
        of = np.repeat(np.arange(len(taking)), needed)
        name = mix((np.arange(len(of)) - first[of]).astype(np.uint64) * np.uint64(2) + np.uint64(1) ^ seed[of])
        segment = _segments(mine, row, ceiling // 2 + 1)
        inside = segment < needed[row]
        place, total = (first[row] + segment)[inside], np.zeros(len(of), np.uint64)
        np.add.at(total, place, values[inside])
        rows += [taking[of], taking[row[inside]]]
        buckets += [mix(total ^ name), mix(total[place] - values[inside] ^ name[place])]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(buckets)


def similar_sets(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two sets of different hashes are similar enough."""
    both = np.concatenate([one, two])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(both) - common)


def profile(hashes: np.ndarray) -> np.ndarray:
    """How many members of a set fall into each of some bins, 255 at most. Larger sets have more bins."""
    bins = 1 << max(0, len(hashes) // BIN_MEMBERS).bit_length()
    places = (mix(hashes) & np.uint64(bins - 1)).astype(np.int64)
    return np.minimum(np.bincount(places, minlength=bins), 255).astype(np.uint8)


def stack_profiles(profiles: Iterable[bytes]) -> np.ndarray:
    """Profiles as rows of the width that the smallest of them has."""
    held = [np.frombuffer(p, np.uint8).astype(np.int32) for p in profiles]
    width = min(map(len, held))
    return np.stack([p.reshape(-1, width).sum(axis=0) for p in held])


def may_be_similar(size: np.ndarray, other: np.ndarray, profiles: np.ndarray, others: np.ndarray) -> np.ndarray:
    """False where sizes or profiles show that sets differ in too many members."""
    apart = np.abs(profiles - others).sum(axis=-1)
    return np.maximum(apart, np.abs(size - other)) <= most_different(size, other)


@F.pandas_udf(BooleanType())
def _plausible(n_a: pd.Series, n_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    pairs = zip(n_a, n_b, map(stack_profiles, zip(a, b, strict=True)), strict=True)
    return pd.Series([bool(may_be_similar(n, m, *both)) for n, m, both in pairs], dtype=bool)


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similar_sets(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b, strict=True)], dtype=bool)


def _with(pairs: DataFrame, table: DataFrame, *values: str) -> DataFrame:
    """Adds `values` of both ends of each pair."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(end), *[F.col(v).alias(f"{v}_{end}") for v in values]), end)
    return pairs


def _over_texts(run: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict[str, pa.Array]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Calls `run` with slices of a table of texts and their sets."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in chunks(batch, "text"):
                yield pa.RecordBatch.from_pydict(run(part, *text_sets(part.column("text"))))

    return batches


def _describe_sets(part: pa.RecordBatch, hashes: np.ndarray, at: np.ndarray) -> dict[str, pa.Array]:
    """The size and profile of every set, and 16 bytes that are equal for equal sets alone."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ k))]) for k in keys(2, 13)]
    both = np.stack([s[at[1:]] - s[at[:-1]] for s in sums], axis=1)
    profiles = [profile(hashes[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
    return {"id": part.column("id"), "n": pa.array(np.diff(at)), "key": pa.array([k.tobytes() for k in both], pa.binary()), "profile": pa.array(profiles, pa.binary())}


def _full_sets(part: pa.RecordBatch, hashes: np.ndarray, at: np.ndarray) -> dict[str, pa.Array]:
    return {"id": part.column("id"), "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())}


def _common_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the table of marks that hold at least half the frequent share of a task's texts."""
    counts, texts = np.zeros(1 << MARK_BITS, np.uint32), 0
    for batch in batches:
        for part in chunks(batch, "text"):
            np.add.at(counts, _place(shingles(split_words(part.column("text"), fold_case=True), SHINGLE_WORDS)[0]), 1)
            texts += part.num_rows
    places = np.flatnonzero(counts >= max(2, FREQUENT / 2 * texts))
    yield pa.RecordBatch.from_pydict({"place": pa.array(places), "texts": pa.array(counts[places].astype(np.int64))})


def frequent_places(texts: DataFrame) -> np.ndarray:
    """Marks the places of shingles that many texts hold. The table's size is fixed; marks decide which index
    entries are made, never whether a pair is found."""
    counts = texts.mapInArrow(_common_places, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts"))
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[[r.place for r in counts.where(F.col("texts") >= max(2, FREQUENT * texts.count())).select("place").collect()]] = True
    return np.packbits(marks)


Rows = dict[str, np.ndarray]


def _candidates(rows: Rows) -> Iterator[tuple[int, Callable[[np.ndarray], np.ndarray]]]:
    """For each row of a block, a function that picks the later rows that may be similar to it, given
    the present components."""
    profiles, part, size, places = stack_profiles(rows["profile"]), rows["part"], rows["n"], np.arange(len(rows["n"]))
    same = rows["low"][0] == rows["high"][0]
    for i in places[:-1] if same else places:

        def pick(label: np.ndarray, i: int = i) -> np.ndarray:
            other = np.flatnonzero((label != label[i]) & ((places > i) if same else (part > part[i])))
            return other[may_be_similar(size[i], size[other], profiles[i], profiles[other])] if len(other) else other

        yield i, pick


def _plausible_members(rows: Rows) -> Rows:
    """The rows of a block that may be similar to one of another component."""
    label, some = rows["label"], np.zeros(len(rows["n"]), bool)
    for i, pick in _candidates(rows):
        other = pick(label)
        some[other] = True
        some[i] |= len(other) > 0
    return {c: v[some] for c, v in rows.items()}


def _similar_members(rows: Rows) -> Rows:
    """Similar pairs of different components within a block, enough to connect them."""
    label, found = rows["label"].copy(), []
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    for i, pick in _candidates(rows):
        for j in pick(label):
            if label[i] != label[j] and similar_sets(sets[i], sets[j]):
                found.append((i, j))
                label[label == label[j]] = label[i]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return {"a": rows["id"][pairs[:, 0]], "b": rows["id"][pairs[:, 1]]}


def _in_blocks(rows: DataFrame, pick: Callable[[Rows], Rows], schema: StructType | str) -> DataFrame:
    """What `pick` returns for each block. Most blocks are small, so a task reads them as a stream; it
    holds a block and a batch at most."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for frame in itertools.chain(frames, [None]):
            if frame is not None:
                held = [pd.concat([*held, frame], ignore_index=True)]
            if not held or not len(held[0]):
                continue
            block, columns = held[0][BLOCK].to_numpy(), {c: held[0][c].to_numpy() for c in held[0].columns}
            bounds = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]).any(axis=1), [frame is None]]))
            found = [pick({c: v[a:b] for c, v in columns.items()}) for a, b in itertools.pairwise(bounds)]
            if found:
                yield pd.DataFrame({c: np.concatenate([f[c] for f in found]) for c in found[0]})
            held = [held[0].iloc[bounds[-1] :]]

    return rows.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInPandas(run, schema)


def _bucket_members(texts: DataFrame, id_type: str) -> DataFrame:
    """Documents (`id`) of the buckets that hold several, with the bucket's smallest id as `leader` and the
    next smaller one as `before`."""
    marks = texts.sparkSession.sparkContext.broadcast(frequent_places(texts))

    def entries(part: pa.RecordBatch, hashes: np.ndarray, at: np.ndarray) -> dict[str, pa.Array]:
        rows, buckets = signatures(hashes, at, np.unpackbits(marks.value).view(bool))
        return {"id": part.column("id").take(pa.array(rows)), "bucket": pa.array(buckets.view(np.int64))}

    index = texts.mapInArrow(_over_texts(entries), f"id {id_type}, bucket long")
    in_bucket = Window.partitionBy("bucket").orderBy("id")
    near = {"leader": F.first("id").over(in_bucket), "before": F.lag("id").over(in_bucket), "after": F.lead("id").over(in_bucket)}
    return index.withColumns(near).where("before is not null or after is not null").drop("after")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_shingles` and `component_id`, the smallest id that it reaches
    through links of documents with a Jaccard similarity of at least 80%. Documents with fewer than
    five words have their whole sequence as one shingle. Those without words, NULL included, link with
    nothing. Rows may be repeated, but an id must not have different texts. A row without an id belongs to
    the component of an equal set that has one, and to none otherwise."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    described = materialise(texts.mapInArrow(_over_texts(_describe_sets), f"id {id_type}, n long, key binary, profile binary"))
    # Equal sets are one node, named by its smallest id.
    firsts = described.where("n > 0").groupBy("key").agg(F.min("id").alias("first"))
    first = firsts.select(F.col("first").alias("id"))
    members = materialise(_bucket_members(texts, id_type).join(first, "id", "left_semi"))
    sketches = materialise(described.join(members.select("id").distinct(), "id", "left_semi").select("id", "n", "profile").dropDuplicates(["id"]))

    def full_sets(ids: DataFrame) -> DataFrame:
        wanted = texts.join(ids.distinct(), "id", "left_semi").dropDuplicates(["id"])
        return materialise(wanted.mapInArrow(_over_texts(_full_sets), f"id {id_type}, shingles binary"))

    pairs = members.where("id != leader").select(F.explode(F.array("leader", "before")).alias("a"), F.col("id").alias("b")).where("a != b").distinct()
    pairs = materialise(_with(pairs, sketches, "n", "profile").where(_plausible("n_a", "n_b", "profile_a", "profile_b")).select("a", "b"))
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    links = materialise(_with(pairs, sets, "shingles").where(_similar("shingles_a", "shingles_b")).select("a", "b"))
    labels = components_of_links(links)

    rest = members.where("id != leader").join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    held = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"held{i}") for i in (0, 1)]
    apart = rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.min("label").alias("least"), F.max("label").alias("most"), *held)
    # Documents that are alike share many buckets. One of those with the same members is enough.
    apart = apart.where("least != most").groupBy("rows", "held0", "held1").agg(F.min("bucket").alias("bucket"))
    apart = apart.select("bucket", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("parts"))
    rest = rest.join(apart, "bucket").join(sketches, "id").withColumn("part", F.pmod(F.hash("id"), "parts"))
    rest = rest.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = rest.select("bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "id", "label", "n", "profile")
    some = materialise(_in_blocks(blocks, _plausible_members, blocks.schema))
    more = _in_blocks(some.join(full_sets(some.select("id")), "id"), _similar_members, f"a {id_type}, b {id_type}")
    labels = components_of_links(links.unionByName(more))

    reached = firsts.join(labels, F.col("first") == F.col("node"), "left").select("key", F.coalesce("label", "first").alias("component_id"))
    own = F.col("id").cast("string").cast("binary")  # rows without words must not meet in one task
    out = described.select("id", "n", F.when(F.col("n") > 0, F.col("key")).otherwise(own).alias("key")).join(reached, "key", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
