"""Near duplicates by MinHash with sequential Bayesian verification.

Documents are sets of word shingles; equal sets are handled as one. Signatures are banded, and sets
that agree in a band are candidates. A candidate pair's signatures are compared batch by batch, and
the pair is dropped once the posterior probability that it is similar enough falls below the
permitted miss probability. Survivors are verified on their full sets.

A bucket of candidates never becomes a list of all its pairs. First every member is compared with
the smallest member only, which joins most groups of copies. After that only members of
still separate components matter to each other; they are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from starledger.llm.words import chunks, distinct_runs, keys, mix, shingles, split_words
from starledger.operators.components import components_of_links
from starledger.sources.tables import materialise

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_ROWS = 40, 5
HASHES = BANDS * BAND_ROWS
#: The low bits of a bucket's hash hold the number of its band.
BAND_MASK = 63
#: Hashes compared before each decision, and the probability of dropping a similar pair.
BATCH = 40
MISS = 1e-5
BLOCK_ROWS = 1000


def least_matches(n: int) -> int:
    """Matches among `n` hashes under which the posterior of the required similarity, from a
    uniform prior, is below `MISS`."""
    total, t = 0.0, PERCENT / 100
    for m in range(n + 1):
        total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if total >= MISS:
            return m
    return n


LEAST = [(n, least_matches(n)) for n in range(BATCH, HASHES + 1, BATCH)]


def may_be_near(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Places of the rows of `others` whose signatures stay plausible beside `one`, a signature or
    one for each row."""
    alive, matches, before = np.arange(len(others)), np.zeros(len(others), int), 0
    for n, least in LEAST:
        mine = one[before:n] if one.ndim == 1 else one[alive, before:n]
        matches = matches + (others[alive, before:n] == mine).sum(axis=1)
        keep = matches >= least
        alive, matches, before = alive[keep], matches[keep], n
    return alive


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles of every text, where each text's start, and a 16-byte key of each set."""
    hashes, at = distinct_runs(*shingles(split_words(texts, fold_case=True), SHINGLE_WORDS))
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ k))]) for k in keys(2, 5)]
    both = np.stack([s[at[1:]] - s[at[:-1]] for s in sums], axis=1)
    return hashes, at, [k.tobytes() for k in both]


def _signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash signatures of sets, none of them empty."""
    short, out = (hashes >> np.uint64(32)).astype(np.uint32), np.empty((len(at) - 1, HASHES), np.uint32)
    seeds = keys(HASHES, 7)
    value = np.empty_like(short)
    for j, seed in enumerate(seeds):
        np.bitwise_xor(short, np.uint32(seed >> np.uint64(32)), out=value)
        np.multiply(value, np.uint32(seed & np.uint64(0xFFFFFFFF)), out=value)
        out[:, j] = np.minimum.reduceat(value, at[:-1])
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            hashes, at, names = _sets(part.column("text"))
            some = np.diff(at) > 0
            signatures = iter(_signatures(hashes, np.append(at[:-1][some], at[-1])) if some.any() else ())
            rows = [next(signatures).tobytes() if s else None for s in some]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(at)), pa.array(names, pa.binary()), pa.array(rows, pa.binary())], names=["id", "n_shingles", "key", "signature"]
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            hashes, at, _ = _sets(part.column("text"))
            sets = [hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


@F.pandas_udf(BooleanType())
def _plausible(a: pd.Series, b: pd.Series) -> pd.Series:
    out = np.zeros(len(a), bool)
    if len(a):
        one, two = (np.frombuffer(b"".join(s), np.uint32).reshape(-1, HASHES) for s in (a, b))
        out[may_be_near(one, two)] = True
    return pd.Series(out)


def near_sets(x: bytes, y: bytes) -> bool:
    """Whether two full sets are similar enough."""
    one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    if 100 * min(len(one), len(two)) < PERCENT * max(len(one), len(two)):
        return False
    both = np.concatenate([one, two])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(both) - common)


@F.pandas_udf(BooleanType())
def _near(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([near_sets(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def _with(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Adds `value` of both ends of each pair."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(end), F.col(value).alias(f"{value}_{end}")), end)
    return pairs


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Verified links between different components within a block, enough to connect them. A pair is
    looked at in the first band that it shares."""
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, HASHES)
    label, part = pd.factorize(rows["label"])[0], rows["part"].to_numpy()
    band, same = int(rows["bucket"].iloc[0]) & BAND_MASK, rows["low"].iloc[0] == rows["high"].iloc[0]
    ids, sets, found = rows["id"].tolist(), rows["shingles"].tolist(), []
    for i in range(len(rows)):
        later = (np.arange(len(rows)) > i) if same else (part > part[i])
        other = np.flatnonzero((label != label[i]) & later)
        other = other[may_be_near(signatures[i], signatures[other])]
        shared = (signatures[other] == signatures[i]).reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)
        for j in other[shared == band]:
            if label[i] != label[j] and near_sets(sets[i], sets[j]):
                found.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    return pd.DataFrame({"a": [a for a, _ in found], "b": [b for _, b in found]}, columns=["a", "b"])


def _buckets(distinct: DataFrame) -> DataFrame:
    """Members (`id`) of the buckets that hold several sets, with the bucket's smallest id and its size."""
    width = 4 * BAND_ROWS

    def bucket(band: Column) -> Column:
        return F.xxhash64(F.substring("signature", band * width + 1, F.lit(width))).bitwiseAND(F.lit(~BAND_MASK)).bitwiseOR(band.cast("long"))

    rows = distinct.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), bucket)).alias("bucket"))
    several = rows.groupBy("bucket").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return rows.join(several, "bucket")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_shingles` and `component_id`, the smallest id that it reaches
    through links of documents with a Jaccard similarity of at least 75%. Documents with fewer than
    five words have their whole sequence as one shingle. Those without words, NULL included, link with
    nothing. Rows may be repeated, but an id must not have different texts."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialise(texts.mapInArrow(_sketch, f"id {id_type}, n_shingles long, key binary, signature binary"))
    some = sketches.where("n_shingles > 0")
    firsts = some.groupBy("key").agg(F.min("id").alias("first"))
    # Equal sets are one node, named by its smallest id.
    distinct = some.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").select("id", "signature").dropDuplicates(["id"])
    members = materialise(_buckets(distinct))
    wanted = members.select("id").distinct()
    signatures = materialise(distinct.join(wanted, "id", "left_semi"))
    full = materialise(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_full_sets, f"id {id_type}, shingles binary"))

    pairs = members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    pairs = _with(pairs, signatures, "signature").where(_plausible("signature_a", "signature_b")).select("a", "b")
    links = materialise(_with(pairs, full, "shingles").where(_near("shingles_a", "shingles_b")).select("a", "b"))
    labels = components_of_links(links)

    rest = members.where("rows > 2 and id != leader").join(labels.withColumnRenamed("node", "id"), "id", "left")
    rest = rest.withColumn("label", F.coalesce("label", "id"))
    apart = rest.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    rest = rest.join(apart.select("bucket"), "bucket", "left_semi").join(signatures, "id").join(full, "id")
    parts = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    rest = rest.withColumn("part", F.pmod(F.hash("id"), parts)).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = rest.withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
    more = blocks.groupBy("bucket", "low", "high").applyInPandas(_compare_block, f"a {id_type}, b {id_type}")
    labels = components_of_links(links.unionByName(more))

    reached = firsts.join(labels, F.col("first") == F.col("node"), "left").select("key", F.coalesce("label", "first").alias("component_id"))
    own = F.col("id").cast("string").cast("binary")  # rows without words must not meet in one task
    out = sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).otherwise(own).alias("key")).join(reached, "key", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
