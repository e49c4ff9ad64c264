"""Exact duplicates by progressive refinement.

Texts are first grouped by length, then the texts that share a length by a hash of their first
characters, and only texts that still share a group are hashed in full. The groups of the first
two steps are counts made by aggregates over two integers a row, so no text is shuffled and a group
of any size is counted map-side. Which groups survive is told to the tasks by a bitmap of fixed size; a
group that shares its bit with a surviving one is merely hashed needlessly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 256
#: 2 MB, whatever the size of the corpus.
BITMAP_BITS = 1 << 24
BITS_A_ROW = 32768


def one_space(text: Column) -> Column:
    """Each run of ASCII white space as one space; NULL as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _surviving(groups: DataFrame, keys: list[str]) -> np.ndarray:
    """Bitmap of the groups with at least two rows."""
    bit = F.pmod(F.xxhash64(*keys), F.lit(BITMAP_BITS))
    rows = (
        groups.groupBy(*keys).agg(F.sum("rows").alias("rows")).where("rows > 1")
        .select(bit.alias("bit"))
        .groupBy(F.floor(F.col("bit") / BITS_A_ROW).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("bit") % BITS_A_ROW).alias("bits"))
    )
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, bits in rows.collect():
        out[part * BITS_A_ROW // 8 : (part + 1) * BITS_A_ROW // 8] = np.frombuffer(bits, np.uint8)
    return out


def _may_survive(spark, bitmap: np.ndarray, keys: list[str]) -> Column:
    shared = spark.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(bit: pd.Series) -> pd.Series:
        at = bit.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7)) & 1 == 1)

    return test(F.pmod(F.xxhash64(*keys), F.lit(BITMAP_BITS)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `keep_id` (the smallest id with an equal text), `group_size`
    and `kept`. Texts are equal when identical after `one_space`; NULL equals empty. Of rows that
    repeat an id, each counts, and all of the smallest id are kept."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), one_space(F.col(text_col)).alias("body"))
    sized = texts.select("id", "body", F.length("body").alias("size"))
    by_size = _surviving(sized.groupBy("size").agg(F.count(F.lit(1)).alias("rows")), ["size"])
    start = F.when(_may_survive(spark, by_size, ["size"]), F.xxhash64(F.substring("body", 1, PREFIX_CHARS)))
    started = sized.select("id", "body", "size", start.alias("start"))
    by_start = _surviving(
        started.where("start is not null").groupBy("size", "start").agg(F.count(F.lit(1)).alias("rows")), ["size", "start"]
    )
    full = F.when(F.col("start").isNotNull() & _may_survive(spark, by_start, ["size", "start"]), F.sha2("body", 256))
    hashed = started.select("id", F.unhex(full).alias("hash"))
    groups = (
        hashed.where("hash is not null").groupBy("hash").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    # Rows that no longer share a group get keys of their own, so that they don't meet in one task.
    hashed = hashed.select("id", F.coalesce("hash", F.col("id").cast("string").cast("binary")).alias("hash"))
    keep = F.coalesce("keep_id", "id")
    return hashed.join(groups, "hash", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), (keep == F.col("id")).alias("kept")
    )
