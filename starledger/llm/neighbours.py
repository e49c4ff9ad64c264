"""Fingerprints of documents beside those of edited copies and of the next document.

Shows how far a fingerprint moves when the end of a text is replaced. Documents are dealt out by
ranges of their id, so every task streams a range in order. The first document of each range is also
sent to the range before it, as the successor of that range's last document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.fingerprints import fingerprint_bytes, likeness, pack_text
from starledger.llm.words import chunks

SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


#: Documents of a range, about.
RANGE_ROWS = 5000


def range_starts(ids: DataFrame) -> list[int]:
    """The smallest `doc_id` of each of some ranges that hold about equally many documents."""
    count = max(ids.sparkSession.sparkContext.defaultParallelism, -(-ids.count() // RANGE_ROWS))
    # Quantiles are rounded, so they only divide the ids; each range then names its own first one.
    near = ids.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / count for i in range(1, count)], 0.1 / count)
    starts = ids.where("doc_id is not null").groupBy(_range_of(sorted({int(b) for b in near})).alias("range")).agg(F.min("doc_id").alias("start"))
    return sorted(r.start for r in starts.collect())


def _range_of(starts: list[int]) -> Column:
    """How many of the starts are not above the document's id. None is above a missing id."""
    return F.size(F.filter(F.array(*[F.lit(s) for s in starts]).cast("array<long>"), lambda s: s <= F.col("doc_id")))


def edited_fingerprints(docs: DataFrame, replaced: int = 4) -> DataFrame:
    """For each document, in ascending order of `doc_id`, the fingerprint of its text and of the
    text whose last 1/`replaced` is exchanged for the start of the next document's text, and their
    likeness. The first document follows the last. Documents without an id come first. Of equal ids,
    the smaller text comes first."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    starts = range_starts(rows.select("doc_id"))
    count = max(1, len(starts))
    rows = rows.withColumn("range", _range_of(starts[1:]))
    before = F.pmod(F.col("range") - 1, F.lit(count))
    both = F.array(F.struct(F.col("range"), F.lit(False).alias("after")), F.struct(before.cast("int").alias("range"), F.lit(True).alias("after")))
    is_start = F.col("doc_id").isNull() | F.col("doc_id").isin(starts)
    places = F.when(is_start, both).otherwise(F.slice(both, 1, 1))
    dealt = rows.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    ordered = dealt.repartition(count, "range").sortWithinPartitions("range", "after", "doc_id", "text")
    return ordered.mapInArrow(lambda batches: _edit(batches, replaced), SCHEMA)


def _edit(batches: Iterator[pa.RecordBatch], replaced: int) -> Iterator[pa.RecordBatch]:
    waiting = None
    for batch in batches:
        for part in chunks(batch, "text"):
            rows = pa.Table.from_batches([part] if waiting is None else [waiting, part]).combine_chunks().to_batches()[0]
            waiting = rows.slice(rows.num_rows - 1)
            ids, texts, after = (rows.column(c).to_pylist() for c in ("doc_id", "text", "after"))
            own = [i for i in range(len(ids) - 1) if not after[i]]
            if not own:
                continue
            edited = []
            for i in own:
                k = len(texts[i]) // replaced
                edited.append(texts[i][: len(texts[i]) - k] + texts[i + 1][:k])
            prints, some = fingerprint_bytes(rows.column("text"))
            changed, changed_some = fingerprint_bytes(pa.array(edited, pa.large_string()))
            following = [i + 1 for i in own]
            columns = (
                [ids[i] for i in own], [len(texts[i]) for i in own], [sha256(t.encode()).hexdigest() for t in edited],
                pack_text(prints[own]), pack_text(changed),
                likeness(prints[own], changed, some[own], changed_some), likeness(prints[own], prints[following], some[own], some[following]),
            )
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
