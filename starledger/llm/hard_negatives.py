"""Hard negatives for contrastive training: rows of another label that score a little below a positive.

Scores are inner products of integer vectors. Rows are dealt into blocks, and anchors too; each
pair of blocks is one group of a job, so no task holds more than two blocks. A block keeps its vectors
by component. For an anchor, components are read in descending order of the anchor's own, a few at a
time. What the unread ones can still add lies between sums of each component's smallest and largest
product in the block, and rows whose score can no longer matter are dropped from the scan.

The first pass finds each anchor's positives, the second the negatives in the window of scores that
each positive allows. Every block hands over a few rows for an anchor at most; these are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.sources.tables import materialise

ROW_BLOCK, ANCHOR_BLOCK = 4096, 2048
#: Components read before rows are dropped again.
STEP = 8


@dataclass(frozen=True)
class Rules:
    """How many positives and negatives to take, and between which shares of the positive's score, in
    hundredths, a negative's must lie."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


class Block:
    """Rows with their vectors stored by component."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("id").to_numpy()
        self.labels = rows.column("label").to_numpy()
        values = rows.column("vector").combine_chunks().flatten().to_numpy()
        self.parts = np.ascontiguousarray(values.reshape(len(self.ids), -1).T.astype(np.float64))
        self.least, self.most = self.parts.min(axis=1), self.parts.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, matters: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The places among `rows`, and their exact scores, of all rows that `matters` keeps, given
        the least and greatest score that each can still reach."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        ends = weights * self.least[order], weights * self.most[order]
        unread = [np.append(np.cumsum(pick(*ends)[::-1])[::-1], 0) for pick in (np.minimum, np.maximum)]
        scores = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            scores = scores + weights[at : at + STEP] @ self.parts[read[:, None], rows]
            least, most = (u[min(at + STEP, len(order))] for u in unread)
            left = matters(scores + least, scores + most)
            rows, scores = rows[left], scores[left]
        return rows, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
        """Places in `rows` of the first `n` by descending score, then by id."""
        return np.lexsort((self.ids[rows], -scores))[:n]


def _vectors(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, -1).astype(np.float64)


def _nearest(n: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps rows that may be among the `n` with the highest scores."""

    def matters(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -n)[-n] if len(least) > n else np.ones(len(least), bool)

    return matters


def _positives(rules: Rules) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            block = Block(rows)
            for own, label, vector in zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), _vectors(anchors), strict=True):
                same = np.flatnonzero((block.labels == label) & (block.ids != own))
                near, scores = block.scan(vector, same, _nearest(rules.positives))
                first = block.best(near, scores, rules.positives)
                found += zip([own] * len(first), block.ids[near[first]].tolist(), scores[first].astype(np.int64).tolist(), strict=True)
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    return run


def _negatives(rules: Rules) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            block = Block(rows)
            columns = [anchors.column(c).to_pylist() for c in ("id", "label", "positives")]
            for own, label, positives, vector in zip(*columns, _vectors(anchors), strict=True):
                windows = [(p["id"], p["score"], rules.low * p["score"], rules.high * p["score"]) for p in positives]
                lowest, highest = min(w[2] for w in windows), max(w[3] for w in windows)
                other = np.flatnonzero(block.labels != label)
                rest, scores = block.scan(vector, other, lambda least, most: (100 * most >= lowest) & (100 * least <= highest))
                for positive, score, low, high in windows:
                    within = np.flatnonzero((100 * scores >= low) & (100 * scores <= high))
                    first = within[block.best(rest[within], scores[within], rules.negatives)]
                    found += [(own, positive, score, int(block.ids[rest[i]]), int(scores[i])) for i in first]
        return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    return run


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})


def integer_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(`id`, `label`, `vector`) of the rows that can take part, with each component times `scale` rounded
    down. Of rows that share an id, the one with the smallest label and vector stays."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    some = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & finite)
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = some.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _first(rows: DataFrame, group: list[str], score: str, tie: str, n: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _each(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rules: Rules = Rules(),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives: `anchor_id`, `positive_id`, `rank`
    from 1, `negative_id` and both scores. `is_anchor` is a condition on the column `id`. Positives are the
    anchor's best rows of the same label. Higher scores come first, then smaller ids.

    Rows without an id, a label or a vector, or with a component that is missing or not finite, take
    no part. Rows that share an id count once. Shorter vectors are filled up with zeros. Scores are
    exact below 2^46."""
    rows = materialise(integer_vectors(vectors, scale, id_col, vector_col, label_col))
    n, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    row_blocks, anchor_blocks = max(1, -(-n // ROW_BLOCK)), max(1, -(-n_anchors // ANCHOR_BLOCK))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", filled).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)))
    anchors = rows.where(is_anchor).withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(anchor_blocks))).drop("block")

    def in_blocks(asked: DataFrame, scan: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Scans every block of rows for every block of anchors."""
        left = rows.withColumn("part", _each(anchor_blocks))
        right = asked.withColumn("block", _each(row_blocks))
        return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(scan, schema)

    near = in_blocks(anchors, _positives(rules), "anchor_id long, positive_id long, positive_score long")
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", rules.positives)
    positives = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = materialise(anchors.join(positives, "id"))
    found = in_blocks(asked, _negatives(rules), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    out = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", rules.negatives)
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
