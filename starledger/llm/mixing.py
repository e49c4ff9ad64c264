"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a size. The budget is shared by weight; a source whose share exceeds
its size times the permitted number of epochs is clamped there, and the excess is shared again
until no source is above its limit. Each document is then repeated as many whole times as its
source's target holds the source, and a seeded choice of documents once more for the fraction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The order in which a source's documents get the fractional repetition is cut into slots, whose
#: sums show where the target is reached without sorting a source in one task.
SLOTS = 1 << 14
#: Documents after that point among which the last ones are chosen to fit.
FILL_ROWS = 500


def water_fill(sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float) -> list[float]:
    """Targets that share `budget` by weight, none above `max_epochs` times its size."""
    limits = [max_epochs * s for s in sizes]
    targets = [0.0] * len(sizes)
    open_ = {i for i in range(len(sizes)) if sizes[i] > 0 and weights[i] > 0}
    left = min(budget, sum(limits[i] for i in open_))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= limits[i]}
        for i in full or open_:
            targets[i] = limits[i] if full else left * weights[i] / total
        if not full:
            break
        left = max(0.0, left - sum(limits[i] for i in full))
        open_ -= full
    return targets


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def mix_sources(
    docs: DataFrame,
    weight_of: Callable[[int], float],
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of `docs`: its id, `size` in words, `source_size`, `target` (both of its
    source) and `repeats`, how often the mix holds the document. `weight_of` gets the place of a source among
    the source names in code-point order, NULL last. The mix aims at `share` of all words. Equal
    runs agree, and no document is repeated more than `max_epochs` times, rounded up."""
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 1).alias("draw"),
    ).withColumn("slot", F.shiftright("draw", 64 - SLOTS.bit_length()).cast("int"))
    # One row per source is brought to the driver: the list that a mix is configured by.
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = water_fill([r.size for r in totals], [weight_of(i) for i in range(len(totals))], share * sum(r.size for r in totals), max_epochs)
    plan = [(r.source, r.size, t, int(t // r.size) if r.size else 0, t % r.size if r.size else 0.0) for r, t in zip(totals, targets, strict=True)]
    plan = F.broadcast(spark.createDataFrame(plan, f"source {sized.schema['source'].dataType.simpleString()}, source_size long, target double, whole int, rest double"))

    def with_plan(rows: DataFrame) -> DataFrame:
        other = plan.withColumnRenamed("source", "planned")
        return rows.join(other, rows["source"].eqNullSafe(other["planned"])).drop("planned")

    by_slot = Window.partitionBy("source").orderBy("slot")
    slots = with_plan(sized.groupBy("source", "slot").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")))
    slots = slots.withColumn("after", F.sum("words").over(by_slot)).where(F.col("after") > F.col("rest"))
    slots = slots.withColumn("seen", F.sum("rows").over(by_slot) - F.col("rows"))
    cut = slots.groupBy(F.col("source").alias("s")).agg(
        F.min("slot").alias("cut"),
        F.max(F.when(F.col("seen") < FILL_ROWS, F.col("slot"))).alias("until"),
        F.min_by(F.col("rest") - F.col("after") + F.col("words"), "slot").alias("missing"),
    )
    rows = with_plan(sized).join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("s")), "left")
    last = rows.where(F.col("slot").between(F.col("cut"), F.col("until"))).groupBy("s").applyInPandas(_fill, "chosen long").distinct()
    out = rows.join(last, F.col("id") == F.col("chosen"), "left")
    extra = (F.col("size") > 0) & (F.col("chosen").isNotNull() | F.coalesce(F.col("slot") < F.col("cut"), F.lit(False)))
    return out.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + extra.cast("int")).alias("repeats"))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the documents where a source's fraction ends, in seeded order, those that still fit."""
    rows = rows.sort_values(["draw", "id"])
    left, chosen = rows["missing"].iloc[0], []
    for size in rows["size"]:
        chosen.append(0 < size <= left)
        left -= size * chosen[-1]
    return rows.loc[chosen, ["id"]].rename(columns={"id": "chosen"})
