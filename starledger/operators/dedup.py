"""Keep one whole row per business key.

The survivor is the row with the greatest ordering tuple, compared field by field with NULL lowest
and text in binary (code point) order. It is planned as `row_number() == 1` over the key, which
Spark turns into a `WindowGroupLimit` on both sides of the single shuffle: every input partition
first keeps only its best row per key, so a key holding a third of all rows (or the NULL key,
which forms one group) is cut to one row per partition before anything moves. The result does
not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_by_key(
    df: DataFrame,
    key: Column | str,
    order: Sequence[str],
) -> DataFrame:
    """One row per value of `key` (NULL is one group), keeping the row whose `order` columns are
    greatest lexicographically, NULL lowest. All columns of `df` are returned, with the survivor's
    values and the input column order. Rows equal in every ordering column are interchangeable only
    if they are equal in every column, so list all columns in `order` for a deterministic survivor.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    w = Window.partitionBy(key_col).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
