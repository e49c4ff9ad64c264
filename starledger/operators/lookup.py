"""Left lookup joins with a checked broadcast and hot-key splitting.

A lookup table is broadcast only when Catalyst's size estimate for it (an upper bound without
column statistics, since filters and aggregates do not shrink it) is below a limit. Otherwise the
join shuffles on the key, and keys known to be hot on the probe side are split off: their few
lookup rows (at most one per hot key, so the broadcast is bounded by the number of hot keys) are
broadcast to the hot rows, while the remaining rows take the shuffle join. Adaptive execution's
skew-join splitting covers hot keys nobody listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalyst's estimates come from file sizes (compressed), so the limit is kept well below what an
# executor could hold; adaptive execution still turns a shuffle join into a broadcast when the
# measured shuffle output turns out small.
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
# What a row in memory takes besides its values.
_ROW_BYTES = 32


def estimated_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame's optimized plan, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def fits_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT, size_bound: int | None = None) -> bool:
    """True when the lookup's size bound (given, or Catalyst's estimate) is within `limit`."""
    size = size_bound if size_bound is not None else estimated_size_bytes(df)
    return size is not None and size <= limit


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """`df`, marked for broadcast if its measured size is within `limit`. Then a join with it doesn't move the other
    table. Materialise `df` first: it is read to be measured, and Catalyst takes a few rows chosen from a large table for large."""
    text = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    size = df.agg(F.sum(sum(text, F.lit(_ROW_BYTES)))).first()[0]
    return F.broadcast(df) if fits_broadcast(df, limit, int(size or 0)) else df


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys carrying at least `min_share` of all rows. At most 1/min_share keys can qualify, so
    the result is bounded whatever the data. One aggregate with map-side combining."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    total = df.count()
    if total == 0:
        return []
    floor = max(1, int(total * min_share))
    return [r[0] for r in counts.where(F.col("count") >= floor).select(key).collect()]


def left_lookup(
    probe: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    hot_keys: Sequence | None = None,
    size_bound: int | None = None,
) -> DataFrame:
    """Left equi-join of `probe` to `lookup`, whose key must be unique, so each probe row yields
    exactly one output row. NULL keys never match. The join strategy depends on the checked size
    of `lookup` (`size_bound` when the caller knows a tighter bound than Catalyst's estimate) and
    on `hot_keys` (values of a single-column key)."""
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup, broadcast_limit, size_bound):
        return probe.join(F.broadcast(lookup), keys, "left")
    if not hot_keys or len(keys) != 1:
        return probe.join(lookup, keys, "left")
    k = keys[0]
    hot = F.col(k).isin(list(hot_keys))
    hot_rows = probe.where(hot).join(F.broadcast(lookup.where(hot)), keys, "left")
    cold_rows = probe.where(~hot | F.col(k).isNull()).join(lookup.where(~hot), keys, "left")
    return cold_rows.unionByName(hot_rows)
