"""Fuzzy line deduplication by MinHash, in DataFrame functions alone.

A line is a set of shingles: the bytes from each of its places on, so that no part of a line goes
unread, also where it has no spaces. Equal lines are counted as one by an aggregate that also takes the MinHashes, the
smallest shingle hash under several seeded orders. Lines that agree in a band of them are candidates.

A bucket of candidates never becomes a list of all its pairs. First each line is compared, on the
full sets, with the first line of its bucket and with the one before it, in an order that differs
between bands, which joins most groups of copies. Buckets that still hold several components
are then compared in full, in blocks of bounded size; only similar pairs leave a block.
Similar lines are linked, and each connected component keeps its first line in the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.components import components_of_links
from starledger.sources.tables import materialise

SHINGLE_BYTES = 12
PERCENT = 80
#: A pair at the required similarity shares a band with a probability of 98.6%, one of 0.9 with 99.96%.
BANDS, BAND_ROWS = 6, 3
#: Bounds of a block of lines that are all compared with each other or with those of another block.
BLOCK_ROWS, BLOCK_SHINGLES = 500, 1 << 20
#: MinHashes that two lines of a bucket must share to be compared. A pair at the required similarity
#: has three of them in common already, and fewer than this in all with a probability of 0.08%.
LEAST_SHARED = 10


def _places(data: Column) -> Column:
    """Where the shingles of a line start. A short line is one shingle."""
    return F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length(data) - (SHINGLE_BYTES - 1)))


def _shingle(data: Column, place: Column) -> Column:
    return F.xxhash64(F.substring(data, place, F.lit(SHINGLE_BYTES)))


def line_shingles(line: Column) -> Column:
    """Hashes of the different shingles of a line."""
    # The outer transform holds the bytes, which would otherwise be copied for each shingle.
    held = F.transform(F.array(line.cast("binary")), lambda data: F.transform(_places(data), lambda place: _shingle(data, place)))
    return F.array_distinct(held[0])


def _orders() -> list[int]:
    """Seeds that differ in their high bits, one for each MinHash."""
    step = 0x9E3779B97F4A7C15
    return [((i + 1) * step & (2**64 - 1)) - 2**63 for i in range(BANDS * BAND_ROWS)]


def similar(one: str, two: str) -> Column:
    """Whether two columns of different shingles are similar enough."""
    sizes, larger = F.size(one) + F.size(two), F.greatest(F.size(one), F.size(two))
    # The common share of both sizes is compared, so that the intersection is named, and made, once.
    near_in_size = 100 * (sizes - larger) >= PERCENT * larger
    return near_in_size & (F.size(F.array_intersect(one, two)) * (100 + PERCENT) >= PERCENT * sizes)


def _packed(hashes: list[str]) -> list[Column]:
    """The last byte of each MinHash, those of two bands in a 64-bit integer."""
    last = [F.col(h).bitwiseAND(F.lit(255)) for h in hashes]
    step = 2 * BAND_ROWS
    return [reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(h, 8 * i) for i, h in enumerate(last[at : at + step])]) for at in range(0, len(last), step)]


def _shared(one: str, two: str, n: int) -> Column:
    """In how many MinHashes two lines agree, going by their last bytes."""

    def different(at: int) -> Column:
        bits = F.col(f"{one}{at}").bitwiseXOR(F.col(f"{two}{at}"))
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    return F.lit(BANDS * BAND_ROWS) - reduce(lambda a, b: a + b, [different(at) for at in range(n)])


def bucket_members(lines: DataFrame) -> DataFrame:
    """Lines (`key`, with their number of `shingles` and `packed` MinHashes) that agree with others in a band of MinHashes, one
    row for each such `bucket`, with the `first` line of the bucket and the one `before`."""
    data = lines.select("key", F.col("line").cast("binary").alias("data"))
    shingles = data.select("key", "data", F.explode(_places(F.col("data"))).alias("place")).select("key", "place", _shingle(F.col("data"), F.col("place")).alias("hash"))
    smallest = [F.min(F.col("hash").bitwiseXOR(F.lit(seed))).alias(f"m{i}") for i, seed in enumerate(_orders())]
    bands = [F.xxhash64(F.lit(b), *[f"m{b * BAND_ROWS + r}" for r in range(BAND_ROWS)]) for b in range(BANDS)]
    packed = [h.alias(f"packed{i}") for i, h in enumerate(_packed([f"m{i}" for i in range(BANDS * BAND_ROWS)]))]
    rows = shingles.groupBy("key").agg(F.max("place").alias("shingles"), *smallest).select("key", "shingles", *packed, F.explode(F.array(*bands)).alias("bucket"))
    in_bucket = Window.partitionBy("bucket").orderBy(F.col("key").bitwiseXOR(F.col("bucket")))
    near = {"before": F.lag("key").over(in_bucket), "after": F.lead("key").over(in_bucket), "first": F.first("key").over(in_bucket)}
    return rows.withColumns(near).where("before is not null or after is not null").drop("after")


def _first_links(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Similar pairs among each line, the first of its bucket and the one before it."""
    pairs = members.where("before is not null").select("key", F.explode(F.array_distinct(F.array("before", "first"))).alias("other"))
    pairs = pairs.select(F.greatest("key", "other").alias("a"), F.least("key", "other").alias("b")).distinct()
    both = pairs.join(lines.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a").join(
        lines.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b"
    )
    sets = both.select("a", "b", *[line_shingles(F.col(f"line_{end}")).alias(f"set_{end}") for end in "ab"])
    return sets.where(similar("set_a", "set_b")).select("a", "b")


def _links_between(labels: DataFrame, members: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of labels of different components with similar lines in one bucket."""
    rest = members.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    size = F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("shingles") / BLOCK_SHINGLES)
    apart = rest.groupBy("bucket").agg(F.ceil(size).cast("int").alias("parts"), F.count(F.lit(1)).alias("rows"), F.min("label").alias("least"), F.max("label").alias("most"))
    rest = rest.join(apart.where("rows > 2 and least != most").select("bucket", "parts"), "bucket").join(lines, "key")
    rest = rest.withColumn("part", F.pmod(F.hash("key"), "parts"))
    packed = [c for c in members.columns if c.startswith("packed")]

    def side(end: str, low: Column, high: Column) -> DataFrame:
        # The lines are dealt out as text, since their shingles take several times the space.
        dealt = rest.select("bucket", low.alias("low"), high.alias("high"), "key", "label", *packed, "line").repartition("bucket", "low", "high")
        return dealt.select("bucket", "low", "high", *[F.col(c).alias(f"{c}_{end}") for c in ("key", "label")], *[F.col(c).alias(f"{end}{i}") for i, c in enumerate(packed)], line_shingles(F.col("line")).alias(f"set_{end}"))

    part = F.col("part")
    one = side("a", part, F.explode(F.sequence(part, F.col("parts") - 1)))
    two = side("b", F.explode(F.sequence(F.lit(0), part)), part)
    worth = F.expr("label_a != label_b and (low < high or key_a < key_b)") & (_shared("a", "b", len(packed)) >= LEAST_SHARED)
    pairs = one.hint("merge").join(two, ["bucket", "low", "high"]).where(worth & similar("set_a", "set_b"))
    return pairs.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct()


def repeated_lines(lines: DataFrame) -> DataFrame:
    """`lines` has `line` and its 64-bit hash `key`. Returns (`key`, `label`) for every line that is
    similar to another, different one; equal labels mean one component."""
    members = materialise(bucket_members(lines))
    found = materialise(lines.join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("line").alias("line")))
    links = materialise(_first_links(members, found))
    more = _links_between(components_of_links(links), members, found)
    return components_of_links(links.unionByName(more)).select(F.col("node").alias("key"), "label")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with all columns, each text without the lines that are equal or similar to an earlier
    line of the corpus (by id, then place), and with `n_lines` and `n_removed`. Lines end at line
    feeds. Lines of white space alone stay, NULL stays NULL, and no row is dropped. Rows that
    repeat an id lose the same lines."""
    text = F.col(text_col)
    every = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text, "\n")).alias("at", "line")).where(F.col("line").rlike(r"\S"))
    every = every.withColumn("key", F.xxhash64("line"))
    labels = repeated_lines(every.select("key", "line"))
    places = every.select("id", "at", "key").join(labels, "key", "left").select("id", "at", F.coalesce("label", "key").alias("label"))
    place = F.struct("id", "at")
    first = places.groupBy("label").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = places.join(first, "label").where(place != F.col("first"))
    removed = later.groupBy("id").agg(F.collect_set("at").alias("removed"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id")).join(removed, "id", "left")
    rows = whole.select("doc", F.split(F.col("doc")[text_col], "\n").alias("lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("gone"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    new = F.when(F.size("gone") == 0, F.col("doc")[text_col]).otherwise(F.array_join(F.transform(stay, lambda at: F.col("lines")[at]), "\n"))
    counts = {"n_lines": F.greatest(F.size("lines"), F.lit(0)), "n_removed": F.size("gone")}
    return rows.select(*[(new if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns], *[v.alias(k) for k, v in counts.items()])
