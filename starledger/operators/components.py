"""Connected components of records linked directly or through shared attribute values.

Records that share a value are linked, and components are taken transitively. Instead of emitting
every pair of records within a value group (quadratic in a group's size, and fatal for a value
held by a third of all rows), each record is linked to the smallest record of the group, found by
an aggregate with map-side combining.

Components are found by contracting the links: every node hands its larger neighbours to the
smallest node it knows, then its smaller ones, until each component is a star around its smallest
node. The number of rounds grows with the logarithm of the longest chain, not with its length, so
there is no limit on rounds. Each round is written to the shared checkpoint folder, which keeps
the lineage short and survives losing an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.sources.tables import materialise


def connected_components(memberships: DataFrame) -> DataFrame:
    """`memberships` has columns `node` and `group` (both non-NULL). Returns (`node`, `label`)
    where `label` is the smallest node id of the node's component, for every node."""
    rows = materialise(memberships.select("node", "group").distinct())
    first = rows.groupBy("group").agg(F.min("node").alias("other"))
    labels = components_of_links(rows.join(first, "group").select("node", "other"))
    nodes = rows.select("node").distinct()
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def components_of_links(links: DataFrame) -> DataFrame:
    """`links` has two columns of the same type holding the ids of linked nodes. Returns (`node`,
    `label`) for every node linked to another one; `label` is the smallest id of its component.
    NULL ids and links of a node with itself are ignored."""
    a, b = (F.col(c) for c in links.columns)
    edges = materialise(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct())
    while not _all_stars(edges):
        edges = materialise(_link_smaller(_link_larger(edges)))
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("label")).distinct()
    return edges.select("node", F.col("parent").alias("label")).unionByName(roots)


def _all_stars(edges: DataFrame) -> bool:
    """True when every node has one parent and no parent has a parent."""
    ends = edges.select(F.col("node").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("parent").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    seen = ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return seen.where((F.col("below") > 1) | (F.col("below") + F.col("above") > 1)).limit(1).count() == 0


def _link_larger(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node among it and its neighbours."""
    known = edges.select(F.col("node").alias("at"), F.col("parent").alias("near")).unionByName(
        edges.select(F.col("parent").alias("at"), F.col("node").alias("near"))
    )
    lowest = known.groupBy("at").agg(F.least(F.col("at"), F.min("near")).alias("parent"))
    larger = edges.select(F.col("parent").alias("at"), "node")
    return larger.join(lowest, "at").select("node", "parent").distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("parent").alias("low"))
    handed = edges.join(lowest, "node").where(F.col("parent") != F.col("low"))
    return (
        handed.select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        .unionByName(lowest.select("node", F.col("low").alias("parent")))
        .distinct()
    )
