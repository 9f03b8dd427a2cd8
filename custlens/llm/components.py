"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.storage import materialize


def _priority(node: str):
    return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every linked node by its smallest node.

    ``links`` has integer columns ``a`` and ``b``, each link once or more, in
    either direction. Returns ``node`` and ``component``, one row per node; a
    table without links gives no rows. Links from a node to itself and links
    with a null end are left out.

    Each round merges every node into the neighbour (or itself) that comes
    first in a random order and keeps only links between merged groups, so
    the number of groups that still have links falls by a constant factor,
    for long chains as for stars. Groups are only ever summed up by partial
    aggregation; joins run between written tables, so that Spark can split
    the share of a node with very many links.
    """
    valid = links.select("a", "b").where("a <> b")
    edges = materialize(valid.union(valid.select("b", "a")).distinct(), "links")
    merges = []
    while not edges.isEmpty():
        first = edges.groupBy("a").agg(F.min(_priority("b")).alias("near"))
        merged = materialize(
            first.select(F.col("a").alias("node"), F.least(_priority("a"), "near")["node"].alias("into")), "merged")
        merges.append(merged)
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("to_a"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("to_b"))
        edges = materialize(
            edges.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = merges[0].select("node", F.col("into").alias("label"))
    for merged in merges[1:]:
        step = merged.select(F.col("node").alias("label"), "into")
        labels = labels.join(step, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
    labels = materialize(labels, "labels")
    smallest = materialize(labels.groupBy("label").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "label").select("node", "component")
