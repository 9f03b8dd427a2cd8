"""A prefix tree of conversations: which openings many of them share.

A node is a distinct sequence of first turns (role and text); the root is the
empty one. Identical conversations collapse into one weighted sequence before
anything is summed, so a conversation with very many copies costs as much as
one. Sequences that are the beginning of another one are inner nodes; the rest
are leaves. Every other figure is a sum over the prefixes of the sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.storage import materialize

ROOT = bytes(16)

#: One row per conversation and prefix, and one more (``ends``) for its end.
#: ``before`` is the length of all texts before the prefix's last turn.
PATH = pa.schema({"conv_id": pa.int64(), "depth": pa.int64(), "node": pa.binary(), "parent": pa.binary(),
                  "before": pa.int64(), "ends": pa.bool_()})
PATH_DDL = "conv_id long, depth long, node binary, parent binary, before long, ends boolean"

ROWS = 10_000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the prefixes of sorted turns by a running hash. Only the current
    turn is held, however long a conversation is."""
    out: list[tuple] = []

    def batch() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PATH.types)], schema=PATH)
        out.clear()
        return rows

    for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
        node, depth, before = ROOT, 0, 0
        out.append((conv_id, 0, ROOT, None, 0, False))
        for _, content, length in turns:
            if content is not None:
                parent, node, depth = node, blake2b(node + content, digest_size=16).digest(), depth + 1
                out.append((conv_id, depth, node, parent, before, False))
                before += length
            if len(out) >= ROWS:
                yield batch()
        out.append((conv_id, depth, node, None, before, True))
    if out:
        yield batch()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the tree of all conversations' openings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken
    in the order of ``turn``, null first, ties in an order that depends on
    their content alone; null roles and texts count as empty. Conversations
    named only in ``conversations`` (by ``conv_id``) have no turns. Rows
    without conv_id and other columns are ignored; without conversations there
    is no node, not even the root.

    Returns the nodes and the end lists. Nodes: node (a 128-bit name), parent
    (the name of the node a turn shorter; null at the root), depth, conv_id
    (the smallest conversation that starts with it), parent_conv_id, n_convs
    (how many start with it), n_children, n_leaves (in its subtree) and
    saved_tokens: the characters of text that need not be processed again in
    its subtree if shared turns are processed once. End lists: node and
    conv_id, one row per conversation, where it ends.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("content"),
        F.length(text).cast("long").alias("length"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = materialize(
        rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
        .select("conv_id", "content", "length").mapInArrow(_paths, PATH_DDL), "conversation-paths")
    ends = paths.where("ends").select("node", "conv_id", F.col("before").alias("total"))
    steps = paths.where("not ends").drop("ends")

    # Collapse identical conversations; those that no other one continues are leaves.
    sequences = materialize(ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("total").alias("total")), "sequences")
    inner = steps.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.drop("node").join(leaves, "conv_id", "left")
    steps = materialize(steps.join(weighted, "conv_id"), "weighted-prefixes")

    # A node belongs to its smallest conversation, so each owns the later part
    # of its path. Its texts from there on are those processed once.
    owned = (steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("before").alias("before"))
             .groupBy("conv_id").agg(F.min("before").alias("owned_from")))
    once = F.col("total") - F.greatest("before", F.coalesce("owned_from", "total"))
    nodes = materialize(steps.join(owned, "conv_id", "left").groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before")) - once).alias("saved_tokens")), "prefix-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A node with very many children is one row on the right; Spark splits the left.
    return (nodes.join(children, "node", "left").join(parents, "parent", "left")
            .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"),
            ends.select("node", "conv_id"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for node, rows in groupby(_rows(batches), itemgetter(0)):
        digest, comma = sha256(), b""
        for _, conv_id in rows:
            digest.update(b"%s%d" % (comma, conv_id))
            comma = b","
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_list_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each end list (its conv_ids in order, joined by commas),
    to compare the trees of two deliveries without moving the lists.

    Lists are read in sorted order, so a very long one is never held whole.
    Returns node and ends_sha256 for the nodes where conversations end."""
    return (ends.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))
