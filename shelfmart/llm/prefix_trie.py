"""The tree of shared beginnings of conversations, with totals of every subtree.

Conversations that start with the same turns share a node of the tree. A node's depth is the
number of its turns, and its text beyond the first conversation is what a cache of prefixes
would save. Totals of subtrees come from contracting the tree in parallel: rounds of joins
alternately remove all leaves, adding their totals to their parents (rake), and cut nodes with
a single child out of their chains (compress). Going back through the rounds then gives each
cut node its total from its child's. The number of rounds grows with the logarithm of the
tree's size, whatever its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfmart.session import materialize_table

#: Parents with more than this share of all nodes as children are looked up by broadcast; there
#: cannot be more of them than one divided by the share.
HOT_SHARE = 0.001


class PrefixTrie(NamedTuple):
    """``nodes``: one row per beginning; ``ends``: node and conv_id of every whole conversation."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All beginnings of every conversation, the empty one included.

    ``node`` and ``parent`` stand for the same turns in whatever conversation, ``size`` counts
    the code points of the last turn, ``last`` marks the whole conversation.
    """
    start = conversations.select("conv_id").distinct().withColumn("is_turn", F.lit(False))
    said = turns.select(
        "conv_id",
        F.lit(True).alias("is_turn"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("is_turn", "turn", "role", "text")
    # A turn is hashed with its place, so the same set of hashes means the same sequence.
    hashes = [
        F.when(F.col("is_turn"), F.xxhash64(F.lit(lane), "depth", "role", "text")).otherwise(0).alias(lane)
        for lane in "ab"
    ]
    placed = (
        said.unionByName(start, allowMissingColumns=True)
        .where("conv_id is not null")
        .withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
        .select("*", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"), *hashes)
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    node = F.struct(*[F.bit_xor(lane).over(so_far).alias(lane) for lane in "ab"])
    return placed.withColumn("node", node).select(
        "conv_id",
        "depth",
        "node",
        F.lag("node").over(order).alias("parent"),
        "size",
        F.lead("depth").over(order).isNull().alias("last"),
    )


def _with_children(nodes: DataFrame) -> DataFrame:
    """Nodes with ``n_children``; a parent of very many costs one row per task."""
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node"))
    counted = nodes.join(children.agg(F.count("*").alias("n_children")), "node", "left")
    return counted.withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the totals of ``values`` (longs) over the node and all its descendants.

    ``nodes`` has node, parent (null for a root), n_children and the values, and forms trees.
    """
    raised = [f"{value}_above" for value in values]  # what a child adds for nodes cut out above it
    live = nodes.select("node", "parent", "n_children", *values, *[F.lit(0).cast("long").alias(r) for r in raised])
    finished, cuts = [], []

    def plus(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(b, F.lit(0))

    while not live.isEmpty():
        leaf = F.col("n_children") == 0
        finished.append(live.where(leaf).select("node", *values))
        given = (
            live.where(leaf & F.col("parent").isNotNull())
            .groupBy(F.col("parent").alias("node"))
            .agg(F.count("*").alias("gone"), *[F.sum(F.col(v) + F.col(r)).alias(f"{v}_given") for v, r in zip(values, raised)])
        )
        live = materialize_table(
            live.where(~leaf)
            .join(given, "node", "left")
            .select(
                "node",
                "parent",
                (F.col("n_children") - F.coalesce("gone", F.lit(0))).alias("n_children"),
                *[plus(v, f"{v}_given").alias(v) for v in values],
                *raised,
            )
        )
        # A node is cut when it precedes both neighbours in a random order, so no two in a row are.
        only_child = (
            live.where("parent is not null")
            .groupBy(F.col("parent").alias("node"))
            .agg(
                F.count("*").alias("n"),
                F.struct(F.max("node.a").alias("a"), F.max("node.b").alias("b")).alias("child"),
                *[F.max(r).alias(f"{r}_child") for r in raised],
            )
            .where("n = 1")
            .drop("n")
        )
        rank = {name: F.xxhash64(F.lit(len(cuts)), name) for name in ("node", "child", "parent")}
        cut = materialize_table(
            live.where("n_children = 1 and parent is not null")
            .join(only_child, "node")
            .where((rank["node"] < rank["child"]) & (rank["node"] < rank["parent"]))
        )
        cuts.append(cut.select("node", "child", *[(F.col(v) + F.col(f"{r}_child")).alias(v) for v, r in zip(values, raised)]))
        moved = cut.select(
            F.col("child").alias("node"),
            F.col("parent").alias("new_parent"),
            *[(F.col(v) + F.col(r)).alias(f"{r}_more") for v, r in zip(values, raised)],
        )
        live = materialize_table(
            live.join(cut.select("node"), "node", "left_anti")
            .join(moved, "node", "left")
            .select(
                "node",
                F.coalesce("new_parent", "parent").alias("parent"),
                "n_children",
                *values,
                *[plus(r, f"{r}_more").alias(r) for r in raised],
            )
        )
    for cut in reversed(cuts):
        known = reduce(DataFrame.unionByName, finished)
        below = known.select(F.col("node").alias("child"), *[F.col(v).alias(f"{v}_below") for v in values])
        totals = cut.join(below, "child").select("node", *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values])
        finished.append(materialize_table(totals))
    return reduce(DataFrame.unionByName, finished) if finished else live.select("node", *values)


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Nodes with ``parent_conv_id``; parents of very many nodes are broadcast, not shuffled."""
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    hot = parents.where(F.col("n_children") > HOT_SHARE * nodes.count()).drop("n_children")
    below = nodes.where("parent is not null")
    return (
        below.join(F.broadcast(hot), "parent")
        .unionByName(below.join(F.broadcast(hot.select("parent")), "parent", "left_anti").join(parents.drop("n_children"), "parent"))
        .unionByName(nodes.where("parent is null"), allowMissingColumns=True)
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> PrefixTrie:
    """The tree of all distinct beginnings of conversations, from the one without turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has every conv_id, also of
    those without turns. Turns stand in the order of ``turn`` (null first), equal ones by role
    and text; repeated rows stay. Null roles and texts count as empty, rows without a conv_id
    belong to no conversation. Returns per node: node (its key), conv_id (smallest member),
    depth, parent_conv_id (of its parent; null for the root), n_convs (conversations that start
    with it), n_children, n_leaves (nodes without children in its subtree) and saved (code
    points that its subtree repeats: those of each node's last turn for every member but one).
    """
    members = materialize_table(_prefixes(turns, conversations))
    nodes = members.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    nodes = materialize_table(_with_children(materialize_table(nodes)))
    totals = subtree_totals(
        nodes.select(
            "node",
            "parent",
            "n_children",
            (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        ),
        ["n_leaves", "saved"],
    )
    found = _with_parent_ids(nodes).join(totals, "node")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    return PrefixTrie(found.select(columns), members.where("last").select("node", "conv_id"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node as one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch[lane].to_numpy() for lane in "ab")
        begin = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        offsets = pa.array(np.append(begin, len(a)), pa.int32())
        ids = pa.ListArray.from_arrays(offsets, pc.cast(batch["conv_id"], pa.string()))
        yield pa.RecordBatch.from_pydict(
            {"a": a[begin], "b": b[begin], "first": batch["conv_id"].to_numpy()[begin], "ids": pc.binary_join(ids, ",")}
        )


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, which come in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["ids"].to_pylist()):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "sha256"])


def member_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its conversation ids, ascending and joined by commas.

    Ids are spread by node and id and joined to texts in parallel, so that the one task that
    must read a node's ids in order gets few rows and holds one of them at a time.
    """
    pieces = (
        ends.select("node.a", "node.b", "conv_id")
        .repartitionByRange("a", "b", "conv_id")
        .sortWithinPartitions("a", "b", "conv_id")
        .mapInArrow(_join_ids, "a long, b long, first long, ids string")
    )
    return (
        pieces.repartition("a", "b")
        .sortWithinPartitions("a", "b", "first")
        .mapInArrow(_digest_pieces, "a long, b long, sha256 string")
        .select(F.struct("a", "b").alias("node"), "sha256")
    )
