"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfmart.session import materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from ``edges`` (a, b).

    In every round each node joins its smallest neighbour, unless it is smaller itself, and the
    edges move along. A star vanishes in one round and long chains shrink by a constant factor
    or more. All steps are aggregations and joins, which split a node with very many edges;
    each round is written to the shared checkpoint folder. Edges with a null end, repeated
    edges and those from a node to itself change nothing; nodes without an edge are not listed.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return materialize_table(pairs.distinct())

    edges, labels = tidy(edges), None
    while labels is None or not edges.isEmpty():
        ends = edges.select(F.col("b").alias("node"), F.col("a").alias("next"))
        ends = ends.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("next")))
        step = materialize_table(ends.groupBy("node").agg(F.min("next").alias("next")))
        if labels is None:
            labels = step.select("node", F.col("next").alias("component"))
        else:
            onwards = step.select(F.col("node").alias("component"), "next")
            labels = labels.join(onwards, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            )
        moved = edges.join(step.select(F.col("node").alias("a"), F.col("next").alias("to_a")), "a")
        moved = moved.join(step.select(F.col("node").alias("b"), F.col("next").alias("to_b")), "b")
        edges = tidy(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    return labels
