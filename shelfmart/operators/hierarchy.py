"""A hierarchy learnt from ordered lists: parents, cycles and ancestors as joins over the nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.latest import latest_per_key
from shelfmart.session import materialize_table


def usual_parents(steps: DataFrame) -> DataFrame:
    """(node, parent) from one row per list and node, with the node before it or null.

    The parent is the predecessor in most lists. Having none competes too and wins ties; other
    ties go to the smallest name.
    """
    counts = steps.groupBy("node", F.col("before").alias("parent")).agg(F.count(F.lit(1)).alias("lists"))
    return latest_per_key(counts, ["node"], [F.col("lists").desc(), F.col("parent").asc_nulls_first()]).drop("lists")


def without_cycles(parents: DataFrame) -> DataFrame:
    """(node, parent) where the heaviest node of each cycle has lost its parent.

    ``parents`` has node, parent and weight; of equally heavy nodes the smallest name counts.
    Every node jumps to its parent, then twice as far in each round, and keeps the heaviest node
    that it passed. Chains that end drop out; after more steps than there are nodes, all others
    have gone round their cycle.
    """
    order = F.struct((-F.col("weight")).alias("weight"), "node")
    ahead = materialize_table(parents.where("parent is not null").select("node", F.col("parent").alias("up"), order.alias("best")))
    for _ in range(parents.count().bit_length()):
        if ahead.isEmpty():
            break
        further = ahead.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("best").alias("other"))
        ahead = materialize_table(
            ahead.join(further, "up").select("node", F.col("next").alias("up"), F.least("best", "other").alias("best"))
        )
    on_cycle = ahead.select(F.col("up").alias("node")).distinct()
    cut = ahead.join(on_cycle, "node").where("best.node = node").select("node", F.lit(True).alias("cut"))
    return parents.join(cut, "node", "left").select("node", F.when(F.col("cut").isNull(), F.col("parent")).alias("parent"))


def ancestors(parents: DataFrame) -> DataFrame:
    """(node, ancestor, distance) for every node, itself included at distance 0.

    ``parents`` has node and parent, null for a root, and no cycles. Each round doubles the
    distance covered.
    """
    self = parents.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("distance"))
    direct = parents.where("parent is not null").select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance"))
    known, reach = materialize_table(self.unionByName(direct)), 1
    while not known.where(F.col("distance") == reach).isEmpty():
        onwards = known.where("distance > 0").select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("distance").alias("more")
        )
        further = known.where(F.col("distance") == reach).join(onwards, "ancestor")
        further = further.select("node", F.col("next").alias("ancestor"), (F.col("distance") + F.col("more")).alias("distance"))
        known, reach = materialize_table(known.unionByName(further)), 2 * reach
    return known
