"""Even and stable placement of rows on shards.

Each shard prefers the slots of a prime-sized table in an order of its own. The shards take
turns claiming their next free slot until the table is full, so all hold nearly equally many
slots, and when a shard leaves, few slots of the others change hands. A row's key hashes to a
slot, and the table, small and broadcast, names the shard.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, functions as F

#: Slots of the table: a prime, some hundred times the number of shards or more.
SLOTS = 65_537


def _preference(shard: str, slots: int) -> tuple[int, int]:
    """Start and step of a shard's walk through all slots."""
    digest = hashlib.sha256(shard.encode()).digest()
    start = int.from_bytes(digest[:8], "big") % slots
    return start, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard (its place in ``shards``) that owns each slot.

    ``slots`` must be prime: only then does every walk visit all slots.
    """
    if not shards or len(set(shards)) < len(shards) or slots < len(shards):
        raise ValueError("give distinct shard names, at most as many as there are slots")
    if slots < 2 or any(slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    walks = [_preference(shard, slots) for shard in shards]
    owner, turn, free = [-1] * slots, [0] * len(shards), slots
    while True:
        for number, (start, step) in enumerate(walks):
            slot = (start + turn[number] * step) % slots
            while owner[slot] >= 0:
                turn[number] += 1
                slot = (start + turn[number] * step) % slots
            owner[slot] = number
            turn[number] += 1
            free -= 1
            if not free:
                return owner


def place_on_shards(
    rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS, column: str = "shard"
) -> DataFrame:
    """The rows with the name of their shard in ``column``, which replaces one of that name.

    Placement depends only on the key, so equal keys stay together: choose a key with many
    values, such as a document id, not a source. Null keys share one slot. The table has
    ``slots`` rows, whatever the data, and is broadcast.
    """
    owners = ",".join(map(str, fill_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")))
    table = table.select(
        F.col("pos").alias("_slot"), F.get(names, F.col("col").cast("int")).alias("_shard")
    )
    slot = F.pmod(F.xxhash64(rows[key]), F.lit(slots)).cast("int")
    others = [rows[name] for name in rows.columns if name != column]
    placed = rows.join(F.broadcast(table), slot == table["_slot"])
    return placed.select(*others, table["_shard"].alias(column))


def write_shards(placed: DataFrame, path: str, column: str = "shard") -> None:
    """Write rows as Parquet, one folder per shard below ``path``, which must not exist yet.

    Rows of a shard are gathered first, so that it has few files; adaptive execution splits a
    large shard over several tasks and lets small ones share a task.
    """
    placed.hint("rebalance", column).write.partitionBy(column).parquet(path)
