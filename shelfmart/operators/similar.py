"""Pairs of keys that differ in a character or two, without comparing all pairs.

A key cut into two parts more than the allowed number of changes keeps at least two parts
untouched. So every two parts of each key are indexed together, and every key that is as long or
longer looks up the same parts in itself, at the places to which the changes around them can have
moved them. Two parts hold half of a key or more, so an ending that many keys share does not bring
them together. Only pairs with two equal parts are compared character by character.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter keys are left out.
SHORTEST = 3
#: Keys of this length or more may differ in two characters, shorter ones in one.
TWO_CHANGES_FROM = 6


def _changes(length: Column) -> Column:
    """Changes allowed for a pair whose shorter key has this length."""
    return F.when(length >= TWO_CHANGES_FROM, 2).otherwise(1)


def _moves(changes: int) -> list[tuple[int, ...]]:
    """Where two untouched parts can stand in a key that is as long or longer.

    Each is (changes, longer, one, move_one, two, move_two): the other key has ``longer``
    characters more, and the parts ``one`` and ``two`` stand so many places further right in it.
    A character inserted between two parts counts as a change of the right one, so parts move
    only by changes in the parts before them.
    """
    last, found = changes + 1, []
    for one, two in combinations(range(last + 1), 2):
        for longer, a, b in product(range(changes + 1), range(-changes, changes + 1), range(-changes, changes + 1)):
            steps = [(a, one), (b - a, two - one - 1), (longer - b, last - two)]
            if sum(abs(step) for step, _ in steps) <= changes and all(parts or not step for step, parts in steps):
                found.append((changes, longer, one, a, two, b))
    return found


def _exploded(moves: list[tuple[int, ...]]) -> Column:
    names = ["changes", "longer", "one", "move_one", "two", "move_two"]
    return F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, move)]) for move in moves]))


def _block() -> Column:
    """A hash of two parts of ``key``, cut as in a key of ``cut_length`` characters and then moved."""
    texts = []
    for name in ("one", "two"):
        start, end = (
            F.floor((F.col(f"move.{name}") + i) * F.col("cut_length") / (F.col("move.changes") + 2)).cast("int")
            for i in (0, 1)
        )
        texts.append(F.substring("key", start + F.col(f"move.move_{name}") + 1, end - start))
    return F.xxhash64("cut_length", "move.one", "move.two", *texts)


def similar_keys(keys: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b, distance) of different values of ``column`` at a small edit distance.

    ``distance`` counts the characters to insert, delete or replace: 1, or 2 when both keys have
    ``TWO_CHANGES_FROM`` characters. Each pair comes once, a being the shorter key, or the
    smaller one of equal length. Nulls and keys under ``SHORTEST`` characters have no pairs.
    """
    words = keys.select(F.col(column).alias("key")).distinct().withColumn("length", F.length("key"))
    words = words.where(F.col("length") >= SHORTEST)
    moves = _moves(1) + _moves(2)
    unmoved = [m for m in moves if m[1] == m[3] == m[5] == 0]

    def blocks(places: list[tuple[int, ...]], name: str) -> DataFrame:
        placed = words.withColumn("move", _exploded(places)).withColumn("cut_length", F.col("length") - F.col("move.longer"))
        placed = placed.where((F.col("cut_length") >= SHORTEST) & (F.col("move.changes") == _changes(F.col("cut_length"))))
        return placed.select(F.col("key").alias(name), _block().alias("block"))

    # Both sides have many rows per key, which Spark does not foresee: it would broadcast one.
    pairs = blocks(unmoved, "a").hint("merge").join(blocks(moves, "b"), "block").drop("block")
    longer = (F.length("b") > F.length("a")) | ((F.length("b") == F.length("a")) & (F.col("a") < F.col("b")))
    pairs = pairs.where(longer).withColumn("distance", F.levenshtein("a", "b", 2))
    return pairs.where(F.col("distance").between(1, _changes(F.length("a")))).distinct()
