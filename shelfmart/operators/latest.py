"""Keeping the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the whole row that sorts first by ``order``.

    Written as ``row_number() == 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task forwards at most
    one row per key, which keeps a key holding a large share of all rows from
    landing whole in one reduce task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_first(time_column: str = "last_modified_t", tiebreak: str = "source_row_id") -> list[Column]:
    """Greatest modification time first, null lowest; ties to the greatest row id."""
    return [F.col(time_column).desc_nulls_last(), F.col(tiebreak).desc_nulls_last()]


def latest_records(clean: DataFrame) -> DataFrame:
    """The most recently modified clean record of each product code.

    Records without a row id that share the latest time are ordered by their other columns, so
    the result never depends on how the input is partitioned.
    """
    known = ["code", "last_modified_t", "source_row_id"]
    others = [F.col(c).desc_nulls_last() for c in clean.columns if c not in known]
    return latest_per_key(clean, ["code"], [*newest_first(), *others])
