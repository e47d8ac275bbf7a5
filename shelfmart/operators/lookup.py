"""Surrogate-id lookups from a fact-like table into a dimension.

A lookup is one left join without a hint. Spark broadcasts a dimension whose size in bytes is
below its threshold and shuffles a larger one. In the shuffled form, adaptive execution splits
the tasks that a frequent key, or a large share of null keys, would overload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_ids(df: DataFrame, dim: DataFrame, key: str, dim_key: str, id_column: str) -> DataFrame:
    """Add ``id_column`` to ``df``: the id of the ``dim`` row whose ``dim_key`` equals ``key``.

    Null or unmatched keys give a null id; there is no "unknown" member.
    ``dim`` must be unique on ``dim_key``, so the row count of ``df`` is kept.
    """
    right = dim.select(F.col(dim_key).alias("_lookup_key"), F.col(id_column))
    return df.join(right, F.col(key) == F.col("_lookup_key"), "left").drop("_lookup_key")
