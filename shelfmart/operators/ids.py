"""Dense surrogate ids computed in Spark, without a single-partition window.

A global ``row_number()`` would move every row into one task. Instead the
rows are range-partitioned and sorted by the natural key, each row takes its
partition number and position from ``monotonically_increasing_id`` (partition
index in the upper 31 bits, position in the lower 33), and the result is
written once to the shared checkpoint folder, so that the sampled range
boundaries cannot change between evaluations. Per-partition row counts, one
row per partition and therefore of known size, are summed into offsets and
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.session import materialize_table

_POSITION_BITS = 33


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_column: str,
    start: int | Column = 1,
) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ``order``.

    ``df`` must be unique on the ordering columns for the ids to be
    reproducible. ``start`` may be a literal or a scalar column expression.
    The id column comes first in the output.
    """
    sort = _order_columns(order)
    tagged = materialize_table(
        df.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_row_tag", F.monotonically_increasing_id())
    )
    partition = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    position = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = tagged.groupBy(partition.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a global window over it is small by construction.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.withColumn("_part", partition).join(F.broadcast(offsets), "_part")
    ids = (F.col("_offset") + position + start_col).cast("bigint").alias(id_column)
    return numbered.select(ids, *[F.col(c) for c in df.columns])


def max_id(df: DataFrame, id_column: str) -> int:
    """Greatest id of an existing table, 0 when it is empty.

    Only the scalar aggregate reaches the Spark driver.
    """
    value = df.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0
