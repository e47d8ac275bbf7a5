"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

A table's hash joins several random projections of the unit vector, each cut into steps of one
width. Vectors that share a bucket in any table are compared by their exact cosine. Equal
vectors are compared once for all, and a large bucket is split into blocks whose pairs are
spread over tasks, so nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from shelfmart.llm.components import connected_components
from shelfmart.session import materialize_table

#: With these, two vectors of cosine 0.9 share a bucket in some table with probability 0.99, and
#: unrelated ones share a given bucket once in 300 pairs. More projections suit more vectors.
TABLES, PROJECTIONS, WIDTH = 20, 8, 2.0
#: Vectors of a bucket that one comparison takes from either side.
BLOCK = 1024


def is_usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _flat_lists(column: pa.ChunkedArray | pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and where each list starts; the end comes last."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def _bucket_keys(tables: int, projections: int, width: float, seed: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, starts = _flat_lists(batch["vector"])
            sizes = np.diff(starts)
            found = np.zeros((len(sizes), tables), np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                random = np.random.default_rng([seed, size])
                directions = random.standard_normal((size, tables * projections))
                shifts = random.uniform(0, width, tables * projections)
                units = _units(values[starts[rows][:, None] + np.arange(size)])
                steps = np.floor((units @ directions + shifts) / width).astype(np.int64)
                mixers = random.integers(1, 2**62, projections) * 2 + 1
                with np.errstate(over="ignore"):
                    found[rows] = (steps.reshape(len(rows), tables, projections) * mixers).sum(axis=2) + size
            flat = pa.array(found.ravel(), pa.int64())
            offsets = pa.array(np.arange(len(sizes) + 1) * tables, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], batch["vector"], pa.ListArray.from_arrays(offsets, flat)],
                names=["id", "copies", "vector", "buckets"],
            )

    return keys


def _new_links(
    vectors: np.ndarray, buckets: np.ndarray, table: int, across: np.ndarray | None, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs, in both directions, that are similar enough and share no bucket of an earlier table.

    ``across`` tells the two blocks of a comparison apart; pairs inside a block then don't count.
    """
    units = _units(vectors)
    linked = units @ units.T >= cosine
    if across is not None:
        linked &= across[:, None] != across[None, :]
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    for earlier in range(table):
        if not len(a):
            break
        fresh = buckets[a, earlier] != buckets[b, earlier]
        a, b = a[fresh], b[fresh]
    return a, b


def _smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    label = ids.copy()
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        if (lower == label).all():
            return label
        label = lower


def _links(cosine: float):
    group = ["table", "bucket", "low", "high"]

    def compared(rows: pa.Table, bounds: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids with their new links and smallest linked id, for each group between two bounds."""
        ids, copies, first, table, low, high = (
            rows[name].to_numpy() for name in ("id", "copies", "first", "table", "low", "high")
        )
        values, starts = _flat_lists(rows["vector"])
        buckets = _flat_lists(rows["buckets"])[0].reshape(len(ids), -1)
        for start, end in zip(bounds, bounds[1:]):
            sizes = np.diff(starts[start : end + 1])
            if end - start < 2 or (sizes != sizes[0]).any():  # different sizes met by chance
                continue
            part = slice(start, end)
            vectors = values[starts[start] : starts[end]].reshape(end - start, -1)
            across = first[part] if low[start] != high[start] else None
            a, b = _new_links(vectors, buckets[part], table[start], across, cosine)
            if len(a):
                links = np.bincount(a, copies[part][b], end - start).astype(np.int64)
                kept = links > 0
                yield ids[part][kept], links[kept], _smallest_reachable(ids[part], a, b)[kept]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may go on in the next batch."""
        held = None
        for batch in _with_end(batches):
            rows = held
            if batch is not None:
                part = pa.Table.from_batches([batch])
                rows = part if held is None else pa.concat_tables([held, part])
            if rows is None:
                return
            changes = np.zeros(rows.num_rows - 1, bool)
            for name in group:
                values = rows[name].to_numpy()
                changes |= values[1:] != values[:-1]
            bounds = [0, *(np.flatnonzero(changes) + 1).tolist()]
            if batch is None:
                bounds.append(rows.num_rows)
            if found := list(compared(rows, bounds)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found)], names=["id", "links", "linked_to"]
                )
            held = rows.slice(bounds[-1])

    return links


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def near_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.9,
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    width: float = WIDTH,
    seed: int = 7,
) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding): n_links and component_id.

    ``n_links`` counts the other rows found with a cosine of at least ``cosine``, and
    ``component_id`` is the smallest vec_id reachable by links, itself included. No link below
    the threshold is reported; of those at it, a share of about 0.99 is found, and of closer
    ones nearly all. Vectors without a direction and vectors of different sizes never link.
    Rows that repeat a vec_id count as several vectors.
    """
    usable = embeddings.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    classes = usable.groupBy(F.col("embedding").alias("vector")).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    hashed = materialize_table(
        classes.select("id", "copies", "vector").mapInArrow(
            _bucket_keys(tables, projections, width, seed),
            f"id long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, buckets array<long>",
        )
    )
    places = hashed.select("id", F.posexplode("buckets").alias("table", "bucket"))
    sizes = places.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    pairs = (
        places.join(sizes, ["table", "bucket"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id",
            "table",
            "bucket",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") <= F.col("other")).alias("first"),
        )
    )
    group = ["table", "bucket", "low", "high"]
    links = materialize_table(
        pairs.join(hashed, "id")
        .repartition(*group)
        .sortWithinPartitions(*group)
        .mapInArrow(_links(cosine), "id long, links long, linked_to long")
    )
    components = connected_components(links.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    summary = (
        classes.join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("vector").alias("embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = usable.join(summary, "embedding").select("vec_id", "n_links", "component_id")
    alone = embeddings.where(~(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()))
    return linked.unionByName(
        alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    )
