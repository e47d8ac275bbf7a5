"""Finding which documents share a hash, for billions of hashes.

One row per hash would cost more in row overhead than in data. Tasks therefore pack their
hashes by hash range, and Spark shuffles one row per task part and range. A hash that many
documents of one part share leaves it once: the smallest id stands for the others, so the most
common passage adds one entry per part to the task that gathers its range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Columns between the packing and the gathering side. Entries with ``known`` set were matched
#: before the shuffle and only pass through.
PACKED = "range int, known boolean, ids binary, hashes binary, firsts binary"
#: A document id, a hash it holds, and the smallest id seen with that hash, which differs.
SHARED = "id long, hash long, first long"


def hash_ranges(spark: SparkSession) -> int:
    """Ranges to pack by: a few for each shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sorted_groups(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct entries by hash and id, with each entry's group and the groups' first entries."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    starts = np.ones(len(ids), bool)
    starts[1:] = hashes[1:] != hashes[:-1]
    fresh = starts.copy()
    fresh[1:] |= ids[1:] != ids[:-1]
    ids, hashes, starts = ids[fresh], hashes[fresh], starts[fresh]
    return ids, hashes, np.cumsum(starts) - 1, np.flatnonzero(starts)


def pack(ids: np.ndarray, hashes: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Entries of one part, ready for the shuffle. The lowest bit of a hash may carry a mark."""
    if not len(ids):
        return
    marks = hashes & np.uint64(1)
    ids, plain, group, first = _sorted_groups(ids, hashes & ~np.uint64(1))
    if marks.any():
        marked = np.unique(hashes[marks == 1] - np.uint64(1))
        spot = np.searchsorted(marked, plain[first])
        spot[spot == len(marked)] = 0
        out = plain[first] | (marked[spot] == plain[first]).astype(np.uint64)
    else:
        out = plain[first]
    later = np.ones(len(ids), bool)
    later[first] = False
    none = np.zeros(0, np.int64)
    for known, i, h, f in (
        (False, ids[first], out, none),
        (True, ids[later], plain[later], ids[first][group[later]]),
    ):
        range_of = ((h >> np.uint64(32)) % np.uint64(ranges)).astype(np.int32)
        order = np.argsort(range_of, kind="stable")
        numbers, begins = np.unique(range_of[order], return_index=True)
        i, h, f = i[order], h[order], f[order] if known else f
        bounds = [*begins.tolist(), len(i)]
        cut = lambda a: [a[s:e].tobytes() for s, e in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_pydict(
            {
                "range": pa.array(numbers, pa.int32()),
                "known": pa.array([known] * len(numbers), pa.bool_()),
                "ids": pa.array(cut(i), pa.binary()),
                "hashes": pa.array(cut(h), pa.binary()),
                "firsts": pa.array(cut(f) if known else [b""] * len(numbers), pa.binary()),
            }
        )


def _rows(ids: np.ndarray, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(ids), 100_000):
        part = slice(start, start + 100_000)
        yield pa.RecordBatch.from_pydict(
            {"id": ids[part], "hash": hashes[part].view(np.int64), "first": firsts[part]}
        )


def shared(packed: DataFrame, marked_only: bool = False) -> DataFrame:
    """Every entry whose hash another document with a smaller id holds too.

    Returns id, hash (its lowest bit cleared) and first, an id smaller than ``id`` with the same
    hash; following ``first`` leads to the smallest one. With ``marked_only``, hashes without
    any mark are left out, except those matched before the shuffle.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes = [], []
        for batch in batches:
            for known, i, h, f in zip(*(batch[name].to_pylist() for name in ("known", "ids", "hashes", "firsts"))):
                i, h = np.frombuffer(i, np.int64), np.frombuffer(h, np.uint64)
                if known:
                    yield from _rows(i, h, np.frombuffer(f, np.int64))
                else:
                    ids.append(i)
                    hashes.append(h)
        if not ids:
            return
        ids, hashes = np.concatenate(ids), np.concatenate(hashes)
        marks = hashes[(hashes & np.uint64(1)) == 1] - np.uint64(1)
        ids, plain, group, first = _sorted_groups(ids, hashes & ~np.uint64(1))
        kept = np.ones(len(ids), bool)
        kept[first] = False
        if marked_only:
            kept &= np.isin(plain, marks)
        yield from _rows(ids[kept], plain[kept], ids[first][group[kept]])

    return packed.repartition("range").mapInArrow(gather, SHARED)
