"""Hashes of words and of word windows, computed for many texts at once inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; working arrays take some forty times this. A longer text is
#: hashed alone.
CHUNK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C17
_INVERSE = pow(_ODD, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    found = np.ones(max(count, 1), np.uint64)
    known = 1
    while known < count:
        more = min(known, count - known)
        found[known : known + more] = found[:more] * np.uint64(pow(base, known, 1 << 64))
        known += more
    return found


class TextHasher:
    """Splits texts at ASCII white space and hashes their words and word windows to 64 bits.

    Equal words, or windows of equal words, have equal hashes in every task; others share one
    with a chance of about one in 2**60.
    """

    def __init__(self, ignore_case: bool = False):
        values = np.random.default_rng(20_000).integers(0, 2**64, 256, np.uint64)
        if ignore_case:
            values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        self._values = values
        self._space = np.zeros(256, bool)
        self._space[[0x20, *range(0x09, 0x0E)]] = True
        self._up, self._down = _powers(_ODD, 1), _powers(_INVERSE, 1)

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each run of values, which does not depend on where the run stands."""
        if len(values) > len(self._up):
            self._up, self._down = _powers(_ODD, len(values)), _powers(_INVERSE, len(values))
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._up[: len(values)], out=total[1:])
        found = (total[ends] - total[starts]) * self._down[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return found

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and where each text's words begin in them (one more at the end)."""
        texts = pc.fill_null(texts, "")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        data, offsets = data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~self._space[data]
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        cut = offsets[1:-1]
        cut = cut[inside[cut] & inside[cut + 1]]  # a text ends and the next begins without a space
        first[cut] = last[cut] = True
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        return self.runs(self._values[data], starts, ends), np.searchsorted(starts, offsets)

    def windows(self, words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words inside a text, and where each text's begin."""
        counts = np.maximum(np.diff(bounds) - size + 1, 0)
        begin = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(begin[-1]) + np.repeat(bounds[:-1] - begin[:-1], counts)
        return self.runs(words, starts, starts + size), begin


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that a part holds some ``CHUNK_BYTES`` of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(sizes)] if len(sizes) else []
        for start, end in zip(bounds, bounds[1:]):
            if end > start:
                yield batch.slice(start, end - start)
