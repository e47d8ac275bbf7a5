"""Passages that repeat word for word across documents.

Texts are cut into non-overlapping reference blocks of a few words, and every rolling window of
that size in all documents is probed against them. A long repeat holds several whole blocks in
a row, so of each such row only the one with the smallest hash is indexed and probed; the same
words give the same choice wherever they stand, so no repeat is missed. Hits are extended to
whole windows and joined into maximal exact repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfmart.llm.hash_exchange import PACKED, hash_ranges, pack, shared
from shelfmart.llm.text_hashes import TextHasher, text_chunks

#: Words of a reference block.
BLOCK = 8
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _chosen(blocks: np.ndarray, bounds: np.ndarray, row: int) -> np.ndarray:
    """Places whose block has the smallest hash of ``row`` neighbouring blocks, whatever the phase."""
    span = (row - 1) * BLOCK
    size = len(blocks)
    lowest = blocks.copy()
    for step in range(1, row):
        later = blocks[step * BLOCK :]  # empty when all texts together are shorter
        lowest[: len(later)] = np.minimum(lowest[: len(later)], later)
    # A row must lie within one text.
    whole = np.zeros(size, bool)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        whole[start : max(start, end - span)] = True
    chosen = np.zeros(size, bool)
    for step in range(row):
        at = np.flatnonzero(whole[: max(size - step * BLOCK, 0)])
        chosen[at[lowest[at] == blocks[at + step * BLOCK]] + step * BLOCK] = True
    return np.flatnonzero(chosen)


def _pack_blocks(window: int, ranges: int):
    row = (window - BLOCK + 1) // BLOCK  # whole reference blocks in any window

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TextHasher()
        for batch in text_chunks(batches):
            blocks, bounds = hasher.windows(*hasher.words(batch["text"]), BLOCK)
            at = _chosen(blocks, bounds, row)
            text = np.searchsorted(bounds, at, "right") - 1
            reference = (at - bounds[text]) % BLOCK == 0
            hashes = (blocks[at] & ~np.uint64(1)) | reference.astype(np.uint64)
            yield from pack(batch["doc_id"].to_numpy()[text], hashes, ranges)

    return pack_blocks


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _pack_windows(window: int, ranges: int):
    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of the windows that hold a block found elsewhere."""
        hasher = TextHasher()
        for batch in text_chunks(batches):
            words, begin = hasher.words(batch["text"])
            blocks, bounds = hasher.windows(words, begin, BLOCK)
            hit = np.flatnonzero(np.isin(blocks & ~np.uint64(1), _flat(batch["hits"])))
            text = np.searchsorted(bounds, hit, "right") - 1
            place = hit - bounds[text] + begin[text]
            low = np.maximum(place - (window - BLOCK), begin[text])
            high = np.minimum(place, begin[text + 1] - window)
            fits = low <= high
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, low[fits], 1)
            np.add.at(change, high[fits] + 1, -1)
            starts = np.flatnonzero(np.cumsum(change)[:-1])
            text = np.searchsorted(begin, starts, "right") - 1
            hashes = hasher.runs(words, starts, starts + window) & ~np.uint64(1)
            yield from pack(batch["doc_id"].to_numpy()[text], hashes, ranges)

    return pack_windows


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts without the words that repeated windows cover."""
        hasher = TextHasher()
        for batch in text_chunks(batches):
            kept, n_words, n_removed = [], [], []
            texts, lists = batch["text"].to_pylist(), batch["repeats"]
            hit = [i for i, found in enumerate(lists.is_valid().to_pylist()) if found]
            removed = {}
            if hit:
                some = batch["text"].take(pa.array(hit))
                words, begin = hasher.words(some)
                windows, bounds = hasher.windows(words, begin, window)
                windows &= ~np.uint64(1)
                for number, i in enumerate(hit):
                    own = windows[bounds[number] : bounds[number + 1]]
                    at = np.flatnonzero(np.isin(own, _flat(lists.slice(i, 1))))
                    change = np.zeros(begin[number + 1] - begin[number] + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    removed[i] = np.cumsum(change)[:-1] > 0
            for i, text in enumerate(texts):
                words = _WORDS.findall(text or "")
                n_words.append(len(words))
                if i in removed:
                    words = [word for word, gone in zip(words, removed[i].tolist()) if not gone]
                n_removed.append(n_words[-1] - len(words))
                kept.append(" ".join(words))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "kept": pa.array(kept, pa.string()),
                }
            )

    return cut


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word that lies in ``window`` words also found in a document with a smaller id.

    ``documents`` has a long doc_id and a text; other columns are not read. Returns doc_id,
    n_words, n_removed and kept, the remaining words joined by one space. Words
    are what ASCII white space separates, unchanged. All windows are judged on the input, so
    the first document keeps a passage and the others lose it. Null texts have no words. A row
    with a null id keeps all words and takes none from others; rows that share an id take
    nothing from each other. ``window`` must hold two blocks at any phase: 23 words or more.
    """
    if window < 3 * BLOCK - 1:
        raise ValueError(f"a window needs at least {3 * BLOCK - 1} words")
    ranges = hash_ranges(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    blocks = shared(named.mapInArrow(_pack_blocks(window, ranges), PACKED), marked_only=True)
    hits = (
        blocks.select(F.explode(F.array("id", "first")).alias("doc_id"), "hash")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("hits"))
    )
    likely = named.join(hits, "doc_id").mapInArrow(_pack_windows(window, ranges), PACKED)
    repeats = shared(likely).groupBy(F.col("id").alias("doc_id")).agg(F.collect_list("hash").alias("repeats"))
    # Both joins read the same rows of ``named``, so Spark shuffles the texts once for the two.
    unnamed = texts.where("doc_id is null").withColumn("repeats", F.lit(None).cast("array<long>"))
    return (
        named.join(repeats, "doc_id", "left")
        .unionByName(unnamed)
        .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept string")
    )
