"""Exact byte-level BPE encoding and decoding in linear time.

Merging pair after pair costs quadratic time on long pieces. Here an Aho-Corasick automaton
over the vocabulary (bytes mapped to Latin-1 characters) finds the longest token at a place of
a piece, and the encoder walks from longest match to longest match. Two neighbouring tokens
are compatible when merging their joined bytes gives back exactly these two; a sequence whose
neighbours are all compatible is the one that the merges produce, and no other is. Where the
longest token does not fit, shorter ones are tried; where none does, the encoder steps back and
never returns to that place.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession, functions as F

#: The published split pattern of the vocabulary: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The same pattern for Python's faster ``re``, which lacks letter and number classes. Both agree
#: on texts without the characters of ``_UNUSUAL``.
_PLAIN_PATTERN = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
)
_UNUSUAL = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0558-\U0010ffff]")
#: Entries that a worker remembers in each of its two memos before it starts afresh.
MEMO_ENTRIES = 100_000


class BytePairEncoder:
    """Encodes and decodes by a table from token bytes to rank; ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import ahocorasick

        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._plain = pattern == SPLIT_PATTERN
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._reach = max(map(len, ranks))
        #: The longest token that is a proper beginning of a token.
        self._shorter = {
            rank: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
            for token, rank in ranks.items()
        }
        self._packed: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}
        self._matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._matches.add_word(token.decode("latin-1"), rank)
        self._matches.make_automaton()

    def _merges_to(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two tokens, one pair at a time, ends with just these two."""
        known, never = self._ranks.get, len(self._ranks) + 1
        text = left + right
        if text in self._ranks:
            return False
        parts = [text[i : i + 1] for i in range(len(text))]
        pairs = [known(text[i : i + 2], never) for i in range(len(text) - 1)]
        while pairs:
            rank = min(pairs)
            if rank == never:
                break
            at = pairs.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = known(parts[at - 1] + parts[at], never)
            if at < len(pairs):
                pairs[at] = known(parts[at] + parts[at + 1], never)
        return parts == [left, right]

    def _compatible(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self._fits.get(pair)
        if known is None:
            known = self._merges_to(self._bytes[left], self._bytes[right])
            if len(self._fits) >= MEMO_ENTRIES:
                self._fits.clear()
            self._fits[pair] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        text, size = piece.decode("latin-1"), len(piece)
        longest, lengths, reach = self._matches.iter_long, self._lengths, self._reach
        dead: set[int] = set()
        tokens: list[int] = []
        at = 0
        _, token = next(longest(text[:reach]))
        while True:
            end = at + lengths[token]
            if end not in dead and (not tokens or self._compatible(tokens[-1], token)):
                tokens.append(token)
                if end == size:
                    return tokens
                at = end
                _, token = next(longest(text[at : at + reach]))
                continue
            token = self._shorter[token]
            while token is None:  # nothing fits here: never come back, try the last token shorter
                if not tokens:
                    raise ValueError("the vocabulary lacks a token for some byte")
                dead.add(at)
                token = tokens.pop()
                at -= lengths[token]
                token = self._shorter[token]

    def _pack(self, piece: str) -> bytes:
        tokens = self.encode_piece(piece.encode())
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= 64:
            if len(self._packed) >= MEMO_ENTRIES:
                self._packed.clear()
            self._packed[piece] = packed
        return packed

    def _pieces(self, text: str) -> list[str]:
        if self._plain and not _UNUSUAL.search(text):
            return _PLAIN_PATTERN.findall(text)
        return self._split.findall(text)

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers."""
        known = self._packed.get
        pieces = self._pieces(text)
        return b"".join([known(piece) or self._pack(piece) for piece in pieces])

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of a Base64 token, a space and its rank."""
    rows = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in rows}


def _worker_encoder(shared: dict) -> BytePairEncoder:
    """The encoder of this worker process.

    A broadcast value lives as long as the worker, so keeping the encoder in it lets later tasks
    use what earlier ones have memoised.
    """
    if "encoder" not in shared:
        shared["encoder"] = BytePairEncoder(parse_ranks(shared["ranks"]))
    return shared["encoder"]


class Tokenizer:
    """Column functions for one rank file.

    The driver reads the file (under a megabyte, fixed by the vocabulary) and broadcasts it,
    so executors need no copy. Token ids are one binary value per row, packed as little-endian
    unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``). A null text counts as empty
    and gives empty ids; null ids decode to empty bytes.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as file:
            self._shared = spark.sparkContext.broadcast({"ranks": file.read()})

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text column."""
        shared = self._shared

        @F.arrow_udf("binary")
        def encode_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _worker_encoder(shared.value)
            for texts in batches:
                yield pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

        return encode_text(text)

    def decode(self, ids: Column) -> Column:
        """Bytes of packed token ids."""
        shared = self._shared

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _worker_encoder(shared.value)
            for packed in batches:
                yield pa.array([encoder.decode(p.as_py() or b"") for p in packed], pa.binary())

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the packed ``ids`` and the bytes ``decoded`` from them, in one pass."""
        shared = self._shared

        @F.arrow_udf("struct<ids: binary, decoded: binary>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _worker_encoder(shared.value)
            for texts in batches:
                ids = [encoder.encode(t.as_py() or "") for t in texts]
                decoded = [encoder.decode(packed) for packed in ids]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    names=["ids", "decoded"],
                )

        return encode_and_decode(text)
