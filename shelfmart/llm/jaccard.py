"""Documents whose sets of word n-grams are nearly equal, joined by vertical partitioning.

N-grams have one global order, that of their hashes, and the order is cut into fragments. Two
sets above the threshold differ in so few n-grams that with enough fragments at least one is
equal in both, so only documents that share a whole fragment can link. For those pairs every
fragment's overlap is counted on its own and the counts are summed per pair.

Equal sets need no counting. In a group of documents that share a fragment, all are compared
with one of them first, then with a random neighbour; pairs that this already connects are
never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from shelfmart.llm.components import connected_components
from shelfmart.llm.hash_exchange import PACKED, hash_ranges, pack, shared
from shelfmart.llm.text_hashes import TextHasher, text_chunks
from shelfmart.session import materialize_table

#: Fragments in which the overlaps of a pair are counted.
COUNTED_FRAGMENTS = 4
#: Largest set over smallest set of a size class; sets of a class are cut at the same places.
CLASS_SPREAD = 1.25
#: 64-bit parts of a set's sketch. Each n-gram flips one bit, so two sets differ in at least as
#: many n-grams as their sketches differ in bits.
SKETCH = [f"bits{number}" for number in range(8)]


def _sets(hasher: TextHasher, texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and where each text's begin.

    A text with fewer than ``n`` words, but not none, has its whole word sequence as one n-gram.
    """
    words, begin = hasher.words(texts)
    grams, bounds = hasher.windows(words, begin, n)
    counts = np.diff(begin)
    short = np.flatnonzero((counts > 0) & (counts < n))
    text = np.concatenate([np.repeat(np.arange(len(counts)), np.diff(bounds)), short])
    whole = hasher.runs(words, begin[short], begin[short + 1]) + counts[short].astype(np.uint64)
    grams = np.concatenate([grams, whole])
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    text, grams = text[fresh], grams[fresh]
    return grams, np.searchsorted(text, np.arange(len(counts) + 1))


def _parity(grams: np.ndarray) -> bytes:
    """A sketch with at least as many bits as the set has n-grams, of which each flips one.

    In a fixed length the sketches of all large sets look alike.
    """
    length = max(64, 1 << (len(grams) - 1).bit_length()) if len(grams) else 64
    flips = np.bincount((grams >> np.uint64(9) & np.uint64(length - 1)).astype(np.int64), minlength=length)
    return np.packbits(flips.astype(np.uint8) & 1).tobytes()


def _digests(n: int):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TextHasher(ignore_case=True)
        for batch in text_chunks(batches):
            grams, bounds = _sets(hasher, batch["text"], n)
            sums = []
            for salt in (0, 1):
                mixed = (grams + np.uint64(salt)) * np.uint64(0xFF51AFD7ED558CCD)
                mixed ^= mixed >> np.uint64(33)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
                sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
            bit = np.uint64(1) << (grams & np.uint64(63))
            part = grams >> np.uint64(6) & np.uint64(len(SKETCH) - 1)
            sketch = {}
            for number, name in enumerate(SKETCH):
                flips = np.where(part == number, bit, np.uint64(0))
                flips = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(flips)])
                sketch[name] = (flips[bounds[1:]] ^ flips[bounds[:-1]]).view(np.int64)
            parity = [_parity(grams[start:end]) for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            sizes = {"size": np.diff(bounds), "sum1": sums[0], "sum2": sums[1]}
            yield pa.RecordBatch.from_pydict({"id": batch["doc_id"], **sizes, **sketch, "parity": parity})

    return digests


def size_classes(percent: int, largest: int) -> list[int]:
    """Smallest set size of each class, up to one beyond ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS_SPREAD)))
    return starts


def _fragment_sums(grams: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the hashes in each of ``count`` equal ranges of the order."""
    places = ((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(places, np.arange(count + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]], np.diff(bounds)


def _signatures(grams: np.ndarray, percent: int, starts: list[int]) -> list[np.ndarray]:
    """One hash for each fragment that may have to be equal in a linked set."""
    size, found = len(grams), []
    smallest = -(-size * percent // 100)  # a linked smaller set has at least this size
    low, high = np.searchsorted(starts, [smallest, size], "right") - 1
    for number in range(low, high + 1):
        # A set of this class and a linked one that is not smaller differ in at most so many.
        apart = (starts[number + 1] - 1) * (100 - percent) // percent
        if not apart:
            continue  # only equal sets link
        spare = apart // 16
        count = apart + 1 + spare
        sums, sizes = _fragment_sums(grams, count)
        signature = sums * np.uint64(0xC4CEB9FE1A85EC53) + np.arange(count, dtype=np.uint64)
        signature ^= signature >> np.uint64(31)
        signature = (signature + np.uint64(number)) * np.uint64(0x94D049BB133111EB)
        signature ^= signature >> np.uint64(29)
        # ``spare`` more fragments than needed are equal, so as many may be left out: light ones,
        # which unrelated sets share by chance.
        limit = next((limit for limit in (3, 2, 1) if (sizes < limit).sum() <= spare), 0)
        found.append(signature[sizes >= limit])
    return found


def _pack_signatures(n: int, percent: int, ranges: int):
    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, starts = TextHasher(ignore_case=True), [1]
        for batch in text_chunks(batches):
            grams, bounds = _sets(hasher, batch["text"], n)
            largest = int(np.diff(bounds).max(initial=0))
            if starts[-1] <= largest:
                starts = size_classes(percent, largest)
            ids, hashes = [], []
            for doc_id, start, end in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                for signature in _signatures(grams[start:end], percent, starts) if end > start else []:
                    hashes.append(signature)
                    ids.append(np.full(len(signature), doc_id, np.int64))
            if ids:
                yield from pack(np.concatenate(ids), np.concatenate(hashes) & ~np.uint64(1), ranges)

    return pack_signatures


def _cut_fragments(n: int):
    def cut_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TextHasher(ignore_case=True)
        for batch in text_chunks(batches):
            grams, bounds = _sets(hasher, batch["text"], n)
            ids, fragments, held = [], [], []
            edges = np.arange(1, COUNTED_FRAGMENTS, dtype=np.uint64) << np.uint64(62)
            for doc_id, start, end in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = grams[start:end]
                for number, part in enumerate(np.split(own, np.searchsorted(own, edges))):
                    ids.append(doc_id)
                    fragments.append(number)
                    held.append(part.tobytes())
            yield pa.RecordBatch.from_pydict(
                {"id": pa.array(ids, pa.int64()), "fragment": pa.array(fragments, pa.int32()), "grams": held}
            )

    return cut_fragments


@F.arrow_udf(LongType())
def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many hashes two sorted fragments share."""
    counts = []
    for one, other in zip(a.to_pylist(), b.to_pylist()):
        one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
        if len(one) and len(other):
            spot = np.searchsorted(other, one)
            spot[spot == len(other)] = 0
            counts.append(int((other[spot] == one).sum()))
        else:
            counts.append(0)
    return pa.array(counts, pa.int64())


@F.arrow_udf(LongType())
def _bits_apart(a: pa.Array, b: pa.Array) -> pa.Array:
    """In how many bits two parities differ, the longer one folded to the length of the other."""
    counts = []
    for one, other in zip(a.to_pylist(), b.to_pylist()):
        one, other = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
        folded = np.bitwise_xor.reduce(other.reshape(-1, len(one)), axis=0)
        counts.append(int(np.bitwise_count(one ^ folded).sum()))
    return pa.array(counts, pa.int64())


def _plausible(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, size_a, size_b) without those whose parities already differ too much.

    A parity is far smaller than the n-grams themselves, which go to every pair of their document,
    so few pairs that don't link are ever compared n-gram by n-gram.
    """
    for side in "ab":
        pairs = pairs.join(parities.select(F.col("id").alias(side), F.col("parity").alias(f"parity_{side}")), side)
    apart = _bits_apart("parity_a", "parity_b")
    near = (100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return pairs.where(near).select("a", "b", "size_a", "size_b").distinct()


def _may_link(percent: int) -> Column:
    """A test that all linked pairs pass, on the sizes and sketches of both sides."""
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    apart = sum((F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in SKETCH), F.lit(0))
    total = F.col("size_a") + F.col("size_b")
    return (100 * smaller >= percent * larger) & ((100 + percent) * apart <= (100 - percent) * total)


def _linked(texts: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b, size_a, size_b) that reach the threshold."""

    def fragments(side: str) -> DataFrame:
        """The n-grams of the documents on one side of the pairs."""
        wanted = pairs.select(F.col(side).alias("doc_id")).distinct()
        cut = texts.join(wanted, "doc_id").mapInArrow(_cut_fragments(n), "id long, fragment int, grams binary")
        return cut.select(F.col("id").alias(side), "fragment", F.col("grams").alias(f"grams_{side}"))

    partial = pairs.join(fragments("a"), "a").join(fragments("b"), ["b", "fragment"])
    partial = partial.select("a", "b", "size_a", "size_b", _overlap("grams_a", "grams_b").alias("overlap"))
    total = partial.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum("overlap").alias("overlap"), (F.count("*") / COUNTED_FRAGMENTS).cast("long").alias("copies")
    )
    # Rows that repeat a document repeat its fragments, so both sides are compared that many times.
    union = (F.col("size_a") + F.col("size_b")) * F.col("copies") - F.col("overlap")
    return total.where(100 * F.col("overlap") >= percent * union).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id.

    Words are what ASCII white space separates, with A-Z in lower case. Two documents link when
    their sets of distinct word ``n``-grams have a Jaccard similarity of at least ``percent``
    hundredths; ``component_id`` is the smallest doc_id reachable by links, itself included. A
    text with fewer words is one n-gram as a whole; one without words, or null, links with
    nothing. Rows with a null id come back with a null component. Every row comes back once:
    repeated rows count as one document, and rows with one id but different texts share the
    smallest component that any of them belongs to.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id is not null")
    kinds = ", ".join(f"{name} long" for name in ("id", "size", "sum1", "sum2", *SKETCH))
    sets = materialize_table(texts.mapInArrow(_digests(n), f"{kinds}, parity binary"))
    digest = ["size", "sum1", "sum2"]
    classes = sets.where("size > 0 and id is not null").groupBy(*digest).agg(F.min("id").alias("class"))
    members = materialize_table(
        sets.where("size > 0 and id is not null").join(classes, digest).select("id", "size", "class", *SKETCH)
    )
    ranges = hash_ranges(documents.sparkSession)
    groups = shared(named.mapInArrow(_pack_signatures(n, percent, ranges), PACKED))
    groups = materialize_table(groups)

    def linked(pairs: DataFrame) -> DataFrame:
        likely = materialize_table(_plausible(pairs, sets.select("id", "parity"), percent))
        return _linked(named, likely, n, percent)

    def sides(rows: DataFrame, id_column: str, *others: str) -> tuple[DataFrame, DataFrame]:
        """The rows once as side a and once as side b of a pair."""
        names = {id_column: "", "size": "size_", **{s: f"{s}_" for s in SKETCH}, **{o: f"{o}_" for o in others}}
        kept = [c for c in rows.columns if c not in names]
        return tuple(
            rows.select(*kept, *[F.col(name).alias(f"{new}{side}") for name, new in names.items()]) for side in "ab"
        )

    def sized(pairs: DataFrame) -> DataFrame:
        """The pairs' classes, each pair once, without those that sizes and sketches rule out."""
        for side, own in zip("ab", sides(members, "id", "class")):
            pairs = pairs.join(own, side)
        pairs = pairs.where((F.col("class_a") != F.col("class_b")) & _may_link(percent))
        one = F.struct(F.col("class_a").alias("id"), F.col("size_a").alias("size"))
        other = F.struct(F.col("class_b").alias("id"), F.col("size_b").alias("size"))
        pairs = pairs.select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
        return pairs.select(
            F.col("low.id").alias("a"),
            F.col("high.id").alias("b"),
            F.col("low.size").alias("size_a"),
            F.col("high.size").alias("size_b"),
        ).distinct()

    def unfinished(entries: DataFrame, found: DataFrame) -> DataFrame:
        """The classes (hash, node) of each fragment group that still holds several components."""
        held = entries.select("hash", "node").join(found, "node", "left")
        held = held.withColumn("component", F.coalesce("component", "node"))
        mixed = held.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return materialize_table(held.join(mixed.where("low < high").select("hash"), "hash"))

    # One member describes its class: equal sets have equal sizes and sketches.
    described = members.where("id = class").select(F.col("class").alias("node"), "size", *SKETCH)

    def across(pairs: DataFrame) -> DataFrame:
        """Pairs of different components that no earlier step has compared, each once."""
        apart = F.col("component_a") != F.col("component_b")
        pairs = pairs.where(apart & _may_link(percent)).select("a", "b", "size_a", "size_b").distinct()
        return materialize_table(pairs.join(compared.select("a", "b"), ["a", "b"], "left_anti"))

    # First all of a group with one of it.
    compared = materialize_table(sized(groups.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()))
    links = materialize_table(linked(compared))
    # Groups are followed as ids of classes, which keeps their rows short and drops exact copies.
    entries = (
        groups.select("hash", F.explode(F.array("id", "first")).alias("id"))
        .join(members.select("id", F.col("class").alias("node")), "id")
        .select("hash", "node")
        .distinct()
    )
    held = unfinished(entries, materialize_table(connected_components(links)))

    # Then each with the next one in a random order, another in each group. Where many pairs of a
    # large group link, this connects nearly all of them at the cost of a few pairs per document.
    mixed = F.xxhash64("hash", "node")
    order = Window.partitionBy("hash", F.pmod(mixed, F.lit(16))).orderBy(mixed, "node")
    row = F.struct("node", "component")
    couples = held.select(row.alias("one"), F.lag(row).over(order).alias("other")).where("other is not null")
    low, high = F.least("one", "other"), F.greatest("one", "other")
    couples = couples.select(low.alias("low"), high.alias("high")).distinct().select(
        F.col("low.node").alias("a"),
        F.col("high.node").alias("b"),
        F.col("low.component").alias("component_a"),
        F.col("high.component").alias("component_b"),
    )
    for side, own in zip("ab", sides(described, "node")):
        couples = couples.join(own, side)
    couples = across(couples)
    links = links.unionByName(materialize_table(linked(couples)))
    compared = compared.unionByName(couples)
    held = unfinished(held, materialize_table(connected_components(links)))

    # Last, every pair that is still apart.
    one, other = sides(held.join(described, "node"), "node", "component")
    rest = across(one.join(other, "hash").where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & _may_link(percent)))
    found = connected_components(links.unionByName(linked(rest)))
    components = (
        members.select("id", "class")
        .join(found.select(F.col("node").alias("class"), "component"), "class", "left")
        .groupBy("id")
        .agg(F.min(F.coalesce("component", "class")).alias("component"))
    )
    return (
        sets.select("id", "size")
        .join(components, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
