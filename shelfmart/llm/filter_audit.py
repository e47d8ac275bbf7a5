"""What the filters of a pipeline remove together, alone and in every order.

Five filters have 32 subsets. Each document becomes a 32-bit word whose bit S says whether the
document survives all filters of subset S, so counting the set bits at each position over many
words gives the survivors of every subset at once. The words are added bitwise: three words of
one weight become a sum of that weight and a carry of twice the weight, until two are left.
Any order of the filters is a walk through the subsets, so the 32 counts answer all orders.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from shelfmart.llm.words import spaced_words
from shelfmart.session import materialize_table

#: Filters that look at one text, and the one that looks for an earlier copy of the whole text.
TEXT_FILTERS = "ABCD"
COPY_FILTER = "E"
FILTERS = TEXT_FILTERS + COPY_FILTER
SUBSETS = 1 << len(FILTERS)
#: Bits of a document's label: high quality, toxic.
GOOD, TOXIC = 1, 2

#: Bit S of entry F is set when subset S holds none of the failed filters F.
_SURVIVAL = np.array(
    [sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32
)


def failed_text_filters(n_words: Column, n_distinct: Column, text: Column) -> Column:
    """Bits of the text filters that a text with so many words and distinct words fails.

    A: under 50 words. B: under 65 distinct words in 100. C: over 5 capitals A-Z in 100 code
    points. D: a character of ``#$%&*|``.
    """
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    failures = [
        n_words < 50,
        100 * n_distinct < 65 * n_words,
        100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    return reduce(add, [failure.cast("int") * (1 << number) for number, failure in enumerate(failures)])


def positional_counts(words: np.ndarray, group: np.ndarray, n_groups: int) -> np.ndarray:
    """How many 32-bit words of each group have each bit set; ``group`` is in ascending order."""
    counts = np.zeros((n_groups, 32), np.int64)
    weight = 1
    while len(words):
        carries, carry_groups = [words[:0]], [group[:0]]
        while True:
            sizes = np.bincount(group, minlength=n_groups)
            rank = np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]
            in_three = rank < (sizes // 3 * 3)[group]
            if not in_three.any():
                break
            a, b, c = words[in_three].reshape(-1, 3).T
            home = group[in_three][::3]
            carries.append((a & b) | (c & (a ^ b)))
            carry_groups.append(home)
            words = np.concatenate([a ^ b ^ c, words[~in_three]])
            group = np.concatenate([home, group[~in_three]])
            order = np.argsort(group, kind="stable")
            words, group = words[order], group[order]
        np.add.at(counts, group, weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64))
        words, group = np.concatenate(carries), np.concatenate(carry_groups)
        order = np.argsort(group, kind="stable")
        words, group = words[order], group[order]
        weight *= 2
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset per part and label, batch by batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = pc.dictionary_encode(batch["part"])
        label = batch["label"].to_numpy()
        key = parts.indices.to_numpy().astype(np.int64) * 4 + label
        keys, group = np.unique(key, return_inverse=True)
        order = np.argsort(group, kind="stable")
        words = _SURVIVAL[batch["failed"].to_numpy()] & batch["subsets"].to_numpy().astype(np.uint32)
        counts = positional_counts(words[order], group[order], len(keys))
        yield pa.RecordBatch.from_pydict(
            {
                "part": parts.dictionary.take(pa.array(keys // 4)),
                "label": pa.array(keys % 4, pa.int32()),
                "survivors": pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), 32).cast(pa.list_(pa.int64())),
            }
        )


def subset_survivors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Survivors of every subset of filters: part, subset (filter bits), n, n_good and n_toxic.

    ``documents`` has doc_id, text and source, which names the part (null: empty text);
    ``labels`` has doc_id, quality and toxic. A document without a label, or with a null one,
    counts in ``n`` alone; of repeated labels the largest values hold. A document fails the
    copy filter when a smaller doc_id has the same text (null: empty); of rows that share the smallest id and
    the text, one passes. Each part has all 32 subsets.
    """
    marks = labels.groupBy("doc_id").agg(
        (
            F.when(F.max("quality") == 1, GOOD).otherwise(0) + F.when(F.max("toxic") == 1, TOXIC).otherwise(0)
        ).alias("label")
    )
    # Digests stand for the texts from here on, so no text is shuffled.
    marked = materialize_table(
        documents.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            F.coalesce("text", F.lit("")).alias("text"),
            spaced_words(F.col("text")).alias("words"),
        )
        .select(
            "doc_id",
            "part",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        )
        .select(
            "doc_id",
            "part",
            failed_text_filters(F.col("n_words"), F.col("n_distinct"), F.col("text")).alias("failed"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
        .join(marks, "doc_id", "left")
        .withColumn("label", F.coalesce("label", F.lit(0)))
    )
    # Whether a document is a copy changes only the bits of subsets with the copy filter. Copies
    # lack them all, so they are counted once for the first document of each text.
    with_copies = sum(1 << subset for subset in range(SUBSETS) if subset >> len(TEXT_FILTERS))
    row = ["part", "label", "failed"]
    first = marked.groupBy("digest").agg(F.min(F.struct("doc_id", *row)).alias("first"))
    words = marked.select(*row, F.lit((1 << SUBSETS) - 1 - with_copies).alias("subsets")).unionByName(
        first.select("first.*").select(*row, F.lit(with_copies).alias("subsets"))
    )
    counted = words.mapInArrow(_count_batches, "part string, label int, survivors array<long>")
    return (
        counted.select("part", "label", F.posexplode("survivors").alias("subset", "n"))
        .groupBy("part", "subset")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("label").bitwiseAND(GOOD) > 0, F.col("n")).otherwise(0)).alias("n_good"),
            F.sum(F.when(F.col("label").bitwiseAND(TOXIC) > 0, F.col("n")).otherwise(0)).alias("n_toxic"),
        )
    )


def _steps() -> str:
    """Every step of every order as JSON: the subsets before and after it and its filter."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        done = 0
        for number, own in enumerate(order, 1):
            name = "".join(FILTERS[i] for i in order)
            steps.append({"filter_order": name, "step": number, "own": own, "before": done, "after": done | 1 << own})
            done |= 1 << own
    return json.dumps(steps)


def order_report(survivors: DataFrame) -> DataFrame:
    """What each step removes, per part and for all 120 orders, from ``subset_survivors``.

    Returns part, filter_order, step and: kept after the step; removed by it; redundant, failing
    its filter but removed before; unique_fails, failing its filter only; good_lost and
    toxic_lost, removed with that label; shapley, what its filter removes in all orders together.
    """
    everything = SUBSETS - 1
    size = len(FILTERS)

    def survive(subset: Column | int, count: str = "n") -> Column:
        return F.get("survivors", subset if isinstance(subset, Column) else F.lit(subset))[count]

    def removed_in_all_orders(own: int) -> Column:
        """The filter removes the same after any order of one subset, so subsets are weighted."""
        total = F.lit(0)
        for subset in (s for s in range(SUBSETS) if not s >> own & 1):
            orders = factorial(subset.bit_count()) * factorial(size - 1 - subset.bit_count())
            total = total + orders * (survive(subset) - survive(subset | 1 << own))
        return total

    filters = [
        F.struct(
            (survive(0) - survive(1 << own)).alias("fails"),
            (survive(everything ^ 1 << own) - survive(everything)).alias("unique_fails"),
            removed_in_all_orders(own).alias("shapley"),
        )
        for own in range(size)
    ]
    parts = survivors.groupBy("part").agg(
        F.array_sort(F.collect_list(F.struct("subset", "n", "n_good", "n_toxic"))).alias("survivors")  # 32 entries
    )
    steps = F.from_json(
        F.lit(_steps()), "array<struct<filter_order: string, step: int, own: int, before: int, after: int>>"
    )

    def lost(count: str) -> Column:
        return survive(F.col("before"), count) - survive(F.col("after"), count)

    return (
        parts.withColumn("filters", F.array(*filters))
        .select("*", F.inline(steps))
        .withColumn("filter", F.get("filters", F.col("own")))
        .select(
            "part",
            "filter_order",
            "step",
            survive(F.col("after")).alias("kept"),
            lost("n").alias("removed"),
            (F.col("filter.fails") - lost("n")).alias("redundant"),
            F.col("filter.unique_fails").alias("unique_fails"),
            lost("n_good").alias("good_lost"),
            lost("n_toxic").alias("toxic_lost"),
            F.col("filter.shapley").alias("shapley"),
        )
    )
