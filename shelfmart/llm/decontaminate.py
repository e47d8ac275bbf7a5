"""Benchmark passages in training documents.

Every window of consecutive benchmark words is hashed into a small table that goes to all
tasks. One scan of the documents looks up the window at each word, compares the words
themselves where a hash is found, and joins the overlapping hits of a document into spans.

A benchmark too large for that is joined by a shuffle of hashes and places; the words are then
compared after joining the documents back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfmart.llm.words import gram_hash, gram_text, word_lists, word_places, words
from shelfmart.session import materialize_table

#: A broadcast table of windows may take this many bytes; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20


def benchmark_windows(benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Distinct windows of the benchmark: length, hash, window (its words) and items.

    An item with fewer than ``width`` words is one window; one without words has none. ``items``
    are the distinct item ids, as text, that hold the window; null ids are left out.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words")
    ).where(F.size("words") > 0)
    return (
        items.withColumn("length", F.least(F.size("words"), F.lit(width)))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))))
        .select("item", "length", gram_text(F.col("length")).alias("window"), _hash(width).alias("hash"))
        .groupBy("length", "hash", "window")
        .agg(F.collect_set("item").alias("items"))
    )


def _hash(width: int) -> Column:
    """Hash of the window of ``length`` words at ``place``."""
    found = F.lit(None).cast("long")
    for length in range(1, width + 1):
        found = F.when(F.col("length") == length, gram_hash(length)).otherwise(found)
    return found


def _keyed(places: DataFrame, lengths: list[int], width: int) -> DataFrame:
    """The places with the hash, as ``key``, of the window of each length that begins there."""
    if len(lengths) == 1:
        return places.withColumn("length", F.lit(lengths[0])).withColumn("key", gram_hash(lengths[0]))
    every = F.when(F.col("place") < 0, F.array(F.lit(0))).otherwise(F.array(*map(F.lit, lengths)))
    return places.withColumn("length", F.explode(every)).withColumn("key", _hash(width))


def find_hits(documents: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Where benchmark windows occur: doc_id, doc_row, n_words, place, length and items.

    Each document also has one row at place -1 with length 0, so none is lost.
    """
    windows = benchmark_windows(benchmark, width)
    sizes = windows.groupBy("length").agg(
        F.sum(F.octet_length("window") + 16 * F.size("items") + 64).alias("size")
    )
    sizes = {row["length"]: row["size"] for row in sizes.collect()}  # at most ``width`` rows
    lengths = sorted(sizes) or [width]
    known = windows.select("hash", "window", "items")
    inside = F.col("place") + F.col("length") <= F.col("n_words")
    same_words = gram_text(F.col("length")) == F.col("window")
    columns = ["doc_id", "doc_row", "n_words", "place", "length", "items"]
    if sum(sizes.values()) <= BROADCAST_BYTES:
        places = _keyed(word_places(word_lists(documents)), lengths, width)
        return (
            places.join(F.broadcast(known), (F.col("key") == F.col("hash")) & inside & same_words, "left")
            .where(F.col("window").isNotNull() | (F.col("place") < 0))
            .withColumn("length", F.when(F.col("place") < 0, 0).otherwise(F.col("length")))
            .select(columns)
        )
    lists = materialize_table(word_lists(documents))  # keeps doc_row the same in both joins
    places = _keyed(word_places(lists), lengths, width).where(inside & (F.col("place") >= 0))
    likely = places.select("doc_row", "place", "length", F.col("key").alias("hash")).join(known, "hash")
    sized = lists.withColumn("n_words", F.size("words").cast("long"))
    hits = sized.join(likely, "doc_row").where(same_words).select(columns)
    nothing = F.lit(None).cast(known.schema["items"].dataType)
    own = sized.select("doc_id", "doc_row", "n_words", F.lit(-1).alias("place"), F.lit(0).alias("length"), nothing.alias("items"))
    return hits.unionByName(own)


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Per doc_id: n_words, n_hit (words inside any window), items and contaminated.

    A document is contaminated when at least one word in twenty is hit. Rows that share a
    doc_id count as one document made of the words of all of them; a null id is an id of its
    own. Null texts have no words. ``items`` lists the items found, as sorted text.
    """
    before = (
        Window.partitionBy("doc_id", "doc_row")
        .orderBy("place", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.col("place") + F.col("length")
    covered = end - F.greatest("place", F.coalesce(F.max(end).over(before), F.lit(0)))
    counted = find_hits(documents, benchmark, width).withColumn("hit", F.greatest(covered, F.lit(0)))
    per_document = counted.groupBy("doc_id").agg(
        F.sum(F.when(F.col("place") < 0, F.col("n_words"))).alias("n_words"),
        F.sum("hit").cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return per_document.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The documents, all columns unchanged, without the contaminated ones."""
    found = contamination(documents, benchmark, width).where("contaminated").select("doc_id")
    same = documents["doc_id"].eqNullSafe(found["doc_id"])
    return documents.join(found, same, "left_anti")


def remove_spans(documents: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The documents with hit words, and the separators after them, cut out of their texts.

    Needs one row per doc_id. Documents without a hit keep their text as it is.
    """
    hits = (
        find_hits(documents, benchmark, width)
        .where("place >= 0")
        .select("doc_id", F.explode(F.sequence("place", F.col("place") + F.col("length") - 1)).alias("at"))
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("hit_places"))
    )
    separator = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    lead = F.regexp_extract("text", f"^[{separator}]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"[^{separator}]+[{separator}]*"), F.lit(0))
    places = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "hit_places")
    kept = F.concat(lead, F.array_join(F.transform(places, lambda at: F.get(pieces, at)), ""))
    text = F.when(F.col("hit_places").isNull(), F.col("text")).otherwise(kept)
    return documents.join(hits, "doc_id", "left").withColumn("text", text).select(documents.columns)
