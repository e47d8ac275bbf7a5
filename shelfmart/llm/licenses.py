"""License notices in documents, found by votes on diagonals.

Every pair of neighbouring words is looked up among the word pairs of the notice templates. A
match votes for the diagonal, the place in the document minus the place in the template: an
exact copy puts all its votes on one diagonal, and a copy with a word more or less spreads
them over neighbouring ones, which are merged before the span is judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfmart.llm.words import gram_hash, gram_text, word_lists, word_places, words

#: Phrases that count wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Longer notices, found also with small changes.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Diagonals this close belong to one copy.
NEIGHBOURS = 2
#: Share of a notice's word pairs that a span must hold.
NOTICE_SHARE = 0.75


def find_notices(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """Spans of phrases and notices in every document.

    ``phrases`` (exact) and ``notices`` (with small changes) map a text of two words or more to
    its label; they are the caller's own short lists, so their word pairs fit every task.
    Returns doc_id, n_words, label, exact, start and end (words, end exclusive) and share, the
    part of the template's word pairs found. A document without a span has one row whose label
    is null. Null texts have no words; rows that share an id add up.
    """
    spark = documents.sparkSession
    rows = [(text, label, True) for text, label in phrases.items()]
    rows += [(text, label, False) for text, label in notices.items()]
    table = F.inline(
        F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("text", "label", "exact"), row)]) for row in rows])
    )
    pairs = (
        spark.range(1)
        .select(table)
        .withColumn("template", F.xxhash64("text", "exact"))
        .withColumn("words", words(F.col("text")))
        .withColumn("n_pairs", F.size("words") - 1)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - 2)))
        .select(
            gram_hash(2).alias("hash"),
            gram_text(F.lit(2)).alias("pair"),
            F.col("place").alias("offset"),
            "template",
            "label",
            "exact",
            "n_pairs",
        )
    )
    places = word_places(word_lists(documents)).withColumn("key", gram_hash(2))
    same = (F.col("key") == F.col("hash")) & (gram_text(F.lit(2)) == F.col("pair"))
    votes = (
        places.join(F.broadcast(pairs), same, "left")
        .where(F.col("pair").isNotNull() | (F.col("place") < 0))
        .groupBy(
            "doc_id",
            "doc_row",
            "n_words",
            "template",
            "label",
            "exact",
            "n_pairs",
            (F.col("place") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.count("*").alias("votes"), F.min("place").alias("start"), F.max("place").alias("last"))
    )
    # A phrase needs all its pairs on one diagonal; the diagonals of a notice merge when near.
    lane = Window.partitionBy("doc_id", "doc_row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(lane) > NEIGHBOURS)
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("copy", F.sum("apart").over(lane))
        .groupBy("doc_id", "doc_row", "n_words", "template", "label", "exact", "n_pairs", "copy")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            (F.max("last") + 2).alias("end"),
        )
        .withColumn(
            "share",
            F.when(F.col("label").isNotNull(), F.least(F.col("votes") / F.col("n_pairs"), F.lit(1.0))),
        )
    )
    enough = F.when(F.col("exact"), F.col("votes") == F.col("n_pairs")).otherwise(
        (F.col("share") >= NOTICE_SHARE) & (F.col("end") - F.col("start") <= 2 * F.col("n_pairs") + 2)
    )
    return merged.where(F.col("label").isNull() | enough).select(
        "doc_id", "doc_row", "n_words", "label", "exact", "start", "end", "share"
    )
