"""Words of texts as column expressions, shared by the operators that scan word windows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

#: ASCII characters that are neither lower-case letters nor digits separate words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Words of a text: ASCII letters in lower case, digits and all other non-ASCII characters.

    A null or empty text has no words.
    """
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def spaced_words(text: Column) -> Column:
    """What ASCII white space separates in a text, unchanged; a null text has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_lists(documents: DataFrame) -> DataFrame:
    """doc_id, doc_row (tells apart rows that share an id) and words of every document."""
    return documents.select(
        "doc_id", F.monotonically_increasing_id().alias("doc_row"), words(F.col("text")).alias("words")
    )


def word_places(lists: DataFrame) -> DataFrame:
    """One row per word of every word list, and one at place -1 for the document itself.

    Returns doc_id, doc_row, n_words, place and the whole word list. Spark passes the list on by
    reference within the stage, so nothing is copied; drop it before any shuffle.
    """
    return lists.select(
        "doc_id",
        "doc_row",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("place"),
    )


def gram_hash(length: int) -> Column:
    """Hash of the ``length`` words from ``place`` on; null at place -1."""
    grams = [F.get("words", F.col("place") + i) for i in range(length)]
    return F.when(F.col("place") >= 0, F.xxhash64(*grams))


def gram_text(length: Column) -> Column:
    """The words from ``place`` on, joined by one space; fewer at the end of a document."""
    return F.array_join(F.slice("words", F.greatest("place", F.lit(0)) + 1, length), " ")
