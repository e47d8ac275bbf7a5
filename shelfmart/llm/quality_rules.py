"""Quality rules whose thresholds follow what is usual for a language and a source.

Every text is measured once. Quantile sketches of the measures are built per language and
source in one pass and can be merged, so a source with few documents borrows the sketch of its
whole language. A document is dropped when a measure lies far above the middle half of its
group; two fixed rules drop texts that are too short or mostly repeat themselves anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfmart.llm.words import spaced_words
from shelfmart.session import materialize_table

#: Fixed rules: fewest words, and the largest percentage of words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Words of a window that counts as repeated when a text holds it twice.
WINDOW = 3
#: What is measured per word: its column and the smallest width assumed for the middle half of a group, so
#: that one odd character is no reason to drop a text where the others have none.
MEASURES = {
    "symbols": ("n_symbols", 0.02),
    "capitals": ("n_capitals", 0.1),
    "exclamations": ("n_exclamations", 0.02),
    "repeated_words": ("n_repeat_words", 0.1),
    "repeated_lines": ("n_dup_lines", 0.01),
    "word_length": ("word_chars", 0.3),
}
#: Distance above the middle half of a group, in its widths, from which a document is dropped.
FENCE = 3.0
#: Documents that a source needs in a language for thresholds of its own.
MIN_GROUP = 200
#: Size of the sketches; ranks are off by some 2 divided by it.
SKETCH_SIZE = 800


def _n_repeat_words(text_columns: DataFrame) -> DataFrame:
    """``words`` replaced by n_repeat_words: words in windows that the text holds twice or more."""
    n_windows = F.size("words") - (WINDOW - 1)
    window = lambda at: F.struct(
        F.xxhash64(*[F.get("words", at + i) for i in range(WINDOW)]).alias("hash"), at.alias("at")
    )
    windows = F.when(n_windows > 0, F.sort_array(F.transform(F.sequence(F.lit(0), n_windows - 1), window)))
    # Equal windows are neighbours once sorted by hash.
    repeated = F.filter(
        "windows",
        lambda w, i: w["hash"].eqNullSafe(F.get("windows", i - 1)["hash"])
        | w["hash"].eqNullSafe(F.get("windows", i + 1)["hash"]),
    )
    covered = F.transform(
        "places", lambda at, i: F.least(F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))
    )
    return (
        text_columns.withColumn("windows", windows)
        .drop("words")
        .withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["at"])))
        .drop("windows")
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)).cast("long"),
        )
        .drop("places")
    )


def measure(documents: DataFrame) -> DataFrame:
    """Counts of every text: doc_id, lang, source and the columns described here.

    n_words, of what white space separates; word_chars, code points in words; n_symbols,
    characters of ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in three-word windows that the text holds twice or more; n_capitals,
    A-Z; n_exclamations. Null texts count as empty.
    """
    said = documents.select(
        "doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"), spaced_words(F.col("text")).alias("words")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = said.select(
        "doc_id",
        "lang",
        "source",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        *[
            F.regexp_count("text", F.lit(f"[{characters}]")).cast("long").alias(name)
            for name, characters in (("n_symbols", "#*$%&|<>"), ("n_capitals", "A-Z"), ("n_exclamations", "!"))
        ],
        lines.alias("lines"),
    )
    counted = counted.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    return _n_repeat_words(counted.drop("lines"))


def _per_word(name: str) -> Column:
    return F.col(MEASURES[name][0]) / F.col("n_words")


def thresholds(measured: DataFrame) -> DataFrame:
    """Largest accepted measures: lang, source and one column per name in ``MEASURES``.

    ``measured`` holds documents with words. A language's documents from one source have their
    own thresholds when there are ``MIN_GROUP`` of them, else those of the whole language.
    """
    by_source = materialize_table(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(_per_word(name), SKETCH_SIZE).alias(name) for name in MEASURES]
        )
    )
    by_language = by_source.groupBy(F.col("lang").alias("language")).agg(
        *[F.kll_merge_agg_double(name).alias(f"{name}_language") for name in MEASURES]
    )

    def upper(name: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(name)).otherwise(F.col(f"{name}_language"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75))
        return high + FENCE * F.greatest(high - low, F.lit(MEASURES[name][1]))

    both = by_source.join(by_language, F.col("lang").eqNullSafe(F.col("language")))
    # Written once: sketches of many values are built with random choices.
    return materialize_table(both.select("lang", "source", *[upper(name).alias(name) for name in MEASURES]))


def judge(documents: DataFrame) -> DataFrame:
    """The measures of every document, base_failed, reasons and kept.

    ``documents`` has doc_id, text, lang and source; null languages and sources are groups of
    their own, repeated rows stay. ``base_failed`` marks texts that break a fixed rule; the
    others are kept unless ``reasons``, the names of measures above their threshold, has any.
    """
    measured = materialize_table(measure(documents))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measured = measured.withColumn("base_failed", base_failed)
    limits = thresholds(measured.where("not base_failed"))
    limits = limits.select(F.struct("lang", "source").alias("group"), F.struct(*MEASURES).alias("limits"))
    above = [F.when(_per_word(name) > F.col("limits")[name], F.lit(name)) for name in MEASURES]
    own = F.struct("lang", "source")
    return (
        measured.join(limits, own.eqNullSafe(F.col("group")), "left")
        .withColumn("reasons", F.array_compact(F.array(*above)))
        .withColumn("reasons", F.when(~F.col("base_failed"), F.col("reasons")).otherwise(F.array()))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .drop("group", "limits")
    )
