"""Catalogue exports: reading them and conforming them to the typed layout."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.numbers import to_double, to_long
from shelfmart.layout import HEADER_FALLBACKS, NUTRIENT_COLUMNS, RECORD_COLUMNS, TEXT_COLUMNS, TIME_COLUMN


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives as a single split over the cluster's task slots.

    Any table of real size splits into many row groups and is returned as is,
    so no shuffle is added; a small table stored as one row group would
    otherwise run every row-level conversion in one task. A single split is at
    most one row group, so the round-robin shuffle it adds is small.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if slots > 1 and df.rdd.getNumPartitions() == 1:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated text with a header line, every field as a string.

    The double quote is both the quote and the escape character, no types are
    inferred, surrounding spaces are kept, an empty field reads as null, a short
    line reads its missing fields as null and extra fields are ignored. Records
    never span lines, so large files split across tasks.
    """
    return (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _header_column(columns: list[str], wanted: str, fallbacks: Mapping[str, Iterable[str]]) -> str | None:
    if wanted in columns:
        return wanted
    for alternative in fallbacks.get(wanted, ()):
        if alternative in columns:
            return alternative
    return None


def conform_columns(
    df: DataFrame,
    wanted: Iterable[str] = RECORD_COLUMNS,
    fallbacks: Mapping[str, Iterable[str]] = HEADER_FALLBACKS,
) -> list[Column]:
    """Select expressions that put ``df`` into the wanted column layout, still as text.

    The source of each wanted column is chosen once from the header: the column
    itself, else its first fallback present in the header, else a null string.
    """
    columns = list(df.columns)
    out = []
    for name in wanted:
        source = _header_column(columns, name, fallbacks)
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        out.append(value.cast("string").alias(name))
    return out


def typed_columns() -> list[Column]:
    """Conversion of the conformed text columns to the typed record layout."""
    return (
        [F.col(c) for c in TEXT_COLUMNS]
        + [to_long(TIME_COLUMN).alias(TIME_COLUMN)]
        + [to_double(c).alias(c) for c in NUTRIENT_COLUMNS]
    )


def conform_records(
    df: DataFrame,
    keep: Iterable[str] = ("source_row_id",),
    fallbacks: Mapping[str, Iterable[str]] = HEADER_FALLBACKS,
) -> DataFrame:
    """Conform a raw export to the typed record layout, keeping every row.

    ``keep`` columns (such as the row id) pass through first and unchanged;
    text columns are copied as exported, without trimming; the modification
    time becomes a 64-bit integer and the nutrients doubles, with malformed
    values turned into nulls. Any other input column is dropped.
    """
    keep = list(keep)
    text = df.select(*[F.col(c) for c in keep], *conform_columns(df, RECORD_COLUMNS, fallbacks))
    return text.select(*[F.col(c) for c in keep], *typed_columns())
