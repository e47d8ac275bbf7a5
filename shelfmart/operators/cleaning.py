"""Cleaning typed records and routing the rejected ones to quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.text import blank_to_null
from shelfmart.layout import CLEANED_TEXT_COLUMNS, INFORMATIVE_COLUMNS


def _any_present(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])


def blank_to_null_columns(df: DataFrame, columns: list[str] = CLEANED_TEXT_COLUMNS) -> DataFrame:
    """Trim the space character from both ends of ``columns``; empty text becomes null.

    Case and inner spacing are kept; columns not listed (``nova_group``) are untouched.
    """
    return df.withColumns({c: blank_to_null(c) for c in columns})


def preferred_name(
    df: DataFrame, candidates: tuple[str, ...] = ("product_name_fr", "product_name"), out: str = "product_name_clean"
) -> DataFrame:
    """Add ``out``: the first non-null of ``candidates`` (French name, else generic name)."""
    return df.withColumn(out, F.coalesce(*candidates))


def clean_text(df: DataFrame) -> DataFrame:
    """Blank-to-null the text fields and add ``product_name_clean``."""
    return preferred_name(blank_to_null_columns(df))


def has_code() -> Column:
    return F.col("code").isNotNull()


def is_informative(columns: list[str] = INFORMATIVE_COLUMNS) -> Column:
    """At least one of name, brand, category, country, sugars, salt or energy."""
    return _any_present(columns)


def require_key(df: DataFrame, key: str = "code") -> DataFrame:
    """Drop rows whose (cleaned) key is null."""
    return df.where(F.col(key).isNotNull())


def drop_uninformative(df: DataFrame, columns: list[str] = INFORMATIVE_COLUMNS) -> DataFrame:
    """Keep rows with at least one informative field; other nutrients and grades do not count."""
    return df.where(is_informative(columns))


def clean_records(bronze: DataFrame) -> DataFrame:
    """Clean bronze records and keep those with a code and an informative field.

    Every revision of a product stays; deduplication is a separate step, so
    a newer uninformative record never hides an older useful one.
    """
    return drop_uninformative(require_key(clean_text(bronze)))


def rejected_records(bronze: DataFrame) -> DataFrame:
    """Bronze rows that :func:`clean_records` drops, with the reason.

    ``no_code`` when the code is null or blank, else ``uninformative``. The
    code is reported as read, untrimmed.
    """
    cleaned = clean_text(bronze.withColumn("_raw_code", F.col("code")))
    return cleaned.where(~(has_code() & is_informative())).select(
        "source_row_id",
        F.col("_raw_code").alias("code"),
        F.when(~has_code(), F.lit("no_code")).otherwise(F.lit("uninformative")).alias("reason"),
    )
