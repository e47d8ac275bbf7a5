"""Presence flags, completeness score and the anomaly JSON of silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.rules import anomaly_json
from shelfmart.layout import PRESENCE_FLAGS


def _present(c: str):
    return F.col(c).isNotNull().cast("int")


def presence_flags() -> dict:
    """0/1 flags of the five groups that the completeness score counts."""
    present = _present
    return {
        "has_name": present("product_name_clean"),
        "has_brand": present("brands"),
        "has_category": present("categories_tags"),
        "has_country": present("countries_tags"),
        "has_nutrients": (
            F.col("energy_100g").isNotNull() | F.col("sugars_100g").isNotNull() | F.col("salt_100g").isNotNull()
        ).cast("int"),
    }


def with_presence_flags(df: DataFrame) -> DataFrame:
    """Add the 0/1 flags ``has_name``, ``has_brand``, ``has_category``, ``has_country``, ``has_nutrients``.

    They test the cleaned text, not whether it yields a valid dimension key.
    """
    return df.withColumns(presence_flags())


def with_completeness_score(df: DataFrame) -> DataFrame:
    """Add ``completeness_score``: the number of present groups divided by 5.0."""
    total = sum((F.col(c) for c in PRESENCE_FLAGS[1:]), F.col(PRESENCE_FLAGS[0]))
    return df.withColumn("completeness_score", total / F.lit(5.0))


def with_quality_issues_json(df: DataFrame) -> DataFrame:
    """Add ``quality_issues_json``: exactly ``{"anomaly":true}`` when a rule fires, else false."""
    return df.withColumn("quality_issues_json", anomaly_json())


def score(df: DataFrame) -> DataFrame:
    """Add the five presence flags, ``completeness_score`` and ``quality_issues_json``.

    The anomaly rules flag rows; nothing is dropped or corrected.
    """
    return with_quality_issues_json(with_completeness_score(with_presence_flags(df)))
