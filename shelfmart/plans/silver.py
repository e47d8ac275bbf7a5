"""Bronze → silver: typed records, cleaned, deduplicated and scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.layout import CLEAN_COLUMNS, RECORD_COLUMNS, SILVER_COLUMNS
from shelfmart.operators.cleaning import clean_records
from shelfmart.operators.latest import latest_records
from shelfmart.operators.scoring import score
from shelfmart.sources.feed import conform_records


def bronze_feed(raw: DataFrame) -> DataFrame:
    """Conform an export to the typed record layout, one row per exported record.

    The column sources (including header fallbacks) are chosen once from the
    export's header. An export without ``source_row_id`` gets a null one.
    """
    if "source_row_id" not in raw.columns:
        raw = raw.withColumn("source_row_id", F.lit(None).cast("bigint"))
    typed = conform_records(raw, keep=["source_row_id"])
    return typed.select(F.col("source_row_id").cast("bigint").alias("source_row_id"), *RECORD_COLUMNS)


def clean_feed(bronze: DataFrame) -> DataFrame:
    """Cleaned bronze records with a code and an informative field, every revision kept."""
    return clean_records(bronze).select(*CLEAN_COLUMNS)


def latest_products(clean: DataFrame) -> DataFrame:
    """The newest clean record of each code (ties to the greatest row id, then by the other columns)."""
    return latest_records(clean).select(*CLEAN_COLUMNS)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver rows: the latest clean record per code with its quality columns."""
    return score(latest_products(clean_feed(bronze))).select(*SILVER_COLUMNS)


def silver_from_exports(*raw_exports: DataFrame) -> DataFrame:
    """Silver from several exports, each conformed by its own header first."""
    bronzes = [bronze_feed(raw) for raw in raw_exports]
    combined = bronzes[0]
    for other in bronzes[1:]:
        combined = combined.unionByName(other)
    return silver_from_bronze(combined)
