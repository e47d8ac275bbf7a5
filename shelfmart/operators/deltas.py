"""Change deliveries: deduplication, conversion, and applying them to silver.

Deliveries arrive at least once; copies of a delivery are identical, so one
row per ``delivery_id`` is kept. Each delivery is converted and cleaned with
the same rules as the full export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.layout import RECORD_COLUMNS, SILVER_COLUMNS
from shelfmart.operators.cleaning import clean_text, has_code, is_informative
from shelfmart.operators.latest import latest_per_key
from shelfmart.operators.scoring import score
from shelfmart.sources.feed import conform_records

DELIVERY_COLUMNS = ["delivery_id", "received_at", "export_hour", "op"]

# Columns of silver once changes are applied: no export row id, but the id of
# the winning delivery (null when the export's row won).
APPLIED_COLUMNS = [c for c in SILVER_COLUMNS if c != "source_row_id"] + ["delivery_id"]

# A delivery is late when it arrives more than this long after the product's
# modification time.
LATE_AFTER_SECONDS = 86400


def dedup_deliveries(deltas: DataFrame) -> DataFrame:
    """Exactly one row per ``delivery_id``; nothing else is dropped."""
    return deltas.dropDuplicates(["delivery_id"])


def converted_deliveries(deliveries: DataFrame, keep_raw_code: bool = False) -> DataFrame:
    """Deliveries in the typed, cleaned record layout, with their delivery columns.

    With ``keep_raw_code`` the code as delivered is kept as ``raw_code``.
    """
    keep = list(DELIVERY_COLUMNS)
    if keep_raw_code:
        deliveries = deliveries.withColumn("raw_code", F.col("code"))
        keep.append("raw_code")
    typed = conform_records(deliveries, keep=keep)
    return clean_text(typed)


def usable() -> Column:
    """An upsert must carry a code and an informative field; a delete only a code."""
    return has_code() & ((F.col("op") == F.lit("delete")) | is_informative())


def rejection_reason() -> Column:
    """Why a converted delivery cannot be applied, null when it can."""
    return (
        F.when(~has_code(), F.lit("no_code"))
        .when((F.col("op") != F.lit("delete")) & ~is_informative(), F.lit("uninformative"))
    )


def winner_order() -> list[Column]:
    """Newest modification first (null lowest), a delivery before the export's row,
    then the latest arrival, then the greatest delivery id."""
    return [
        F.col("last_modified_t").desc_nulls_last(),
        F.col("_from_delivery").desc(),
        F.col("received_at").desc_nulls_last(),
        F.col("delivery_id").desc_nulls_last(),
    ]


def _candidates_from_silver(silver: DataFrame) -> DataFrame:
    return silver.select(
        *RECORD_COLUMNS,
        "product_name_clean",
        F.lit(0).alias("_from_delivery"),
        F.lit(None).cast("timestamp").alias("received_at"),
        (F.col("delivery_id") if "delivery_id" in silver.columns else F.lit(None)).cast("bigint").alias("delivery_id"),
        F.lit("upsert").alias("op"),
    )


def _candidates_from_deliveries(converted: DataFrame) -> DataFrame:
    return converted.where(usable()).select(
        *RECORD_COLUMNS,
        "product_name_clean",
        F.lit(1).alias("_from_delivery"),
        "received_at",
        F.col("delivery_id").cast("bigint").alias("delivery_id"),
        "op",
    )


def winners(candidates: DataFrame) -> DataFrame:
    """Per code, the winning candidate; a delete winner removes the code."""
    best = latest_per_key(candidates, ["code"], winner_order())
    return score(best.where(F.col("op") == F.lit("upsert"))).select(*APPLIED_COLUMNS)


def apply_deliveries(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply deduplicated change deliveries, upserts and deletes, to silver.

    Codes without deliveries pass through untouched: only the silver rows of delivered codes
    are ranked against the deliveries. Spark broadcasts the delivered codes when they are few,
    so that the rest of silver is not shuffled.
    """
    return apply_converted(silver, converted_deliveries(deliveries))


def apply_converted(silver: DataFrame, converted: DataFrame) -> DataFrame:
    """:func:`apply_deliveries` for deliveries that are converted already."""
    converted = _candidates_from_deliveries(converted)
    base = _candidates_from_silver(silver)
    codes = converted.select("code").distinct()
    touched = base.join(codes, "code", "left_semi")
    untouched = base.join(codes, "code", "left_anti")
    return winners(touched.unionByName(converted)).unionByName(score(untouched).select(*APPLIED_COLUMNS))


def change_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes inserted, deleted, updated by a delivery, and left unchanged."""
    b = before.select("code", F.lit(True).alias("_before"))
    a = after.select("code", F.lit(True).alias("_after"), "delivery_id")
    both = b.join(a, "code", "full_outer")
    in_before = F.coalesce(F.col("_before"), F.lit(False))
    in_after = F.coalesce(F.col("_after"), F.lit(False))
    counts = both.agg(
        F.count_if(in_after & ~in_before).alias("inserted"),
        F.count_if(in_before & ~in_after).alias("deleted"),
        F.count_if(in_before & in_after & F.col("delivery_id").isNotNull()).alias("updated"),
        F.count_if(in_before & in_after & F.col("delivery_id").isNull()).alias("unchanged"),
    )
    return counts.selectExpr(
        "stack(4, 'inserted', inserted, 'updated', updated, 'deleted', deleted, 'unchanged', unchanged) "
        "as (change, products)"
    ).select("change", F.col("products").cast("bigint"))


def _delay_micros() -> Column:
    from shelfmart.functions.numbers import to_long

    lmt = to_long("last_modified_t").cast("decimal(38,0)")
    return F.unix_micros("received_at").cast("decimal(38,0)") - lmt * F.lit(1_000_000)


def is_late() -> Column:
    """Arrived more than a day after the converted modification time; null time is never late."""
    return F.coalesce(_delay_micros() > F.lit(LATE_AFTER_SECONDS * 1_000_000), F.lit(False))


def late_deliveries(deduped: DataFrame) -> DataFrame:
    """Deliveries that arrived more than a day after the product was modified."""
    delay = F.floor(_delay_micros() / F.lit(1_000_000)).cast("bigint")
    return deduped.where(is_late()).select(
        F.col("delivery_id").cast("bigint"), "code", "op", "received_at", delay.alias("delay_seconds")
    )
