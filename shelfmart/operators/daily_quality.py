"""The quality of silver at the end of every delivery day, from changes alone.

Silver is counted once. After that, a day only changes the products whose winning record it
replaces: the figures of the old record are withdrawn and those of the new one added. Running
totals over the days then give each day's report without building silver again.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.rules import salt_out_of_bounds, salt_sodium_inconsistent, sugars_out_of_bounds
from shelfmart.layout import PRESENCE_FLAGS
from shelfmart.operators.deltas import converted_deliveries, usable
from shelfmart.operators.scoring import with_presence_flags

ANOMALIES = {
    "sugars_out_of_bounds": sugars_out_of_bounds,
    "salt_out_of_bounds": salt_out_of_bounds,
    "salt_sodium_inconsistent": salt_sodium_inconsistent,
}
#: What a product adds to the report; a deleted one adds nothing.
FIGURES = ["products", "flags", *ANOMALIES]


def arrival_day() -> Column:
    """UTC date of ``received_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86400)).cast("int"))


def _figures(present: Column) -> list[Column]:
    values = {
        "products": F.lit(1),
        "flags": reduce(add, [F.col(c) for c in PRESENCE_FLAGS]),
        **{name: F.coalesce(rule(), F.lit(False)).cast("int") for name, rule in ANOMALIES.items()},
    }
    return [F.when(present, values[name]).otherwise(0).cast("long").alias(name) for name in FIGURES]


def _records(silver: DataFrame, deliveries: DataFrame, first_day: date | None) -> DataFrame:
    """(code, day, record) of silver, whose day is null, and of usable deliveries.

    Of two records of a product the greater one wins: the later modification, then a delivery
    before the export's row, then the later arrival, then the greater delivery id.
    """

    def record(received_at: Column, delivery_id: Column, delivered: int, present: Column) -> Column:
        order = [
            F.col("last_modified_t"),
            F.lit(delivered).alias("delivered"),
            received_at.cast("timestamp").alias("received_at"),
            delivery_id.cast("long").alias("delivery_id"),
        ]
        return F.struct(*order, *_figures(present)).alias("record")

    delivered = with_presence_flags(converted_deliveries(deliveries).where(usable()))
    changes = delivered.select(
        "code",
        F.coalesce(arrival_day(), F.lit(first_day)).cast("date").alias("day"),
        record(F.col("received_at"), F.col("delivery_id"), 1, F.col("op") == "upsert"),
    )
    touched = silver.join(changes.select("code").distinct(), "code", "left_semi")
    return changes.unionByName(
        touched.select("code", F.lit(None).cast("date").alias("day"), record(F.lit(None), F.lit(None), 0, F.lit(True)))
    )


def daily_changes(silver: DataFrame, deliveries: DataFrame, first_day: date | None = None) -> DataFrame:
    """What each day's deliveries add to the figures of silver; negative where they lower them.

    A product has one record per day at most once the day's best is found, which happens before
    the shuffle, so a code with very many deliveries costs no more than the days of the period.
    Deliveries without an arrival time count on ``first_day``.
    """
    best = _records(silver, deliveries, first_day).groupBy("code", "day").agg(F.max("record").alias("record"))
    order = Window.partitionBy("code").orderBy(F.col("day").asc_nulls_first())
    winner = F.max("record").over(order.rowsBetween(Window.unboundedPreceding, 0))
    states = best.withColumn("now", winner).withColumn("before", F.lag("now").over(order))
    return (
        states.where("day is not null")
        .groupBy("day")
        .agg(*[F.sum(F.col("now")[f] - F.coalesce(F.col("before")[f], F.lit(0))).alias(f) for f in FIGURES])
    )


def daily_reports(silver: DataFrame, deliveries: DataFrame, export_rows: int) -> DataFrame:
    """One quality report per arrival day, describing silver at the end of that day.

    ``silver`` has one row per code, ``deliveries`` one per delivery id, and ``export_rows``
    counts the records of the export. Late deliveries count from the day they arrive. A day
    whose deliveries change nothing repeats the figures of the day before. Deliveries without
    an arrival time count from the first day on. Without deliveries there is no report.
    """
    first_day = deliveries.agg(F.min(arrival_day())).first()[0]
    day = F.coalesce(arrival_day(), F.lit(first_day)).cast("date").alias("day")
    arrived = deliveries.select(day).where("day is not null").groupBy("day").agg(F.count("*").alias("arrived"))
    start = with_presence_flags(silver).select(*_figures(F.lit(True))).agg(*[F.sum(f).alias(f"{f}_start") for f in FIGURES])
    changes = arrived.join(daily_changes(silver, deliveries, first_day), "day", "left").crossJoin(F.broadcast(start))  # one row
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day

    def total(name: str) -> Column:
        return F.coalesce(f"{name}_start", F.lit(0)) + F.coalesce(F.sum(name).over(so_far), F.lit(0))

    return changes.select(
        "day", (F.lit(export_rows) + F.sum("arrived").over(so_far)).alias("bronze_count"), *[total(f).alias(f) for f in FIGURES]
    ).select(
        F.col("day").alias("report_date"),
        F.col("bronze_count").cast("long").alias("bronze_count"),
        F.col("products").alias("silver_count"),
        F.lit(0).cast("long").alias("duplicates_after_dedup"),  # one winner per code
        F.try_divide(F.col("flags").cast("double"), F.col("products").cast("double") * F.lit(5.0)).alias(
            "avg_completeness_score"
        ),
        F.struct(*ANOMALIES).alias("anomalies"),
    )
