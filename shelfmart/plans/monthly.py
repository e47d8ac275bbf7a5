"""The monthly production run: every stored table brought up to date with the month's deliveries.

A month's tables are written to a folder of their own, each from the tables of the month before,
which stay as they are. A run that stopped midway is therefore simply started again: it keeps
the tables that are finished and builds the others. Once all are, it changes nothing.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import history as history_ops
from shelfmart.operators.deltas import apply_converted, converted_deliveries, dedup_deliveries, usable
from shelfmart.operators.dims import keyed_once, with_keys
from shelfmart.operators.product import resolve_ids
from shelfmart.operators.quality import quality_report
from shelfmart.plans import history
from shelfmart.plans.deltas import DELTAS, refreshed_dimensions, refreshed_products
from shelfmart.plans.jobs import FEED
from shelfmart.plans.mart import build_keyed_mart
from shelfmart.session import job_output, materialize_table, temporary_tables
from shelfmart.sources.feed import read_table
from shelfmart.sources.sinks import read_back, write_json_report, write_once

#: The stored tables and the columns by which their rows are told apart.
TABLE_KEYS = {
    "silver": ["code"],
    "dim_brand": ["brand_key"],
    "dim_country": ["country_code"],
    "dim_category": ["category_code"],
    "dim_time": ["date_value"],
    "dim_product": ["product_code"],
    "product_history": ["product_sk"],
    "fact_nutrition_snapshot": ["product_sk", "time_sk"],
}
#: Dimensions that the ids in the history refer to, stored as ``history_brand`` and so on.
HISTORY_DIMENSIONS = ["brand", "country", "category"]


def first_month(spark: SparkSession, tables: str, location: str) -> dict[str, DataFrame]:
    """The stored tables after a full export, before any delivery; there are no facts yet."""
    with temporary_tables(spark):
        export = read_table(spark, tables, FEED)
        built, keyed = build_keyed_mart(spark, export, location, f"{tables.rstrip('/')}/{FEED}.parquet")
        versions, dims = history.merged_history(spark, tables, keyed, f"{location}/history")
    return {
        "silver": built.silver,
        **built.tables(),
        "product_history": versions,
        **{f"history_{name}": dims[name] for name in HISTORY_DIMENSIONS},
    }


def update_month(
    spark: SparkSession, before: dict[str, DataFrame], deliveries: DataFrame, location: str, label: str, export_rows: int
) -> dict[str, DataFrame]:
    """All stored tables after the month's ``deliveries``, written below ``location``.

    ``before`` holds the tables that :func:`first_month` or an earlier call returned. Ids of
    rows that exist already stay. The quality report of the updated silver is saved as JSON in
    ``quality_report``, under the name ``label`` and with ``export_rows`` and the deliveries as
    its records. Redelivered copies count once.
    """

    def once(name: str, build) -> DataFrame:
        return write_once(spark, f"{location}/{name}", build)

    with temporary_tables(spark):
        # Converted and keyed once: silver, the history and the facts all read the deliveries.
        converted = materialize_table(with_keys(converted_deliveries(dedup_deliveries(deliveries))))
        silver = once("silver", lambda: apply_converted(before["silver"], converted))
        after = {"silver": silver}
        keyed = keyed_once(silver)
        for name, rows in refreshed_dimensions(before, keyed).items():
            after[name] = once(name, lambda: rows.drop("is_new"))  # tells of one run, not of the table
        dims = [after[name] for name in ("dim_brand", "dim_country", "dim_category", "dim_time")]
        after["dim_product"] = once(
            "dim_product", lambda: refreshed_products(before["dim_product"], silver, resolve_ids(silver, *dims))
        )

        known = {name: before[f"history_{name}"] for name in HISTORY_DIMENSIONS}
        for name, rows in history.extended_dimensions(known, converted).items():
            known[name] = after[f"history_{name}"] = once(f"history_{name}", lambda: rows.drop("is_new"))
        after["product_history"] = once(
            "product_history",
            lambda: history_ops.replay_daily(before["product_history"], history.converted_events(converted, known)),
        )

        # Facts are appended, to a copy of the earlier ones.
        for name in ("fact_nutrition_snapshot", "fact_dates"):
            if name in before:
                once(f"facts/{name.replace('fact_dates', 'dim_time')}", lambda: before[name])
        facts = history_ops.delivered_measures(converted.where(usable()), after["product_history"])
        history.append_facts(spark, facts, f"{location}/facts")
        after["fact_nutrition_snapshot"] = read_back(spark, f"{location}/facts/fact_nutrition_snapshot")
        after["fact_dates"] = read_back(spark, f"{location}/facts/dim_time")

        write_json_report(quality_report(silver, export_rows + converted.count(), label), f"{location}/quality_report")
    return after


def table_changes(name: str, keys: list[str], before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows of a table were added, changed, removed, and there before and after.

    A row has changed when any column that both states have differs; nulls equal each other,
    and so do NaNs.
    """
    shared = [c for c in after.columns if c in before.columns and c not in keys]
    was = before.select(*keys, F.struct(F.lit(True), *shared).alias("was"))
    now = after.select(*keys, F.struct(F.lit(True), *shared).alias("now"))
    there_before, there_after = F.col("was").isNotNull(), F.col("now").isNotNull()
    counts = {
        "rows_before": there_before,
        "rows_added": there_after & ~there_before,
        "rows_changed": there_before & there_after & ~F.col("was").eqNullSafe(F.col("now")),
        "rows_removed": there_before & ~there_after,
        "rows_after": there_after,
    }
    return was.join(now, keys, "full_outer").agg(
        F.lit(name).alias("table_name"), *[F.count_if(test).alias(count) for count, test in counts.items()]
    )


def month_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """What an update changed in each stored table; one that did not exist before had no rows."""
    return reduce(
        DataFrame.unionByName,
        [table_changes(name, keys, before.get(name, after[name].limit(0)), after[name]) for name, keys in TABLE_KEYS.items()],
    )


def mart_month_update_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the full export, update every table with the month's deliveries and report the changes.

    Each call is a new run with a folder of its own.
    """
    location = job_output(spark, tables, "mart_month_update", uuid4().hex)
    before = first_month(spark, tables, f"{location}/export")
    export_rows = read_table(spark, tables, FEED).count()
    after = update_month(spark, before, read_table(spark, tables, DELTAS), f"{location}/month", tables, export_rows)
    return materialize_table(month_changes(before, after))
