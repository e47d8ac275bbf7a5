"""History jobs: the type-2 product history, the nutrition facts, merges and audits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfmart.layout import MEASURE_COLUMNS
from shelfmart.operators import history as ops
from shelfmart.operators.dims import brand_names, category_codes, country_codes, dim_brand, dim_category
from shelfmart.operators.dims import dim_country, dim_time, upsert_dimension, with_calendar, with_keys
from shelfmart.operators.ids import assign_dense_ids, max_id
from shelfmart.operators.lookup import lookup_ids
from shelfmart.plans.silver import bronze_feed, clean_feed
from shelfmart.session import job_output, materialize_table, side_by_side, temporary_tables
from shelfmart.sources.feed import read_table
from shelfmart.sources.sinks import open_table, read_back, write_table


@dataclass
class Revisions:
    """Clean revisions, their walk by date and the ids of the versions, each written once."""

    clean: DataFrame
    walked: DataFrame
    ids: DataFrame


def walk_revisions(clean: DataFrame) -> Revisions:
    clean = materialize_table(clean)
    walked = materialize_table(ops.walk_versions(ops.daily_records(clean)))
    return Revisions(clean, walked, ops.version_ids(walked, clean))


def write_history(spark: SparkSession, revisions: Revisions, location: str) -> DataFrame:
    """The type-2 history, written below ``location``.

    The lookup dimensions are built from all revisions, not from silver, so
    every version's keys can resolve.
    """
    clean = revisions.clean
    dims = side_by_side(
        {
            "brand": lambda: dim_brand(clean),
            "category": lambda: dim_category(clean),
            "country": lambda: dim_country(clean),
        }
    )
    history = ops.product_history(revisions.walked, clean, revisions.ids, **dims)
    write_table(history, f"{location}/product_history")
    return read_back(spark, f"{location}/product_history")


def write_snapshot(spark: SparkSession, revisions: Revisions, location: str) -> tuple[DataFrame, DataFrame]:
    """The nutrition facts and their date dimension, written below ``location``."""
    write_table(dim_time(revisions.clean), f"{location}/dim_time")
    times = read_back(spark, f"{location}/dim_time")
    path = f"{location}/fact_nutrition_snapshot"
    write_table(ops.nutrition_snapshot(revisions.walked, revisions.ids, times), path)
    return read_back(spark, path), times


@dataclass
class History:
    history: DataFrame
    snapshot: DataFrame
    dim_time: DataFrame


def build_history(spark: SparkSession, clean: DataFrame, location: str) -> History:
    """History and nutrition facts from all clean revisions, written below ``location``."""
    with temporary_tables(spark):
        revisions = walk_revisions(clean)
        history = write_history(spark, revisions, location)
        return History(history, *write_snapshot(spark, revisions, location))


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return clean_feed(bronze_feed(read_table(spark, tables, "product_feed")))


def history_of(spark: SparkSession, tables: str, job: str) -> History:
    return build_history(spark, _clean(spark, tables), job_output(spark, tables, job))


def history_alone(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """The history without the nutrition facts."""
    with temporary_tables(spark):
        return write_history(spark, walk_revisions(_clean(spark, tables)), job_output(spark, tables, job))


def snapshot_alone(spark: SparkSession, tables: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The nutrition facts and their date dimension without the history."""
    with temporary_tables(spark):
        return write_snapshot(spark, walk_revisions(_clean(spark, tables)), job_output(spark, tables, job))


def product_history_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 history of the current export."""
    return history_alone(spark, tables, "product_history_build")


def nutrition_snapshot_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nutrition facts per product and modification date."""
    return snapshot_alone(spark, tables, "nutrition_snapshot_build")[0]


def products_changed_brand_job(spark: SparkSession, tables: str) -> DataFrame:
    """Products whose versions carry two or more brands."""
    return ops.changed_brand(history_alone(spark, tables, "products_changed_brand"))


def nutrient_trend_by_year(snapshot: DataFrame, times: DataFrame) -> DataFrame:
    """Per calendar year: snapshots, mean sugars and salt (NaN and null ignored), anomalous rows."""
    from shelfmart.operators.quality import is_anomalous_json

    def clean(c):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    per_time = snapshot.groupBy("time_sk").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(clean("sugars_100g")).alias("sugars_sum"),
        F.count(clean("sugars_100g")).alias("sugars_n"),
        F.sum(clean("salt_100g")).alias("salt_sum"),
        F.count(clean("salt_100g")).alias("salt_n"),
        F.count_if(is_anomalous_json()).alias("anomalous"),
    )
    years = times.select(F.col("time_id").alias("time_sk"), "year")
    per_year = per_time.join(years, "time_sk").groupBy("year").agg(
        F.sum("snapshots").cast("bigint").alias("snapshots"),
        F.sum("sugars_sum").alias("sugars_sum"),
        F.sum("sugars_n").alias("sugars_n"),
        F.sum("salt_sum").alias("salt_sum"),
        F.sum("salt_n").alias("salt_n"),
        F.sum("anomalous").cast("bigint").alias("anomalous"),
    )
    return per_year.select(
        "year",
        "snapshots",
        F.try_divide(F.col("sugars_sum"), F.col("sugars_n").cast("double")).alias("avg_sugars_100g"),
        F.try_divide(F.col("salt_sum"), F.col("salt_n").cast("double")).alias("avg_salt_100g"),
        "anomalous",
    )


def nutrient_trend_by_year_job(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly sugar and salt means and anomalous snapshots."""
    return nutrient_trend_by_year(*snapshot_alone(spark, tables, "nutrient_trend_by_year"))


def history_current_mismatch_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver products whose current history version disagrees with silver."""
    from shelfmart.plans.jobs import silver

    history = history_alone(spark, tables, "history_current_mismatch")
    return ops.current_mismatch(silver(spark, tables, "history_current_mismatch"), history)


def history_validity_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 rule breaks in the previous history."""
    return ops.validity_problems(read_table(spark, tables, "product_history_prev"))


def prior_history_foreign_key_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """References of the previous history without a row in the previous dimensions."""
    history = read_table(spark, tables, "product_history_prev")
    return ops.dangling_references(
        history,
        [
            ("brand_sk", read_table(spark, tables, "mart_brand_prev"), "brand_id"),
            ("primary_category_sk", read_table(spark, tables, "mart_category_prev"), "category_id"),
            ("country_sk", read_table(spark, tables, "mart_country_prev"), "country_id"),
        ],
    )


# ---------------------------------------------------------------- dimension upserts


def extended_dimensions(previous: dict[str, DataFrame], rows: DataFrame) -> dict[str, DataFrame]:
    """The brand, country and category dimensions ``previous`` with the keys of ``rows`` added."""
    brand, country, category = previous["brand"], previous["country"], previous["category"]
    return side_by_side(
        {
            "brand": lambda: upsert_dimension(brand, brand_names(rows), "brand_key", "brand_id", ["brand_name"]),
            "country": lambda: upsert_dimension(country, country_codes(rows), "country_code", "country_id"),
            "category": lambda: upsert_dimension(category, category_codes(rows), "category_code", "category_id"),
        }
    )


def upserted_dimensions(spark: SparkSession, tables: str, silver: DataFrame) -> dict[str, DataFrame]:
    """The previous brand, country and category dimensions merged with this run's keys."""
    names = ("brand", "country", "category")
    return extended_dimensions({name: read_table(spark, tables, f"mart_{name}_prev") for name in names}, silver)


def _upsert_job(spark: SparkSession, tables: str, name: str) -> DataFrame:
    from shelfmart.plans.jobs import silver

    rows = silver(spark, tables, f"{name}_dim_upsert")
    merged = upserted_dimensions(spark, tables, rows)[name]
    path = job_output(spark, tables, f"{name}_dim_upsert", f"dim_{name}")
    write_table(merged, path)
    return read_back(spark, path)


def brand_dim_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Previous brand dimension merged with this run's brands, ids kept."""
    return _upsert_job(spark, tables, "brand")


def country_dim_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Previous country dimension merged with this run's countries, ids kept."""
    return _upsert_job(spark, tables, "country")


def category_dim_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Previous category dimension merged with this run's categories, ids kept."""
    return _upsert_job(spark, tables, "category")


def history_rows_of(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Silver rows as history candidates: name, the three surrogate ids and the change date."""
    keyed = with_keys(silver)
    keyed = lookup_ids(keyed, dims["brand"], "brand_key", "brand_key", "brand_id")
    keyed = lookup_ids(keyed, dims["category"], "category_key", "category_code", "category_id")
    keyed = lookup_ids(keyed, dims["country"], "country_key", "country_code", "country_id")
    return keyed.select(
        "code",
        F.col("product_name_clean").alias("product_name"),
        F.col("brand_id").alias("brand_sk"),
        F.col("category_id").alias("primary_category_sk"),
        F.col("country_id").alias("country_sk"),
        F.col("date_value").alias("d"),
    )


def merged_history(
    spark: SparkSession, tables: str, rows: DataFrame, location: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The previous history with the silver ``rows`` merged in, and its dimensions, all written."""
    dims = upserted_dimensions(spark, tables, rows)
    for name, df in dims.items():
        write_table(df, f"{location}/dim_{name}")
        dims[name] = read_back(spark, f"{location}/dim_{name}")
    merged = ops.merge_history(read_table(spark, tables, "product_history_prev"), history_rows_of(rows, dims))
    write_table(merged, f"{location}/product_history")
    return read_back(spark, f"{location}/product_history"), dims


def product_history_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the current silver products into the previous history."""
    from shelfmart.plans.jobs import silver

    job = "product_history_merge"
    return merged_history(spark, tables, silver(spark, tables, job), job_output(spark, tables, job))[0]


def daily_delivery_events(deliveries: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One change event per (code, arrival day): that day's winning usable delivery.

    The winner of a day has the newest modification time (null lowest), then
    the latest arrival, then the greatest delivery id.
    """
    from shelfmart.operators.deltas import converted_deliveries, dedup_deliveries

    return converted_events(converted_deliveries(dedup_deliveries(deliveries)), dims)


def converted_events(converted: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """:func:`daily_delivery_events` of deliveries that are deduplicated and converted already."""
    from shelfmart.operators.deltas import usable
    from shelfmart.operators.latest import latest_per_key

    rows = converted.where(usable())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86400)).cast("int"))
    rows = rows.withColumn("day", day)
    order = [
        F.col("last_modified_t").desc_nulls_last(),
        F.col("received_at").desc_nulls_last(),
        F.col("delivery_id").desc_nulls_last(),
    ]
    keyed = with_keys(latest_per_key(rows, ["code", "day"], order))
    keyed = lookup_ids(keyed, dims["brand"], "brand_key", "brand_key", "brand_id")
    keyed = lookup_ids(keyed, dims["category"], "category_key", "category_code", "category_id")
    keyed = lookup_ids(keyed, dims["country"], "country_key", "country_code", "country_id")
    return keyed.select(
        "code",
        "day",
        "op",
        F.col("date_value").alias("d"),
        F.col("product_name_clean").alias("product_name"),
        F.col("brand_id").alias("brand_sk"),
        F.col("category_id").alias("primary_category_sk"),
        F.col("country_id").alias("country_sk"),
    )


def replayed_history(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """The previous history after the month's deliveries, written.

    Surrogate ids of brands, categories and countries come from the previous
    dimensions merged with the keys of the current export and the deliveries.
    """
    from shelfmart.operators.deltas import converted_deliveries, dedup_deliveries
    from shelfmart.plans.jobs import silver

    location = job_output(spark, tables, job)
    deliveries = read_table(spark, tables, "feed_deltas")

    key_rows = silver(spark, tables, job).select("brands", "categories_tags", "countries_tags")
    delivered = converted_deliveries(dedup_deliveries(deliveries)).select("brands", "categories_tags", "countries_tags")
    dims = upserted_dimensions(spark, tables, key_rows.unionByName(delivered))
    for name, df in dims.items():
        write_table(df, f"{location}/dim_{name}")
        dims[name] = read_back(spark, f"{location}/dim_{name}")
    events = daily_delivery_events(deliveries, dims)
    replayed = ops.replay_daily(read_table(spark, tables, "product_history_prev"), events)
    write_table(replayed, f"{location}/product_history")
    return read_back(spark, f"{location}/product_history")


def history_replay_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the month's deliveries into the previous history, one merge per arrival day."""
    return replayed_history(spark, tables, "history_replay_daily")


# ---------------------------------------------------------------- appending nutrition facts

TIME_SCHEMA = "time_id long, date_value date, year int, month int, day int, week int"


def append_facts(spark: SparkSession, facts: DataFrame, location: str) -> DataFrame:
    """Append ``facts`` to the fact table below ``location``; returns it with its dates.

    ``facts`` has product_sk, date_value and the measures. New dates join the date dimension
    first, then facts whose version and date are not stored yet join the fact table. Both are
    appended after the greatest id so far and nothing stored is rewritten, so a rerun adds
    nothing, and one after a stop midway adds just what is missing.
    """
    measures = StructType([facts.schema[c] for c in MEASURE_COLUMNS])
    ids = StructType([StructField(c, LongType()) for c in ("fact_id", "product_sk", "time_sk")])
    time_path, fact_path = f"{location}/dim_time", f"{location}/fact_nutrition_snapshot"
    time_schema = StructType.fromDDL(TIME_SCHEMA)
    fact_schema = StructType([*ids, *measures])
    with temporary_tables(spark):
        facts = materialize_table(facts)
        times = open_table(spark, time_path, time_schema)
        dates = facts.select("date_value").distinct().join(times, "date_value", "left_anti")
        dates = assign_dense_ids(dates, ["date_value"], "time_id", start=max_id(times, "time_id") + 1)
        with_calendar(dates).select(time_schema.names).write.mode("append").parquet(time_path)
        times = open_table(spark, time_path, time_schema).select("date_value", F.col("time_id").alias("time_sk"))

        stored = open_table(spark, fact_path, fact_schema)
        new = facts.join(times, "date_value").drop("date_value").join(stored, ["product_sk", "time_sk"], "left_anti")
        new = assign_dense_ids(new, ["time_sk", "product_sk"], "fact_id", start=max_id(stored, "fact_id") + 1)
        new.select(fact_schema.names).write.mode("append").parquet(fact_path)
    return open_table(spark, fact_path, fact_schema).join(times, "time_sk")


def nutrition_snapshot_append_job(spark: SparkSession, tables: str) -> DataFrame:
    """Append the month's delivered measures to the fact table, tied to the version of their day."""
    from shelfmart.operators.deltas import converted_deliveries, dedup_deliveries, usable

    history = replayed_history(spark, tables, "nutrition_snapshot_append")
    deliveries = converted_deliveries(dedup_deliveries(read_table(spark, tables, "feed_deltas"))).where(usable())
    facts = ops.delivered_measures(deliveries, history)
    stored = append_facts(spark, facts, job_output(spark, tables, "nutrition_snapshot_append", "facts"))
    return stored.select("product_sk", "date_value", *MEASURE_COLUMNS)
