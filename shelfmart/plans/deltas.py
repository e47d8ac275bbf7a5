"""Jobs over the month's change deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.layout import PRODUCT_COLUMNS
from shelfmart.operators import deltas as ops
from shelfmart.operators.daily_quality import daily_reports
from shelfmart.operators.dims import dates, upsert_dimension, with_calendar
from shelfmart.operators.ids import assign_dense_ids, max_id
from shelfmart.operators.product import product_rows, resolve_ids
from shelfmart.plans.history import extended_dimensions
from shelfmart.plans.silver import bronze_feed, clean_feed, latest_products
from shelfmart.session import job_output
from shelfmart.sources.feed import read_table
from shelfmart.sources.sinks import open_table, read_back, write_table

DELTAS = "feed_deltas"


def deduplicated_deliveries(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """Deliveries reduced to one row per delivery id, written and read back."""
    path = job_output(spark, tables, job, "deliveries")
    write_table(ops.dedup_deliveries(read_table(spark, tables, DELTAS)), path)
    return read_back(spark, path)


def delta_deliveries_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Change deliveries reduced to one row per delivery id, written."""
    return deduplicated_deliveries(spark, tables, "delta_deliveries_dedup")


def applied_silver(spark: SparkSession, tables: str, job: str) -> tuple[DataFrame, DataFrame]:
    """(silver before, silver after the deliveries), both written and read back."""
    from shelfmart.plans.jobs import silver

    before = silver(spark, tables, job)
    deliveries = deduplicated_deliveries(spark, tables, job)
    path = job_output(spark, tables, job, "silver_applied")
    write_table(ops.apply_deliveries(before, deliveries), path)
    return before, read_back(spark, path)


def delta_apply_silver_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver after the month's upserts and deletes, written."""
    return applied_silver(spark, tables, "delta_apply_silver")[1]


def delta_change_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Products inserted, updated, deleted and unchanged by the deliveries."""
    before, after = applied_silver(spark, tables, "delta_change_summary")
    return ops.change_summary(before, after)


def append_daily_reports(spark: SparkSession, reports: DataFrame, path: str) -> DataFrame:
    """Add the reports of days that the table at ``path`` lacks; stored days stay as they are."""
    stored = open_table(spark, path, reports.schema)
    known = stored.select("report_date")
    # One file, which appears whole or not at all.
    reports.join(known, "report_date", "left_anti").select(reports.columns).coalesce(1).write.mode("append").parquet(path)
    return open_table(spark, path, reports.schema)


def quality_report_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """The quality report of silver at the end of every delivery day, kept as a growing table."""
    from shelfmart.plans.jobs import silver

    job = "quality_report_daily"
    export_rows = read_table(spark, tables, "product_feed").count()
    deliveries = deduplicated_deliveries(spark, tables, job)
    reports = daily_reports(silver(spark, tables, job), deliveries, export_rows)
    return append_daily_reports(spark, reports, job_output(spark, tables, job, "reports"))


def late_deliveries_job(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries that arrived more than a day after the product was modified."""
    return ops.late_deliveries(ops.dedup_deliveries(read_table(spark, tables, DELTAS)))


def legacy_only_codes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Codes whose newest clean record exists only in the older export."""
    legacy = latest_products(clean_feed(bronze_feed(read_table(spark, tables, "legacy_feed"))))
    current = clean_feed(bronze_feed(read_table(spark, tables, "product_feed"))).select("code").distinct()
    only = legacy.join(current, "code", "left_anti")
    return only.select("code", F.col("last_modified_t").alias("legacy_last_modified_t"), "product_name_clean")


def refreshed_dimensions(previous: dict[str, DataFrame], rows: DataFrame) -> dict[str, DataFrame]:
    """The four mart dimensions with the keys of ``rows`` added; previous ids stay."""
    lookups = {name: previous[f"dim_{name}"] for name in ("brand", "country", "category")}
    times = upsert_dimension(previous["dim_time"], dates(rows), "date_value", "time_id")
    return {
        **{f"dim_{name}": dim for name, dim in extended_dimensions(lookups, rows).items()},
        "dim_time": with_calendar(times),
    }


def refreshed_products(previous_products: DataFrame, codes: DataFrame, resolved_rows: DataFrame) -> DataFrame:
    """Product rows keeping previous product ids and numbering new codes after them.

    ``codes`` holds the ``code`` of every resolved row, from a table that is cheap to read.
    """
    known = previous_products.select("product_code", "product_id")
    fresh = codes.select(F.col("code").alias("product_code")).join(known, "product_code", "left_anti")
    start = max_id(previous_products, "product_id") + 1
    added = assign_dense_ids(fresh, ["product_code"], "product_id", start=start)
    ids = known.unionByName(added)
    return product_rows(resolved_rows).join(ids, "product_code").select(*PRODUCT_COLUMNS)


def dim_product_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the mart after the month's changes, keeping existing ids."""
    from shelfmart.plans.jobs import mart

    job = "dim_product_upsert"
    previous = mart(spark, tables, job)
    deliveries = deduplicated_deliveries(spark, tables, job)
    location = job_output(spark, tables, job, "refreshed")
    write_table(ops.apply_deliveries(previous.silver, deliveries), f"{location}/silver")
    merged = read_back(spark, f"{location}/silver")
    dims = refreshed_dimensions(previous.tables(), merged)
    for name, df in dims.items():
        write_table(df, f"{location}/{name}")
        dims[name] = read_back(spark, f"{location}/{name}")
    resolved = resolve_ids(merged, dims["dim_brand"], dims["dim_country"], dims["dim_category"], dims["dim_time"])
    write_table(refreshed_products(previous.dim_product, merged, resolved), f"{location}/dim_product")
    return read_back(spark, f"{location}/dim_product")
