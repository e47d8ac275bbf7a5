"""Runnable jobs over a folder of Parquet tables.

Each job takes ``(spark, tables)``: the session and the folder that holds the
input tables (``product_feed.parquet`` and friends). Jobs that write tables put
them below :func:`shelfmart.session.job_output`, one folder per job and input, and
return the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.text import ascii_key

from shelfmart.operators.cleaning import rejected_records
from shelfmart.operators.dims import with_keys
from shelfmart.operators.product import product_rows, resolve_ids
from shelfmart.operators.quality import (
    anomalous_products,
    completeness_histogram,
    ratio_buckets,
    unparseable_numeric_report,
)
from shelfmart.plans import reports
from shelfmart.plans.mart import Mart, build_mart, refresh_counts, write_dimensions, write_products, write_report
from shelfmart.plans.mart import write_silver
from shelfmart.plans.silver import bronze_feed, clean_feed, latest_products, silver_from_exports
from shelfmart.session import job_output, temporary_tables
from shelfmart.sources.feed import read_table
from shelfmart.sources.sinks import read_back, write_table

FEED = "product_feed"
LEGACY_FEED = "legacy_feed"


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, FEED)


def _feed_path(tables: str, name: str = FEED) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def mart(spark: SparkSession, tables: str, job: str = "mart") -> Mart:
    """Build the mart of the current export below the job's output folder."""
    return build_mart(spark, _feed(spark, tables), job_output(spark, tables, job), _feed_path(tables))


def silver(spark: SparkSession, tables: str, job: str = "silver") -> DataFrame:
    """Silver of the current export, written once and read back."""
    bronze = bronze_feed(_feed(spark, tables))
    return write_silver(spark, bronze, job_output(spark, tables, job, "silver"))


# ---------------------------------------------------------------- feed layers


def bronze_feed_job(spark: SparkSession, tables: str) -> DataFrame:
    """The current export in the typed record layout, every row kept."""
    return bronze_feed(_feed(spark, tables))


def legacy_bronze_feed_job(spark: SparkSession, tables: str) -> DataFrame:
    """The older export, conformed by its own header to the same typed layout."""
    return bronze_feed(read_table(spark, tables, LEGACY_FEED))


def clean_feed_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean records of the current export, every revision kept."""
    return clean_feed(bronze_feed(_feed(spark, tables)))


def latest_product_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """The newest clean record per code."""
    return latest_products(clean_feed(bronze_feed(_feed(spark, tables))))


def silver_products_job(spark: SparkSession, tables: str) -> DataFrame:
    """The silver table, written and read back."""
    return silver(spark, tables, "silver_products")


def multi_feed_silver_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver of the current and the older export together."""
    combined = silver_from_exports(_feed(spark, tables), read_table(spark, tables, LEGACY_FEED))
    path = job_output(spark, tables, "multi_feed_silver", "silver")
    write_table(combined, path)
    return read_back(spark, path)


def quarantine_rejected_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows dropped by the silver filters, with the reason, written to quarantine."""
    path = job_output(spark, tables, "quarantine_rejected_records", "quarantine")
    write_table(rejected_records(bronze_feed(_feed(spark, tables))), path)
    return read_back(spark, path)


def unparseable_numeric_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Present-but-unconvertible raw values per numeric column."""
    return unparseable_numeric_report(_feed(spark, tables))


def ascii_match_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ASCII matching key of every distinct raw brand text."""
    raw = _feed(spark, tables).select(F.col("brands").alias("raw_text")).where(F.col("raw_text").isNotNull())
    return raw.distinct().select("raw_text", ascii_key("raw_text").alias("key"))


def dimension_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    """Brand, category, country and date keys of each silver product."""
    rows = with_keys(silver(spark, tables, "dimension_keys"))
    return rows.select("code", "brand_key", "category_key", "country_key", "date_value")


# ---------------------------------------------------------------- mart


def build_mart_job(spark: SparkSession, tables: str) -> DataFrame:
    """The whole batch job; returns the product table."""
    return mart(spark, tables, "build_mart").dim_product


def mart_refresh_rerun_job(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the mart in place and report each table's row count as read back."""
    built = mart(spark, tables, "mart_refresh")
    return refresh_counts(spark, built)


def quality_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    """The run's quality report, saved as JSON beside silver, which is all that it needs."""
    job = "quality_metrics"
    rows = silver(spark, tables, job)
    return write_report(spark, rows, _feed(spark, tables), job_output(spark, tables, job), _feed_path(tables))


def _dimension_job(spark: SparkSession, tables: str, name: str) -> DataFrame:
    rows = silver(spark, tables, f"{name}_build")
    with temporary_tables(spark):
        return write_dimensions(spark, rows, job_output(spark, tables, f"{name}_build"), [name])[name]


def dim_brand_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Brand dimension of silver: one row and a dense id per brand key."""
    return _dimension_job(spark, tables, "dim_brand")


def dim_country_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Country dimension of silver's first country tags."""
    return _dimension_job(spark, tables, "dim_country")


def dim_category_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Category dimension of silver's first category tags."""
    return _dimension_job(spark, tables, "dim_category")


def dim_time_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Date dimension of the modification dates observed in silver."""
    return _dimension_job(spark, tables, "dim_time")


def dim_product_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Product table: one row per silver product with its four dimension ids and measures."""
    location = job_output(spark, tables, "dim_product_build")
    rows = silver(spark, tables, "dim_product_build")
    with temporary_tables(spark):
        dims = write_dimensions(spark, rows, location)
        return write_products(spark, rows, dims, location)


# ---------------------------------------------------------------- reports


def _products_with(spark: SparkSession, tables: str, job: str, *names: str) -> list[DataFrame]:
    """Product rows with the ids of the dimensions ``names``, and those dimensions; no others are built."""
    rows = silver(spark, tables, job)
    with temporary_tables(spark):
        dims = write_dimensions(spark, rows, job_output(spark, tables, job), list(names)) if names else {}
    by_role = {name.removeprefix("dim_"): dim for name, dim in dims.items()}
    return [product_rows(resolve_ids(rows, **by_role)), *dims.values()]


def top_brands_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten brands with the most products in the mart."""
    return reports.top_brands(*_products_with(spark, tables, "top_brands_report", "dim_brand"))


def nutriscore_by_country_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nutri-Score grade distribution per country."""
    return reports.nutriscore_by_country(*_products_with(spark, tables, "nutriscore_by_country_report", "dim_country"))


def sweetest_products_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten products with the most sugars per 100 g."""
    return reports.sweetest_products(*_products_with(spark, tables, "sweetest_products_report"))


def quality_preview_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ten silver rows with their quality columns, smallest codes first."""
    return reports.quality_preview(silver(spark, tables, "quality_preview"))


def anomaly_rate_by_brand_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per brand, products with a nutritional anomaly and their share."""
    return reports.anomaly_rate_by_brand(*_products_with(spark, tables, "anomaly_rate_by_brand", "dim_brand"))


def completeness_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per country, mean completeness and fully complete products."""
    return reports.completeness_by_country(*_products_with(spark, tables, "completeness_by_country", "dim_country"))


def nutriscore_by_category_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nutri-Score grade distribution per main category."""
    return reports.nutriscore_by_category(*_products_with(spark, tables, "nutriscore_by_category", "dim_category"))


def nutrient_profile_by_category_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sugar and salt statistics per main category."""
    return reports.nutrient_profile_by_category(*_products_with(spark, tables, "nutrient_profile_by_category", "dim_category"))


def products_modified_per_month_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mart products per calendar month of their last modification."""
    return reports.products_modified_per_month(*_products_with(spark, tables, "products_modified_per_month", "dim_time"))


def nova_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    """NOVA group distribution per country, groups compared as stored."""
    return reports.nova_by_country(*_products_with(spark, tables, "nova_by_country", "dim_country"))


def grade_crosstab_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver products per (Nutri-Score, Eco-Score) pair."""
    return reports.grade_crosstab(silver(spark, tables, "grade_crosstab"))


def revision_depth_histogram_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many codes have one, two or more clean records."""
    return reports.revision_depth_histogram(clean_feed(bronze_feed(_feed(spark, tables))))


def bronze_duplicate_codes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Codes with more than one clean record, with distinct timestamps."""
    return reports.bronze_duplicate_codes(clean_feed(bronze_feed(_feed(spark, tables))))


def quarantine_anomalous_products_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver products breaking a nutritional rule, written to a review table."""
    path = job_output(spark, tables, "quarantine_anomalous_products", "review")
    write_table(anomalous_products(silver(spark, tables, "quarantine_anomalous_products")), path)
    return read_back(spark, path)


def salt_sodium_ratio_buckets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver products per position relative to the salt-to-sodium band."""
    return ratio_buckets(silver(spark, tables, "salt_sodium_ratio_buckets"))


def completeness_histogram_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver products and anomalies per completeness score value."""
    return completeness_histogram(silver(spark, tables, "completeness_histogram"))


def timestamp_tie_codes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Codes whose newest record is chosen by the row-id tie-break."""
    return reports.timestamp_tie_codes(clean_feed(bronze_feed(_feed(spark, tables))))


def dimension_key_rejections_job(spark: SparkSession, tables: str) -> DataFrame:
    """Why silver products miss a dimension id: no value, rejected or matched."""
    return reports.dimension_key_rejections(silver(spark, tables, "dimension_key_rejections"))


def mart_constraint_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Constraint checks of the built mart, one count per check."""
    from shelfmart.operators.audits import audit_mart

    return audit_mart(mart(spark, tables, "mart_constraint_audit").tables())


def brand_spelling_variants_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw brand spellings that fold into the same key, over all clean revisions."""
    return reports.brand_spelling_variants(clean_feed(bronze_feed(_feed(spark, tables))))


def rejected_country_tags_job(spark: SparkSession, tables: str) -> DataFrame:
    """Country tags of silver products that get no country id, with product counts."""
    return reports.rejected_country_tags(silver(spark, tables, "rejected_country_tags"))
