"""Jobs for the approximate summaries and the Nutri-Score model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import sketches as ops
from shelfmart.operators.model import train_grade_model
from shelfmart.plans.silver import bronze_feed, clean_feed
from shelfmart.session import job_output
from shelfmart.sources.feed import read_table
from shelfmart.sources.sinks import read_back, write_json_report, write_table


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return clean_feed(bronze_feed(read_table(spark, tables, "product_feed")))


def approx_distinct_codes_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct products per country over all revisions."""
    return ops.approx_distinct_codes_by_country(_clean(spark, tables))


def approx_sugar_quantiles_by_category_job(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate sugar median and 90th percentile per category."""
    from shelfmart.plans.jobs import silver

    return ops.approx_sugar_quantiles_by_category(silver(spark, tables, "approx_sugar_quantiles_by_category"))


def approx_brand_heavy_hitters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Brands holding at least one percent of all records, estimated in one pass."""
    return ops.approx_brand_heavy_hitters(_clean(spark, tables))


def nutriscore_grade_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted grades of silver products without a letter grade.

    The held-out evaluation (rows, accuracy, share of the most common grade)
    is written as JSON beside the predictions.
    """
    from shelfmart.plans.jobs import silver

    location = job_output(spark, tables, "nutriscore_grade_model")
    model = train_grade_model(silver(spark, tables, "nutriscore_grade_model"))
    write_json_report(model.evaluation, f"{location}/evaluation")
    write_table(model.predictions, f"{location}/predictions")
    return read_back(spark, f"{location}/predictions")
