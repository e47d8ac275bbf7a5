"""Lookup dimensions: brand, country, category and date, with dense ids.

Each dimension is a distinct set of natural keys derived from product rows
(silver for the mart, all clean revisions for the history). Distinct keys are
found with a partial (map-side) aggregation, so a brand or country holding a
large share of rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import calendar_parts, epoch_to_date
from shelfmart.functions.text import (
    brand_key,
    brand_name,
    category_key,
    country_key,
    valid_brand_key,
    valid_category_key,
    valid_country_key,
)
from shelfmart.operators.ids import assign_dense_ids, max_id
from shelfmart.session import materialize_table


def key_columns() -> dict[str, Column]:
    """The four natural keys of a product row, exactly as the dimensions match them."""
    return {
        "brand_key": brand_key("brands"),
        "category_key": category_key("categories_tags"),
        "country_key": country_key("countries_tags"),
        "date_value": epoch_to_date("last_modified_t"),
    }


def key_of(rows: DataFrame, name: str) -> Column:
    """The natural key ``name`` of ``rows``: their column of that name, else derived from the texts."""
    return F.col(name) if name in rows.columns else key_columns()[name]


def with_keys(df: DataFrame) -> DataFrame:
    """``df`` with its four natural keys; those that it has already are not derived again."""
    return df.withColumns({name: key_of(df, name) for name in key_columns()})


def keyed_once(rows: DataFrame) -> DataFrame:
    """Code, names and natural keys of product rows, written once for the steps that each need them."""
    return materialize_table(with_keys(rows).select("code", "product_name_clean", "brands", *key_columns()))


def brand_candidates(rows: DataFrame) -> DataFrame:
    """(brand_name, brand_key) of every row with a brand whose key is valid."""
    cands = rows.where(F.col("brands").isNotNull()).select(
        brand_name("brands").alias("brand_name"), key_of(rows, "brand_key").alias("brand_key")
    )
    return cands.where(valid_brand_key("brand_key"))


def brand_names(rows: DataFrame) -> DataFrame:
    """One row per valid brand key with its smallest display name (binary order)."""
    return brand_candidates(rows).groupBy("brand_key").agg(F.min("brand_name").alias("brand_name"))


def country_codes(rows: DataFrame) -> DataFrame:
    """Distinct country codes of the first country tag of each row."""
    codes = rows.select(key_of(rows, "country_key").alias("country_code"))
    return codes.where(valid_country_key("country_code")).distinct()


def category_codes(rows: DataFrame) -> DataFrame:
    """Distinct category codes of the first category tag of each row."""
    codes = rows.select(key_of(rows, "category_key").alias("category_code"))
    return codes.where(valid_category_key("category_code")).distinct()


def dates(rows: DataFrame) -> DataFrame:
    """Distinct observed modification dates."""
    d = rows.select(key_of(rows, "date_value").alias("date_value"))
    return d.where(F.col("date_value").isNotNull()).distinct()


def dim_brand(rows: DataFrame) -> DataFrame:
    """Brand dimension: ``brand_id`` 1..n by ascending ``brand_key``."""
    return assign_dense_ids(brand_names(rows), ["brand_key"], "brand_id").select(
        "brand_id", "brand_name", "brand_key"
    )


def dim_country(rows: DataFrame) -> DataFrame:
    """Country dimension: ``country_id`` 1..n by ascending ``country_code``."""
    return assign_dense_ids(country_codes(rows), ["country_code"], "country_id")


def dim_category(rows: DataFrame) -> DataFrame:
    """Category dimension: ``category_id`` 1..n by ascending ``category_code``."""
    return assign_dense_ids(category_codes(rows), ["category_code"], "category_id")


def with_calendar(df: DataFrame, date_column: str = "date_value") -> DataFrame:
    return df.withColumns(calendar_parts(date_column))


def dim_time(rows: DataFrame) -> DataFrame:
    """Date dimension of the observed dates: ``time_id`` 1..n by date, calendar parts."""
    numbered = assign_dense_ids(dates(rows), ["date_value"], "time_id")
    return with_calendar(numbered).select("time_id", "date_value", "year", "month", "day", "week")


def upsert_dimension(
    previous: DataFrame,
    current: DataFrame,
    key: str,
    id_column: str,
    keep_previous: list[str] | None = None,
) -> DataFrame:
    """Merge this run's natural keys into a previous dimension, keeping its ids.

    Previous rows stay unchanged, even when this run lacks their key; keys only
    in this run are numbered after the previous maximum id in ascending key
    order. ``is_new`` marks the added rows. Rerunning with the output as the
    previous table adds nothing.
    """
    keep_previous = keep_previous or []
    prev = previous.select(id_column, *keep_previous, key)
    added = current.join(prev.select(key), key, "left_anti")
    start = max_id(prev, id_column) + 1
    numbered = assign_dense_ids(added.select(key, *keep_previous), [key], id_column, start=start)
    columns = [id_column, *keep_previous, key]
    return prev.select(*columns, F.lit(False).alias("is_new")).unionByName(
        numbered.select(*columns, F.lit(True).alias("is_new"))
    )
