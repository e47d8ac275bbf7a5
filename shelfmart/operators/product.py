"""The product table: one row per silver product with its dimension ids and measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.layout import NUTRIENT_COLUMNS, PRODUCT_COLUMNS
from shelfmart.operators.dims import with_keys
from shelfmart.operators.ids import assign_dense_ids
from shelfmart.operators.lookup import lookup_ids


def resolve_ids(
    silver: DataFrame,
    brand: DataFrame | None = None,
    country: DataFrame | None = None,
    category: DataFrame | None = None,
    time: DataFrame | None = None,
) -> DataFrame:
    """Silver rows with ``brand_id``, ``country_id``, ``category_id`` and ``time_id``.

    A null key, or one that its dimension rejected, gives a null id. So does a dimension that
    is left out, for reports that don't use it.
    """
    rows = with_keys(silver)
    for dim, key, dim_key, id_column in (
        (brand, "brand_key", "brand_key", "brand_id"),
        (country, "country_key", "country_code", "country_id"),
        (category, "category_key", "category_code", "category_id"),
        (time, "date_value", "date_value", "time_id"),
    ):
        if dim is None:
            rows = rows.withColumn(id_column, F.lit(None).cast("bigint"))
        else:
            rows = lookup_ids(rows, dim, key, dim_key, id_column)
    return rows


def product_rows(resolved: DataFrame) -> DataFrame:
    """Product columns (all but ``product_id``) from resolved silver rows."""
    return resolved.select(
        F.col("code").alias("product_code"),
        F.col("product_name_clean").alias("product_name"),
        "brand_id",
        "country_id",
        "category_id",
        "time_id",
        "nutriscore_grade",
        "ecoscore_grade",
        F.col("nova_group").cast("string").alias("nova_group"),
        *NUTRIENT_COLUMNS,
        "completeness_score",
        "quality_issues_json",
    )


def dim_product(
    silver: DataFrame,
    brand: DataFrame,
    country: DataFrame,
    category: DataFrame,
    time: DataFrame,
) -> DataFrame:
    """Product table with ``product_id`` 1..n by ascending product code.

    Only the codes are sorted and numbered; the wide rows get their ids by a join.
    """
    rows = product_rows(resolve_ids(silver, brand, country, category, time))
    ids = assign_dense_ids(silver.select(F.col("code").alias("product_code")), ["product_code"], "product_id")
    return rows.join(ids, "product_code").select(*PRODUCT_COLUMNS)
