"""Quality measures of a run: layer counts, duplicates, completeness, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.numbers import is_unparsed, to_double, to_long
from shelfmart.functions.rules import (
    ANOMALY_TRUE,
    salt_out_of_bounds,
    salt_sodium_inconsistent,
    salt_sodium_ratio,
    sugars_out_of_bounds,
)
from shelfmart.layout import NUMERIC_COLUMNS, PRESENCE_FLAGS, TIME_COLUMN


def quality_report(silver: DataFrame, bronze_count: int, input_path: str) -> DataFrame:
    """One-row run report over silver.

    Silver is grouped by code once; that single pass gives the row count, the
    number of codes occurring more than once, the mean completeness (as an
    integer flag total over ``5 * rows``, so the result does not depend on
    summation order) and the three anomaly counts.
    """
    flag_total = sum((F.col(c) for c in PRESENCE_FLAGS[1:]), F.col(PRESENCE_FLAGS[0]))
    per_code = silver.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(flag_total).alias("flags"),
        F.count_if(sugars_out_of_bounds()).alias("sugars"),
        F.count_if(salt_out_of_bounds()).alias("salt"),
        F.count_if(salt_sodium_inconsistent()).alias("ratio"),
    )
    rows = F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")
    return per_code.agg(
        F.lit(input_path).alias("input_path"),
        F.lit(bronze_count).cast("bigint").alias("bronze_count"),
        rows.alias("silver_count"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("duplicates_after_dedup"),
        F.try_divide(F.sum("flags").cast("double"), F.sum("rows").cast("double") * F.lit(5.0)).alias(
            "avg_completeness_score"
        ),
        F.struct(
            F.coalesce(F.sum("sugars"), F.lit(0)).cast("bigint").alias("sugars_out_of_bounds"),
            F.coalesce(F.sum("salt"), F.lit(0)).cast("bigint").alias("salt_out_of_bounds"),
            F.coalesce(F.sum("ratio"), F.lit(0)).cast("bigint").alias("salt_sodium_inconsistent"),
        ).alias("anomalies"),
    )


def layer_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """(layer, rows) of the bronze and silver tables, one row each."""
    return bronze.select(F.lit("bronze").alias("layer")).unionByName(
        silver.select(F.lit("silver").alias("layer"))
    ).groupBy("layer").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def duplicate_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: the number of keys occurring more than once (keys, not surplus rows)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"))


def anomaly_counts(df: DataFrame) -> DataFrame:
    """One row: rows breaking each nutritional rule; a row may count under several."""
    return df.agg(
        F.count_if(sugars_out_of_bounds()).cast("bigint").alias("sugars_out_of_bounds"),
        F.count_if(salt_out_of_bounds()).cast("bigint").alias("salt_out_of_bounds"),
        F.count_if(salt_sodium_inconsistent()).cast("bigint").alias("salt_sodium_inconsistent"),
    )


def avg_completeness(df: DataFrame) -> DataFrame:
    """One row: mean completeness as the integer flag total over 5 * rows; null for no rows."""
    flag_total = sum((F.col(c) for c in PRESENCE_FLAGS[1:]), F.col(PRESENCE_FLAGS[0]))
    return df.agg(
        F.try_divide(F.sum(flag_total).cast("double"), F.count(F.lit(1)).cast("double") * F.lit(5.0)).alias(
            "avg_completeness_score"
        )
    )


def unparseable_numeric_report(raw: DataFrame) -> DataFrame:
    """Per numeric column: present raw values, those that do not convert, and NaNs.

    One aggregation pass computes all 27 counts; ``stack`` then turns them
    into one row per column.
    """
    aggs = []
    for c in NUMERIC_COLUMNS:
        raw_col = F.col(c)
        converted = to_long(c) if c == TIME_COLUMN else to_double(c)
        present = raw_col.isNotNull() & (F.trim(raw_col) != "")
        nan = F.lit(False) if c == TIME_COLUMN else F.isnan(converted)
        aggs += [
            F.count_if(present).alias(f"{c}__present"),
            F.count_if(is_unparsed(raw_col, converted)).alias(f"{c}__unparsed"),
            F.count_if(F.coalesce(nan, F.lit(False))).alias(f"{c}__nan"),
        ]
    totals = raw.agg(*aggs)
    pieces = ", ".join(f"'{c}', `{c}__present`, `{c}__unparsed`, `{c}__nan`" for c in NUMERIC_COLUMNS)
    return totals.selectExpr(
        f"stack({len(NUMERIC_COLUMNS)}, {pieces}) as (column_name, raw_present, unparsed, nan_values)"
    ).select(
        "column_name",
        F.col("raw_present").cast("bigint"),
        F.col("unparsed").cast("bigint"),
        F.col("nan_values").cast("bigint"),
    )


def anomalous_products(silver: DataFrame) -> DataFrame:
    """Silver products that break at least one nutritional rule, with the rules that fire."""
    flagged = silver.select(
        "code",
        sugars_out_of_bounds().alias("sugars_out_of_bounds"),
        salt_out_of_bounds().alias("salt_out_of_bounds"),
        salt_sodium_inconsistent().alias("salt_sodium_inconsistent"),
        "sugars_100g",
        "salt_100g",
        "sodium_100g",
    )
    return flagged.where(
        F.col("sugars_out_of_bounds") | F.col("salt_out_of_bounds") | F.col("salt_sodium_inconsistent")
    )


def ratio_buckets(silver: DataFrame) -> DataFrame:
    """Products per position of the salt-to-sodium ratio relative to its band."""
    ratio = salt_sodium_ratio()
    bucket = (
        F.when(F.isnan(ratio), F.lit("nan"))
        .when(ratio < F.lit(0.8), F.lit("below_0.8"))
        .when(ratio > F.lit(1.2), F.lit("above_1.2"))
        .otherwise(F.lit("0.8_to_1.2"))
    )
    return (
        silver.where(ratio.isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("products"))
    )


def is_anomalous_json() -> F.Column:
    return F.col("quality_issues_json") == F.lit(ANOMALY_TRUE)


def completeness_histogram(silver: DataFrame) -> DataFrame:
    """Products and anomalous products per completeness score value."""
    return silver.groupBy("completeness_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(is_anomalous_json()).cast("bigint").alias("anomalous"),
    )
