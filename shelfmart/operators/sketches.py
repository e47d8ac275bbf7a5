"""One-pass approximate summaries: distinct products, quantiles and heavy hitters.

All three use mergeable sketches that Spark builds per partition and merges
after a small shuffle, so their cost stays one scan of the input whatever
the skew of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.text import (
    brand_key,
    category_key,
    country_key,
    first_tag,
    valid_brand_key,
    valid_category_key,
    valid_country_key,
)

# HyperLogLog sketch size (log2 of the register count): relative standard
# error about 0.8%, and exact counts for small sets.
HLL_LG_CONFIG_K = 14

# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Items tracked by the frequent-items sketches of all parts together; a count's error is a
# small multiple of its part's records over the part's share of these items.
HEAVY_HITTER_TRACKED = 100_000


def country_code_column():
    """The valid country code of a row's first country tag, else null."""
    code = country_key("countries_tags")
    present = F.col("countries_tags").isNotNull() & (first_tag("countries_tags") != "")
    return F.when(present & valid_country_key(code), code)


def category_code_column():
    """The valid category code of a row's first category tag, else null."""
    code = category_key("categories_tags")
    present = F.col("categories_tags").isNotNull() & (first_tag("categories_tags") != "")
    return F.when(present & valid_category_key(code), code)


def approx_distinct_codes_by_country(clean: DataFrame) -> DataFrame:
    """Estimated number of distinct product codes per country, over all revisions."""
    rows = clean.select(country_code_column().alias("country_code"), "code").where(
        F.col("country_code").isNotNull()
    )
    sketches = rows.groupBy("country_code").agg(F.hll_sketch_agg("code", HLL_LG_CONFIG_K).alias("_sketch"))
    return sketches.select("country_code", F.round(F.hll_sketch_estimate("_sketch")).cast("bigint").alias("approx_codes"))


def approx_sugar_quantiles_by_category(silver: DataFrame) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of sugars per category."""
    sugars = F.col("sugars_100g")
    rows = silver.select(category_code_column().alias("category_code"), sugars).where(
        F.col("category_code").isNotNull() & sugars.isNotNull() & ~F.isnan(sugars)
    )
    stats = rows.groupBy("category_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(sugars, [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return stats.select("category_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_brand_heavy_hitters(clean: DataFrame, share: float = 0.01, parts: int = 64) -> DataFrame:
    """Brand keys holding at least ``share`` of all records, with estimated counts.

    Records are dealt to ``parts`` by the hash of their key, and each part gets a frequent-items
    sketch of its own, so no task merges the sketches of all others. A key lies in one part
    only. Keys are reported when their estimate reaches 0.95 * share * N, for N records in all,
    which keeps every key at or above the share and no key far below it, given the sketch's
    small count error.
    """
    keyed = clean.select(brand_key("brands").alias("brand_key")).where(
        F.col("brand_key").isNotNull() & valid_brand_key("brand_key")
    )
    top_k = int(2 / share)
    tracked = max(top_k, HEAVY_HITTER_TRACKED // parts)
    summaries = keyed.groupBy(F.pmod(F.xxhash64("brand_key"), F.lit(parts)).alias("_part")).agg(
        F.count(F.lit(1)).alias("_records"),
        F.expr(f"approx_top_k(brand_key, {top_k}, {tracked})").alias("_top"),
    )
    # One row per part: a window over all of them is small by construction.
    total = F.sum("_records").over(Window.partitionBy())
    items = summaries.withColumn("_n", total).select("_n", F.explode("_top").alias("_item"))
    out = items.select(
        F.col("_item.item").alias("brand_key"), F.col("_item.count").cast("bigint").alias("approx_records"), "_n"
    )
    return out.where(F.col("approx_records") >= F.lit(0.95 * share) * F.col("_n")).select("brand_key", "approx_records")
