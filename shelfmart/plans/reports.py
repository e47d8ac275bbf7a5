"""Reports over the mart and silver tables.

Reports that join the product table to a dimension aggregate the products by
id first (a partial, map-side aggregation), so the join only sees one row per
id and a brand or country holding a large share of products costs nothing
extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.operators.ids import assign_dense_ids
from shelfmart.operators.quality import is_anomalous_json
from shelfmart.sources.sinks import read_back


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


def top_brands(products: DataFrame, brands: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` brands with the most products; ties by brand name (binary order)."""
    per_id = products.where(F.col("brand_id").isNotNull()).groupBy("brand_id").agg(_count().alias("n"))
    named = per_id.join(brands.select("brand_id", "brand_name"), "brand_id")
    per_name = named.groupBy("brand_name").agg(F.sum("n").cast("bigint").alias("nb_products"))
    return per_name.orderBy(F.col("nb_products").desc(), F.col("brand_name").asc()).limit(n)


def nutriscore_by_country(products: DataFrame, countries: DataFrame) -> DataFrame:
    """Products per (country, Nutri-Score grade); a null grade is its own group."""
    per_id = (
        products.where(F.col("country_id").isNotNull())
        .groupBy("country_id", "nutriscore_grade")
        .agg(_count().alias("total"))
    )
    named = per_id.join(countries.select("country_id", "country_code"), "country_id")
    out = named.groupBy("country_code", "nutriscore_grade").agg(F.sum("total").cast("bigint").alias("total"))
    return out.orderBy(
        F.col("country_code").asc(), F.col("total").desc(), F.col("nutriscore_grade").asc_nulls_last()
    )


def _sweetest_first() -> list[F.Column]:
    return [F.col("sugars_100g").desc(), F.col("product_code").asc()]


def _sweetest(products: DataFrame, n: int) -> DataFrame:
    return products.where(F.col("sugars_100g").isNotNull()).orderBy(*_sweetest_first()).limit(n)


def sweetest_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most sugars per 100 g; NaN first, ties by code."""
    return _sweetest(products, n).select("product_name", "sugars_100g")


def stored_reports(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """Top brands, grades per country and sweetest products of the mart stored at ``location``.

    Reads only the stored tables and writes none of them. ``position`` numbers the lines of each
    report in its order.
    """
    products, brands, countries = (
        read_back(spark, f"{location.rstrip('/')}/{name}") for name in ("dim_product", "dim_brand", "dim_country")
    )

    def place(*order: F.Column) -> F.Column:
        """Position among at most ``n`` rows."""
        return F.row_number().over(Window.orderBy(*order))

    top = top_brands(products, brands, n)
    top = top.withColumn("position", place(F.col("nb_products").desc(), F.col("brand_name").asc()))
    grades = assign_dense_ids(
        nutriscore_by_country(products, countries),
        [F.col("country_code").asc(), F.col("total").desc(), F.col("nutriscore_grade").asc_nulls_last()],
        "position",
    )
    sweet = _sweetest(products, n).withColumn("position", place(*_sweetest_first()))
    no_grade = F.lit(None).cast("string")
    lines = [
        ("top_brands", top, "brand_name", no_grade, "nb_products"),
        ("nutriscore_by_country", grades, "country_code", F.col("nutriscore_grade"), "total"),
        ("sweetest_products", sweet, "product_name", no_grade, "sugars_100g"),
    ]
    reports = [
        rows.select(
            F.lit(name).alias("report"),
            F.col("position").cast("int").alias("position"),
            F.col(label).alias("label"),
            grade.alias("nutriscore_grade"),
            F.col(value).cast("double").alias("value"),
        )
        for name, rows, label, grade, value in lines
    ]
    return reduce(DataFrame.unionByName, reports)


def quality_preview(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` silver rows with the smallest codes, with their quality columns."""
    return (
        silver.orderBy(F.col("code").asc())
        .limit(n)
        .select(
            "code",
            "product_name_clean",
            "brands",
            "countries_tags",
            "nutriscore_grade",
            "sugars_100g",
            "salt_100g",
            "completeness_score",
            "quality_issues_json",
        )
    )


def anomaly_rate_by_brand(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Per brand: products, anomalous products and their share."""
    per_id = (
        products.where(F.col("brand_id").isNotNull())
        .groupBy("brand_id")
        .agg(_count().alias("products"), F.count_if(is_anomalous_json()).alias("anomalous"))
    )
    named = per_id.join(brands.select("brand_id", "brand_name"), "brand_id")
    out = named.groupBy("brand_name").agg(
        F.sum("products").cast("bigint").alias("products"), F.sum("anomalous").cast("bigint").alias("anomalous")
    )
    return out.withColumn("anomaly_rate", F.col("anomalous").cast("double") / F.col("products").cast("double"))


def completeness_by_country(products: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country: products, mean completeness and fully complete products."""
    score = F.col("completeness_score")
    per_id = (
        products.where(F.col("country_id").isNotNull())
        .groupBy("country_id")
        .agg(
            _count().alias("products"),
            F.sum(F.round(score * F.lit(5.0)).cast("bigint")).alias("flags"),
            F.count(score).alias("scored"),
            F.count_if(score == F.lit(1.0)).alias("complete"),
        )
    )
    named = per_id.join(countries.select("country_id", "country_code"), "country_id")
    out = named.groupBy("country_code").agg(
        F.sum("products").cast("bigint").alias("products"),
        F.sum("flags").alias("flags"),
        F.sum("scored").alias("scored"),
        F.sum("complete").cast("bigint").alias("complete_products"),
    )
    return out.select(
        "country_code",
        "products",
        F.try_divide(F.col("flags").cast("double"), F.col("scored").cast("double") * F.lit(5.0)).alias(
            "avg_completeness"
        ),
        "complete_products",
    )


def nutriscore_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products per (main category, Nutri-Score grade)."""
    per_id = (
        products.where(F.col("category_id").isNotNull())
        .groupBy("category_id", "nutriscore_grade")
        .agg(_count().alias("products"))
    )
    named = per_id.join(categories.select("category_id", "category_code"), "category_id")
    return named.groupBy("category_code", "nutriscore_grade").agg(F.sum("products").cast("bigint").alias("products"))


def _clean_value(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def nutrient_profile_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per main category: mean, minimum and maximum sugars and salt, NaN and null ignored."""
    sugars, salt = _clean_value("sugars_100g"), _clean_value("salt_100g")
    per_id = (
        products.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            _count().alias("products"),
            F.sum(sugars).alias("sugars_sum"),
            F.count(sugars).alias("sugars_n"),
            F.min(sugars).alias("sugars_min"),
            F.max(sugars).alias("sugars_max"),
            F.sum(salt).alias("salt_sum"),
            F.count(salt).alias("salt_n"),
            F.min(salt).alias("salt_min"),
            F.max(salt).alias("salt_max"),
        )
    )
    named = per_id.join(categories.select("category_id", "category_code"), "category_id")
    out = named.groupBy("category_code").agg(
        F.sum("products").cast("bigint").alias("products"),
        F.sum("sugars_sum").alias("sugars_sum"),
        F.sum("sugars_n").alias("sugars_n"),
        F.min("sugars_min").alias("sugars_min"),
        F.max("sugars_max").alias("sugars_max"),
        F.sum("salt_sum").alias("salt_sum"),
        F.sum("salt_n").alias("salt_n"),
        F.min("salt_min").alias("salt_min"),
        F.max("salt_max").alias("salt_max"),
    )
    return out.select(
        "category_code",
        "products",
        F.try_divide(F.col("sugars_sum"), F.col("sugars_n").cast("double")).alias("sugars_avg"),
        "sugars_min",
        "sugars_max",
        F.try_divide(F.col("salt_sum"), F.col("salt_n").cast("double")).alias("salt_avg"),
        "salt_min",
        "salt_max",
    )


def products_modified_per_month(products: DataFrame, times: DataFrame) -> DataFrame:
    """Products per calendar (year, month) of their last modification."""
    per_id = products.where(F.col("time_id").isNotNull()).groupBy("time_id").agg(_count().alias("products"))
    named = per_id.join(times.select("time_id", "year", "month"), "time_id")
    return named.groupBy("year", "month").agg(F.sum("products").cast("bigint").alias("products"))


def grade_crosstab(silver: DataFrame) -> DataFrame:
    """Products per (Nutri-Score, Eco-Score) pair; nulls are their own values."""
    return silver.groupBy("nutriscore_grade", "ecoscore_grade").agg(_count().alias("products"))


def nova_by_country(products: DataFrame, countries: DataFrame) -> DataFrame:
    """Products per (country, NOVA group), the group compared exactly as stored."""
    per_id = (
        products.where(F.col("country_id").isNotNull())
        .groupBy("country_id", "nova_group")
        .agg(_count().alias("products"))
    )
    named = per_id.join(countries.select("country_id", "country_code"), "country_id")
    return named.groupBy("country_code", "nova_group").agg(F.sum("products").cast("bigint").alias("products"))


def revision_depth_histogram(clean: DataFrame) -> DataFrame:
    """How many codes have exactly r clean records, for each r present."""
    per_code = clean.groupBy("code").agg(_count().alias("revisions"))
    return per_code.groupBy("revisions").agg(_count().alias("codes")).select(
        "revisions", "codes", (F.col("revisions") * F.col("codes")).cast("bigint").alias("records")
    )


def bronze_duplicate_codes(clean: DataFrame) -> DataFrame:
    """Codes with more than one clean record: record count and distinct timestamps."""
    per_code = clean.groupBy("code").agg(
        _count().alias("records"), F.count_distinct("last_modified_t").cast("bigint").alias("distinct_timestamps")
    )
    return per_code.where(F.col("records") > 1)


def timestamp_tie_codes(clean: DataFrame) -> DataFrame:
    """Codes whose newest record is chosen by the row-id tie-break.

    Records are first counted per (code, timestamp) with a partial
    aggregation; the newest timestamp of each code is then picked with a
    top-1 window, which Spark limits before the shuffle.
    """
    from shelfmart.operators.latest import latest_per_key

    per_time = clean.groupBy("code", "last_modified_t").agg(
        _count().alias("tied"), F.max("source_row_id").alias("winner_source_row_id")
    )
    newest = latest_per_key(per_time, ["code"], [F.col("last_modified_t").desc_nulls_last()])
    return newest.where(F.col("tied") >= 2).select("code", "tied", "winner_source_row_id")


def dimension_key_rejections(silver: DataFrame) -> DataFrame:
    """Silver products per dimension and outcome: no value, rejected key, or matched.

    One aggregation pass counts all twelve cells, so every (dimension,
    outcome) row appears, with 0 when no product falls in it.
    """
    from shelfmart.functions.dates import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
    from shelfmart.functions.text import (
        brand_key,
        category_key,
        country_key,
        first_tag,
        valid_brand_key,
        valid_category_key,
        valid_country_key,
    )

    def tag_missing(c):
        return F.col(c).isNull() | (first_tag(c) == "")

    lmt = F.col("last_modified_t")
    rules = {
        "brand": (F.col("brands").isNull(), valid_brand_key(brand_key("brands"))),
        "country": (tag_missing("countries_tags"), valid_country_key(country_key("countries_tags"))),
        "category": (tag_missing("categories_tags"), valid_category_key(category_key("categories_tags"))),
        "time": (lmt.isNull(), lmt.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)),
    }
    aggs = []
    for name, (missing, valid) in rules.items():
        aggs += [
            F.count_if(missing).alias(f"{name}__no_value"),
            F.count_if(~missing & ~F.coalesce(valid, F.lit(False))).alias(f"{name}__rejected"),
            F.count_if(~missing & F.coalesce(valid, F.lit(False))).alias(f"{name}__matched"),
        ]
    cells = ", ".join(
        f"'{d}', '{o}', `{d}__{o}`" for d in rules for o in ("no_value", "rejected", "matched")
    )
    return silver.agg(*aggs).selectExpr(f"stack(12, {cells}) as (dimension, outcome, products)").select(
        "dimension", "outcome", F.col("products").cast("bigint")
    )


def brand_spelling_variants(clean: DataFrame) -> DataFrame:
    """Brand keys that several distinct cleaned brand texts fold into.

    Per key: the number of distinct texts, the number of records and the
    smallest text in binary order. Distinct texts are first combined per
    (key, text) before the shuffle, so a dominant brand costs one row per task.
    """
    from shelfmart.functions.text import brand_key, valid_brand_key

    keyed = clean.where(F.col("brands").isNotNull()).select(brand_key("brands").alias("brand_key"), "brands")
    keyed = keyed.where(valid_brand_key("brand_key"))
    per_text = keyed.groupBy("brand_key", "brands").agg(_count().alias("n"))
    per_key = per_text.groupBy("brand_key").agg(
        _count().alias("variants"), F.sum("n").cast("bigint").alias("records"), F.min("brands").alias("sample")
    )
    return per_key.where(F.col("variants") >= 2)


def rejected_country_tags(silver: DataFrame) -> DataFrame:
    """First country tags of silver products that the country dimension rejects.

    Per distinct first tag whose key does not read like ``en:france``: the tag
    as exported, its key, and the number of products carrying it. Sorting the
    output by products shows which export spellings lose the most country ids.
    """
    from shelfmart.functions.text import country_key, first_tag, valid_country_key

    tag = first_tag("countries_tags")
    rows = silver.where(F.col("countries_tags").isNotNull() & (tag != "")).select(
        tag.alias("country_tag"), country_key("countries_tags").alias("country_key")
    )
    rejected = rows.where(~valid_country_key("country_key"))
    return rejected.groupBy("country_tag", "country_key").agg(_count().alias("products"))
