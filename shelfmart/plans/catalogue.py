"""Catalogue reviews: consolidated products, tag bridges, repeated barcodes and comparisons over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.functions.rules import any_anomaly
from shelfmart.functions.text import category_key, tag_key, valid_brand_key, valid_category_key, valid_country_key
from shelfmart.layout import (
    CATEGORY_KEY_LENGTH,
    CLEAN_COLUMNS,
    COUNTRY_KEY_LENGTH,
    NUTRIENT_COLUMNS,
    TIME_COLUMN,
)
from shelfmart.operators.cleaning import clean_text, has_code, is_informative
from shelfmart.operators.dims import brand_candidates, with_keys
from shelfmart.operators.hierarchy import ancestors, usual_parents, without_cycles
from shelfmart.operators.history import current_versions
from shelfmart.operators.latest import latest_records, newest_first
from shelfmart.operators.model import is_held_out
from shelfmart.operators.quality import is_anomalous_json
from shelfmart.operators.scoring import score
from shelfmart.operators.similar import similar_keys
from shelfmart.plans.jobs import FEED, LEGACY_FEED, silver
from shelfmart.plans.silver import bronze_feed, clean_feed, latest_products
from shelfmart.session import job_output, materialize_table, temporary_tables
from shelfmart.sources.feed import conform_records, read_table
from shelfmart.sources.sinks import read_back, write_json_report, write_table

#: Descriptive columns of a product, in output order.
DESCRIPTION_COLUMNS = [
    "product_name_clean",
    "brands",
    "categories_tags",
    "countries_tags",
    "nutriscore_grade",
    "nova_group",
]
#: Columns that consolidation fills one by one.
FILLED_COLUMNS = [*DESCRIPTION_COLUMNS, "ecoscore_grade", *NUTRIENT_COLUMNS]
#: Columns that two exports are compared on.
COMPARED_COLUMNS = [*DESCRIPTION_COLUMNS, TIME_COLUMN, *NUTRIENT_COLUMNS]


# ---------------------------------------------------------------- consolidated products


def consolidate(clean: DataFrame) -> DataFrame:
    """One row per code, each column with its newest known value over all revisions.

    An empty NOVA group counts as unknown; NaN and ``unknown`` are values. ``restored_fields``
    counts the columns whose value comes from an older record than the newest one. Every column
    is a maximum over (time, row id, value), which map tasks combine before the shuffle, so a
    code with very many revisions costs one row per task. Records without a row id that share a
    time count as one record, with the greatest of their values.
    """
    rows = clean.withColumn("nova_group", F.when(F.col("nova_group") != "", F.col("nova_group")))
    record = [F.col(TIME_COLUMN).alias("time"), F.col("source_row_id").alias("row")]
    newest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(*record, F.col(c).alias("value")))).alias(c)
        for c in FILLED_COLUMNS
    ]
    found = rows.groupBy("code").agg(F.max(F.struct(*record)).alias("newest"), *newest)

    def is_older(c: str) -> Column:
        same = F.col(c)["time"].eqNullSafe(F.col("newest.time")) & F.col(c)["row"].eqNullSafe(F.col("newest.row"))
        return (F.col(c).isNotNull() & ~same).cast("int")

    restored = sum((is_older(c) for c in FILLED_COLUMNS), F.lit(0))
    filled = found.select(
        "code",
        F.col("newest.time").alias(TIME_COLUMN),
        *[F.col(c)["value"].alias(c) for c in FILLED_COLUMNS],
        restored.cast("int").alias("restored_fields"),
    )
    return score(filled).select(
        "code", TIME_COLUMN, *FILLED_COLUMNS, "completeness_score", "quality_issues_json", "restored_fields"
    )


def consolidated_products_job(spark: SparkSession, tables: str) -> DataFrame:
    """Consolidated products of the current export, written and read back."""
    path = job_output(spark, tables, "consolidated_products", "products")
    write_table(consolidate(clean_feed(bronze_feed(read_table(spark, tables, FEED)))), path)
    return read_back(spark, path)


# ---------------------------------------------------------------- tag bridges


def tag_bridge(products: DataFrame, column: str, length: int, valid) -> DataFrame:
    """(product_code, tag, position) of every accepted tag in a comma list of ``products``.

    ``position`` is the first place of the tag's key in the list, from 1, empty elements
    counted. Codes are unique, so repeated tags are found inside each row, without a shuffle.
    """
    keys = F.transform(F.split(column, ","), lambda tag: tag_key(tag, length))
    listed = products.select(F.col("code").alias("product_code"), keys.alias("keys"))
    tags = listed.select("product_code", "keys", F.explode(F.array_distinct("keys")).alias("tag"))
    return tags.where(valid("tag")).select(
        "product_code", "tag", F.array_position("keys", F.col("tag")).cast("int").alias("position")
    )


def product_tag_bridges_job(spark: SparkSession, tables: str) -> DataFrame:
    """All categories and countries of every silver product, one written table for each."""
    products = silver(spark, tables, "product_tag_bridges")
    bridges = {
        "category": tag_bridge(products, "categories_tags", CATEGORY_KEY_LENGTH, valid_category_key),
        "country": tag_bridge(products, "countries_tags", COUNTRY_KEY_LENGTH, valid_country_key),
    }
    stored = []
    for dimension, rows in bridges.items():
        path = job_output(spark, tables, "product_tag_bridges", f"product_{dimension}")
        write_table(rows, path)
        stored.append(
            read_back(spark, path).select("product_code", F.lit(dimension).alias("dimension"), "tag", "position")
        )
    return stored[0].unionByName(stored[1])


# ---------------------------------------------------------------- category hierarchy


def category_hierarchy(products: DataFrame) -> DataFrame:
    """Every category tag with its parent, root, depth and products, learnt from the tag lists.

    Lists name general categories first, so a tag's parent is the tag that stands before it in
    most products. ``direct_products`` carry the tag, ``total_products`` the tag or one below it,
    each product once.
    """
    keys = F.transform(F.split("categories_tags", ","), lambda tag: tag_key(tag, CATEGORY_KEY_LENGTH))
    tags = F.array_distinct(F.filter(keys, valid_category_key))
    listed = products.select("code", tags.alias("tags")).select("code", "tags", F.posexplode("tags").alias("at", "node"))
    listed = materialize_table(listed.select("code", "node", F.get("tags", F.col("at") - 1).alias("before")))
    direct = materialize_table(listed.groupBy("node").agg(F.count(F.lit(1)).alias("direct_products")))
    usual = usual_parents(listed).join(direct, "node").withColumnRenamed("direct_products", "weight")
    parents = materialize_table(without_cycles(materialize_table(usual)))
    above = ancestors(parents)
    roots = above.groupBy("node").agg(
        F.max("distance").alias("depth"), F.max_by("ancestor", "distance").alias("root_code")
    )
    carried = listed.join(above, "node").select("code", F.col("ancestor").alias("node")).distinct()
    total = carried.groupBy("node").agg(F.count(F.lit(1)).alias("total_products"))
    return parents.join(roots, "node").join(direct, "node").join(total, "node").select(
        F.col("node").alias("category_code"),
        F.col("parent").alias("parent_code"),
        "root_code",
        "depth",
        "direct_products",
        "total_products",
    )


def category_tree_job(spark: SparkSession, tables: str) -> DataFrame:
    """The category hierarchy of silver with product counts at every level, written."""
    path = job_output(spark, tables, "category_tree", "category_tree")
    with temporary_tables(spark):
        write_table(category_hierarchy(silver(spark, tables, "category_tree")), path)
    return read_back(spark, path)


# ---------------------------------------------------------------- category suggestions


def _phrases(name: str) -> Column:
    """Distinct words and pairs of neighbouring words of a name, in lower case; null has none."""
    words = F.filter(F.split(F.lower(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    pairs = F.transform(words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1)))
    return F.array_distinct(F.concat(words, pairs))


def _usual_tag(examples: DataFrame) -> DataFrame:
    """One row: the tag that most examples carry."""
    counts = examples.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    return counts.agg(F.max(F.struct("n", "tag"))["tag"].alias("usual"))


def suggest_categories(named: DataFrame, examples: DataFrame) -> DataFrame:
    """``code`` and ``suggested_category`` of every row of ``named``, learnt from ``examples``.

    Both have code and phrases, ``examples`` also ``tags``. Each phrase stands for the tag that
    most of the examples with it carry, and a product follows the most reliable of its phrases.
    Products without a known phrase get the tag that most examples carry.
    """
    said = examples.select("tags", F.explode("phrases").alias("phrase"))
    seen = said.groupBy("phrase").agg(F.count("*").alias("seen"))
    together = said.select("phrase", F.explode("tags").alias("tag")).groupBy("phrase", "tag").agg(F.count("*").alias("n"))
    # Two more examples without the tag are assumed, so that rare phrases count for less.
    share = F.struct((F.col("n") / (F.col("seen") + 2)).alias("share"), "n", "tag")
    rules = together.join(seen, "phrase").groupBy("phrase").agg(F.max(share).alias("rule"))
    found = (
        named.select("code", F.explode("phrases").alias("phrase"))
        .join(rules, "phrase")
        .groupBy("code")
        .agg(F.max("rule")["tag"].alias("tag"))
    )
    return (
        named.select("code")
        .join(found, "code", "left")
        .crossJoin(F.broadcast(_usual_tag(examples)))  # one row
        .select("code", F.coalesce("tag", "usual").alias("suggested_category"))
    )


def category_suggestions(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Suggestions for named products without a category, and how good such suggestions are.

    The model learns from products whose code does not end in 0 or 1. The second table has one
    row: ``held_out`` products with a category that it has not seen, the share of them for which
    it names one of their tags, and the share for which the most common tag would do.
    """
    keys = F.transform(F.split("categories_tags", ","), lambda tag: tag_key(tag, CATEGORY_KEY_LENGTH))
    tags = F.array_distinct(F.filter(F.coalesce(keys, F.array().cast("array<string>")), valid_category_key))
    # The name in the other language often says more than the preferred one.
    phrases = F.array_union(_phrases("product_name"), _phrases("product_name_fr"))
    named = products.where("product_name_clean is not null").select("code", phrases.alias("phrases"), tags.alias("tags"))
    named = materialize_table(named)
    labelled = named.where(F.size("tags") > 0)
    examples, held_out = labelled.where(~is_held_out()), labelled.where(is_held_out())
    tried = materialize_table(suggest_categories(held_out, examples).join(held_out.select("code", "tags"), "code"))
    evaluation = tried.crossJoin(F.broadcast(_usual_tag(examples))).agg(  # one row
        F.count("*").alias("held_out"),
        F.avg(F.array_contains("tags", F.col("suggested_category")).cast("int")).alias("right_share"),
        F.avg(F.array_contains("tags", F.col("usual")).cast("int")).alias("usual_share"),
    )
    return suggest_categories(named.where(F.size("tags") == 0), examples), evaluation


def category_suggestions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Suggested categories of named products without one, written for review with their evaluation."""
    location = job_output(spark, tables, "category_suggestions")
    with temporary_tables(spark):
        suggestions, evaluation = category_suggestions(silver(spark, tables, "category_suggestions"))
        write_table(suggestions, f"{location}/suggestions")
        write_json_report(evaluation, f"{location}/evaluation")
    return read_back(spark, f"{location}/suggestions")


# ---------------------------------------------------------------- nutrient outliers


def nutrient_outliers(products: DataFrame, width: float = 3.0) -> DataFrame:
    """Nutrient values far outside the middle half of their product's category.

    Quartiles are exact: equal values are counted before the shuffle, and a category's running
    count goes over its distinct values alone. A bound lies ``width`` times the distance of the
    quartiles beyond them; values on it are fine. Null and NaN values are left out.
    """
    keyed = products.where(valid_category_key(category_key("categories_tags"))).select(
        "code",
        category_key("categories_tags").alias("category_code"),
        is_anomalous_json().alias("already_flagged"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("nutrient"), F.col(c).alias("value")) for c in NUTRIENT_COLUMNS])),
    )
    values = materialize_table(keyed.select("*", "col.*").drop("col").where("value is not null and not isnan(value)"))
    group = ["category_code", "nutrient"]
    counts = values.groupBy(*group, "value").agg(F.count("*").alias("n"))
    totals = values.groupBy(*group).agg(F.count("*").alias("total"))
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("up_to", up_to).join(totals, group)
    quartiles = ranked.groupBy(*group).agg(
        F.min(F.when(4 * F.col("up_to") >= F.col("total"), F.col("value"))).alias("q1"),
        F.min(F.when(4 * F.col("up_to") >= 3 * F.col("total"), F.col("value"))).alias("q3"),
    )
    spread = F.lit(width) * (F.col("q3") - F.col("q1"))
    bounds = quartiles.select(*group, (F.col("q1") - spread).alias("lower_bound"), (F.col("q3") + spread).alias("upper_bound"))
    return (
        values.join(bounds, group)
        .where("value < lower_bound or value > upper_bound")
        .select("code", *group, "value", "lower_bound", "upper_bound", "already_flagged")
    )


def category_nutrient_outliers_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nutrient values of silver that are implausible for their category, written for review."""
    path = job_output(spark, tables, "category_nutrient_outliers", "outliers")
    with temporary_tables(spark):
        write_table(nutrient_outliers(silver(spark, tables, "category_nutrient_outliers")), path)
    return read_back(spark, path)


# ---------------------------------------------------------------- misspelt brands


def misspelt_brands(products: DataFrame) -> DataFrame:
    """Brand keys that are nearly equal to the key of a more common brand, for review.

    Of two keys the one with more products counts as the brand, on a tie the smaller one.
    """
    counts = brand_candidates(products).groupBy("brand_key").agg(F.count(F.lit(1)).alias("products"))
    counts = materialize_table(counts)
    pairs = similar_keys(counts, "brand_key")
    for side in "ab":
        own = F.struct((-F.col("products")).alias("rank"), F.col("brand_key").alias("key"))
        # The table of all brands is small as a file but not in memory, so it is not broadcast.
        pairs = pairs.join(counts.select(F.col("brand_key").alias(side), own.alias(f"{side}_brand")).hint("merge"), side)
    brand, suspect = F.least("a_brand", "b_brand"), F.greatest("a_brand", "b_brand")
    return pairs.select(
        suspect["key"].alias("suspect_key"),
        brand["key"].alias("brand_key"),
        "distance",
        (-suspect["rank"]).alias("suspect_products"),
        (-brand["rank"]).alias("brand_products"),
    )


def misspelt_brands_job(spark: SparkSession, tables: str) -> DataFrame:
    """Brands of silver that are probably misspellings of a more common one."""
    return misspelt_brands(silver(spark, tables, "misspelt_brands"))


# ---------------------------------------------------------------- repeated barcodes


def duplicate_barcodes(products: DataFrame) -> DataFrame:
    """Products whose barcodes differ only in leading zeros, the newest of each marked.

    A barcode has 1 to 14 digits, so at most 14 codes share one.
    """
    barcodes = products.where(F.col("code").rlike(r"\A[0-9]{1,14}\z")).withColumn("gtin", F.lpad("code", 14, "0"))
    same = Window.partitionBy("gtin")
    ranked = barcodes.select(
        "code",
        "gtin",
        TIME_COLUMN,
        "product_name_clean",
        F.count(F.lit(1)).over(same).alias("codes"),
        (F.row_number().over(same.orderBy(*newest_first(), "code")) == 1).alias("is_latest"),
    )
    return ranked.where("codes > 1").drop("codes")


def duplicate_barcode_products_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver products that occur with and without leading zeros in their barcode."""
    return duplicate_barcodes(silver(spark, tables, "duplicate_barcode_products"))


# ---------------------------------------------------------------- comparing exports


def compare_fields(older: DataFrame, current: DataFrame) -> DataFrame:
    """Per column, how the products in both tables changed: unchanged, filled, emptied or changed."""
    pairs = older.select("code", *[F.col(c).alias(f"old_{c}") for c in COMPARED_COLUMNS]).join(
        current.select("code", *COMPARED_COLUMNS), "code"
    )
    counts, cells = [], []
    for c in COMPARED_COLUMNS:
        old, new = F.col(f"old_{c}"), F.col(c)
        outcomes = {
            "unchanged": old.eqNullSafe(new),
            "filled": old.isNull() & new.isNotNull(),
            "emptied": old.isNotNull() & new.isNull(),
            "changed": F.coalesce(old != new, F.lit(False)),
        }
        counts += [F.count_if(test).alias(f"{c}__{outcome}") for outcome, test in outcomes.items()]
        cells.append(", ".join([f"'{c}'", *[f"{c}__{outcome}" for outcome in outcomes]]))
    return pairs.agg(*counts).selectExpr(
        f"stack({len(cells)}, {', '.join(cells)}) as (column_name, unchanged, filled, emptied, changed)"
    )


def export_field_comparison_job(spark: SparkSession, tables: str) -> DataFrame:
    """The older export's newest records against those of the current one, column by column."""
    older, current = (
        latest_products(clean_feed(bronze_feed(read_table(spark, tables, name)))) for name in (LEGACY_FEED, FEED)
    )
    return compare_fields(older, current)


# ---------------------------------------------------------------- contributors


def contributor_quality(raw: DataFrame) -> DataFrame:
    """Per contributor: all records, rejected and anomalous ones, and those that silver keeps.

    Contributors compare exactly as written; records without one form a row of their own.
    """
    rows = clean_text(conform_records(raw, keep=["source_row_id", "creator"]))
    kept = has_code() & is_informative()
    counted = rows.groupBy("creator").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~kept).alias("rejected"),
        F.count_if(kept & any_anomaly()).alias("anomalous"),
        F.lit(0).cast("bigint").alias("current_products"),
    )
    none = F.lit(0).cast("bigint")
    newest = latest_records(rows.where(kept).select(*CLEAN_COLUMNS, "creator")).groupBy("creator").agg(
        none.alias("records"),
        none.alias("rejected"),
        none.alias("anomalous"),
        F.count(F.lit(1)).alias("current_products"),
    )
    names = ["records", "rejected", "anomalous", "current_products"]
    return counted.unionByName(newest).groupBy("creator").agg(*[F.sum(c).alias(c) for c in names])


def contributor_quality_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected and anomalous records of the current export per contributor."""
    return contributor_quality(read_table(spark, tables, FEED))


# ---------------------------------------------------------------- reviews of the history


def brand_drift(history: DataFrame, brands: DataFrame, products: DataFrame) -> DataFrame:
    """Products per pair of different brand keys: in the history's current version and now.

    Only codes with a brand on both sides are compared; ``previous_products`` counts those of
    the previous brand, unchanged ones included.
    """
    previous = (
        current_versions(history)
        .join(brands.select(F.col("brand_id").alias("brand_sk"), "brand_key"), "brand_sk")
        .select("code", F.col("brand_key").alias("previous_brand_key"))
    )
    current = with_keys(products).where(valid_brand_key("brand_key"))
    current = current.select("code", F.col("brand_key").alias("current_brand_key"))
    keys = ["previous_brand_key", "current_brand_key"]
    pairs = previous.join(current, "code").groupBy(*keys).agg(F.count(F.lit(1)).alias("products"))
    compared = F.sum("products").over(Window.partitionBy("previous_brand_key"))
    return (
        pairs.withColumn("previous_products", compared)
        .where(F.col(keys[0]) != F.col(keys[1]))
        .withColumn("moved_share", F.col("products") / F.col("previous_products"))
    )


def brand_history_drift_job(spark: SparkSession, tables: str) -> DataFrame:
    """Products that moved to another brand since the previous history."""
    return brand_drift(
        read_table(spark, tables, "product_history_prev"),
        read_table(spark, tables, "mart_brand_prev"),
        silver(spark, tables, "brand_history_drift"),
    )


def size_by_year(history: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct products per country that the history holds on 31 December of each year.

    Years run from the earliest to the latest start of a version; a missing date leaves a
    version open on that side. A missing or unknown country is a group of its own.
    """
    first, last = history.agg(F.min(F.year("effective_from")), F.max(F.year("effective_from"))).first()
    begin = F.coalesce(F.year("effective_from"), F.lit(first))
    # A version that ends in a year no longer holds on its 31 December.
    end = F.least(F.coalesce(F.year("effective_to") - 1, F.lit(last)), F.lit(last))
    years = F.when(begin <= end, F.sequence(begin, end))
    codes = countries.select(F.col("country_id").alias("country_sk"), "country_code")
    held = history.select("code", "country_sk", F.explode(years).alias("year")).join(codes, "country_sk", "left")
    return held.groupBy("year", "country_code").agg(F.count_distinct("code").alias("products"))


def catalogue_size_by_year_job(spark: SparkSession, tables: str) -> DataFrame:
    """Size of the catalogue per country at the end of each year, from the previous history."""
    return size_by_year(
        read_table(spark, tables, "product_history_prev"), read_table(spark, tables, "mart_country_prev")
    )
