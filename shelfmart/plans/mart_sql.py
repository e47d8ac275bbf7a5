"""Plain SQL (DuckDB dialect) of the lookup dimensions, the product table and the report."""

from __future__ import annotations

from shelfmart.plans.silver_sql import (
    NUTRIENTS,
    RATIO_RULE,
    SALT_RULE,
    SUGARS_RULE,
    brand_key_sql,
    date_sql,
    silver_ctes,
    tag_key_sql,
)

COUNTRY_RE = "^[a-z]{2}:[a-z0-9-]+$"


def dimension_ctes(rows: str, prefix: str = "") -> str:
    """CTEs ``<prefix>dim_brand``, ``dim_country``, ``dim_category``, ``dim_time`` from ``rows``."""
    p = prefix
    return (
        f"{p}brand_c AS (SELECT substring(brands, 1, 255) AS brand_name, {brand_key_sql('brands')} AS brand_key "
        f"FROM {rows} WHERE brands IS NOT NULL), "
        f"{p}dim_brand AS (SELECT row_number() OVER (ORDER BY brand_key) AS brand_id, min(brand_name) AS brand_name, "
        f"brand_key FROM {p}brand_c WHERE length(brand_key) > 1 GROUP BY brand_key), "
        f"{p}dim_country AS (SELECT row_number() OVER (ORDER BY country_code) AS country_id, country_code FROM "
        f"(SELECT DISTINCT {tag_key_sql('countries_tags', 64)} AS country_code FROM {rows} "
        f"WHERE countries_tags IS NOT NULL AND split_part(countries_tags, ',', 1) <> '') "
        f"WHERE regexp_matches(country_code, '{COUNTRY_RE}')), "
        f"{p}dim_category AS (SELECT row_number() OVER (ORDER BY category_code) AS category_id, category_code FROM "
        f"(SELECT DISTINCT {tag_key_sql('categories_tags', 255)} AS category_code FROM {rows} "
        f"WHERE categories_tags IS NOT NULL AND split_part(categories_tags, ',', 1) <> '') "
        f"WHERE length(category_code) > 3), "
        f"{p}dim_time AS (SELECT row_number() OVER (ORDER BY date_value) AS time_id, date_value, "
        f"CAST(year(date_value) AS INTEGER) AS year, CAST(month(date_value) AS INTEGER) AS month, "
        f"CAST(day(date_value) AS INTEGER) AS day, CAST(week(date_value) AS INTEGER) AS week FROM "
        f"(SELECT DISTINCT {date_sql('last_modified_t')} AS date_value FROM {rows}) WHERE date_value IS NOT NULL)"
    )


def keyed_select(rows: str) -> str:
    return (
        f"SELECT *, {brand_key_sql('brands')} AS brand_key, {tag_key_sql('categories_tags', 255)} AS category_key, "
        f"{tag_key_sql('countries_tags', 64)} AS country_key, {date_sql('last_modified_t')} AS date_value FROM {rows}"
    )


def product_select(keyed: str, prefix: str = "") -> str:
    p = prefix
    return (
        "SELECT row_number() OVER (ORDER BY k.code) AS product_id, k.code AS product_code, "
        "k.product_name_clean AS product_name, b.brand_id, c.country_id, g.category_id, t.time_id, "
        "k.nutriscore_grade, k.ecoscore_grade, k.nova_group, "
        + ", ".join(f"k.{n}" for n in NUTRIENTS)
        + ", k.completeness_score, k.quality_issues_json "
        f"FROM {keyed} k LEFT JOIN {p}dim_brand b ON k.brand_key = b.brand_key "
        f"LEFT JOIN {p}dim_country c ON k.country_key = c.country_code "
        f"LEFT JOIN {p}dim_category g ON k.category_key = g.category_code "
        f"LEFT JOIN {p}dim_time t ON k.date_value = t.date_value"
    )


def mart_ctes() -> str:
    """Silver CTEs plus the four dimensions and ``dim_product``."""
    return (
        f"{silver_ctes()}, {dimension_ctes('silver')}, keyed AS ({keyed_select('silver')}), "
        f"dim_product AS ({product_select('keyed')})"
    )


DIM_BRAND_BUILD_SQL = f"WITH {mart_ctes()} SELECT brand_id, brand_name, brand_key FROM dim_brand"
DIM_COUNTRY_BUILD_SQL = f"WITH {mart_ctes()} SELECT * FROM dim_country"
DIM_CATEGORY_BUILD_SQL = f"WITH {mart_ctes()} SELECT * FROM dim_category"
DIM_TIME_BUILD_SQL = f"WITH {mart_ctes()} SELECT * FROM dim_time"
DIM_PRODUCT_BUILD_SQL = f"WITH {mart_ctes()} SELECT * FROM dim_product"
BUILD_MART_SQL = DIM_PRODUCT_BUILD_SQL

QUALITY_METRICS_SQL = (
    f"WITH {silver_ctes()}, per_code AS (SELECT code, count(*) AS n FROM silver GROUP BY code) "
    "SELECT '{input_path}' AS input_path, (SELECT count(*) FROM bronze) AS bronze_count, "
    "(SELECT count(*) FROM silver) AS silver_count, "
    "(SELECT count(*) FROM per_code WHERE n > 1) AS duplicates_after_dedup, "
    "(SELECT avg(completeness_score) FROM silver) AS avg_completeness_score, "
    f"struct_pack(sugars_out_of_bounds := (SELECT count(*) FROM silver WHERE {SUGARS_RULE}), "
    f"salt_out_of_bounds := (SELECT count(*) FROM silver WHERE {SALT_RULE}), "
    f"salt_sodium_inconsistent := (SELECT count(*) FROM silver WHERE {RATIO_RULE})) AS anomalies"
)

MART_REFRESH_RERUN_SQL = (
    f"WITH {mart_ctes()} SELECT 'dim_brand' AS table_name, count(*) AS row_count FROM dim_brand "
    "UNION ALL SELECT 'dim_country', count(*) FROM dim_country "
    "UNION ALL SELECT 'dim_category', count(*) FROM dim_category "
    "UNION ALL SELECT 'dim_time', count(*) FROM dim_time "
    "UNION ALL SELECT 'dim_product', count(*) FROM dim_product"
)


def _audit_unique(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'unique' AS rule, "
        f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} "
        f"HAVING count(*) > 1)) AS violations"
    )


def _audit_not_null(table: str, column: str) -> str:
    return (
        f"SELECT '{table}', '{column}', 'not_null', (SELECT count(*) FROM {table} WHERE {column} IS NULL)"
    )


def _audit_width(table: str, column: str, width: int) -> str:
    return (
        f"SELECT '{table}', '{column}', 'max_length', "
        f"(SELECT count(*) FROM {table} WHERE length({column}) > {width})"
    )


def _audit_fk(column: str, parent: str) -> str:
    return (
        f"SELECT 'dim_product', '{column}', 'foreign_key', (SELECT count(*) FROM dim_product p "
        f"WHERE p.{column} IS NOT NULL AND p.{column} NOT IN (SELECT {column} FROM {parent}))"
    )


_AUDIT_PARTS = (
    [_audit_unique(t, c) for t, cs in [
        ("dim_brand", ["brand_key", "brand_id"]),
        ("dim_country", ["country_code", "country_id"]),
        ("dim_category", ["category_code", "category_id"]),
        ("dim_time", ["date_value", "time_id"]),
        ("dim_product", ["product_code", "product_id"]),
    ] for c in cs]
    + [_audit_not_null(t, c) for t, c in [
        ("dim_brand", "brand_key"), ("dim_country", "country_code"), ("dim_category", "category_code"),
        ("dim_time", "date_value"), ("dim_product", "product_code"),
    ]]
    + [_audit_width(t, c, w) for t, c, w in [
        ("dim_brand", "brand_name", 255), ("dim_brand", "brand_key", 255), ("dim_country", "country_code", 64),
        ("dim_category", "category_code", 255), ("dim_product", "product_code", 64),
        ("dim_product", "nutriscore_grade", 16), ("dim_product", "ecoscore_grade", 16),
        ("dim_product", "nova_group", 16),
    ]]
    + [_audit_fk(c, p) for c, p in [
        ("brand_id", "dim_brand"), ("country_id", "dim_country"), ("category_id", "dim_category"),
        ("time_id", "dim_time"),
    ]]
)

MART_CONSTRAINT_AUDIT_SQL = f"WITH {mart_ctes()} " + " UNION ALL ".join(_AUDIT_PARTS)
