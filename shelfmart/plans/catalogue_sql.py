"""Plain SQL (DuckDB dialect) of the catalogue reviews."""

from __future__ import annotations

from shelfmart.plans.mart_sql import COUNTRY_RE, dimension_ctes, keyed_select, mart_ctes, product_select
from shelfmart.plans.silver_sql import (
    NUTRIENTS,
    RATIO_RULE,
    SALT_RULE,
    SUGARS_RULE,
    TEXTS,
    ascii_key_sql,
    brand_key_sql,
    bronze_select,
    clean_select,
    latest_select,
    legacy_bronze_select,
    score_select,
    silver_ctes,
)

_SILVER = f"WITH {silver_ctes()}"
_DESCRIPTION = ["product_name_clean", "brands", "categories_tags", "countries_tags", "nutriscore_grade", "nova_group"]
_FILLED = [*_DESCRIPTION, "ecoscore_grade", *NUTRIENTS]

CONSOLIDATED_PRODUCTS_SQL = (
    f"{_SILVER}, ranked AS (SELECT * REPLACE (NULLIF(nova_group, '') AS nova_group), row_number() OVER "
    "(PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, source_row_id DESC) AS place FROM clean), "
    "filled AS (SELECT code, max(last_modified_t) FILTER (WHERE place = 1) AS last_modified_t, "
    + ", ".join(f"arg_min({c}, place) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _FILLED)
    + ", "
    + " + ".join(f"CAST(count({c}) > 0 AND count({c}) FILTER (WHERE place = 1) = 0 AS INTEGER)" for c in _FILLED)
    + f" AS restored_fields FROM ranked GROUP BY code) SELECT code, last_modified_t, {', '.join(_FILLED)}, "
    f"completeness_score, quality_issues_json, restored_fields FROM ({score_select('filled')})"
)


def _bridge_sql(dimension: str, column: str, length: int, valid: str) -> str:
    key = f"substring(replace({ascii_key_sql('element')}, ' ', ''), 1, {length})"
    return (
        f"SELECT code AS product_code, '{dimension}' AS dimension, tag, CAST(min(place) AS INTEGER) AS position FROM "
        f"(SELECT code, {key} AS tag, place FROM (SELECT code, unnest(string_split({column}, ',')) AS element, "
        f"generate_subscripts(string_split({column}, ','), 1) AS place FROM silver)) WHERE {valid} GROUP BY code, tag"
    )


PRODUCT_TAG_BRIDGES_SQL = (
    f"{_SILVER} {_bridge_sql('category', 'categories_tags', 255, 'length(tag) > 3')} UNION ALL "
    + _bridge_sql("country", "countries_tags", 64, f"regexp_matches(tag, '{COUNTRY_RE}')")
)

DUPLICATE_BARCODE_PRODUCTS_SQL = (
    f"{_SILVER}, barcodes AS (SELECT *, lpad(code, 14, '0') AS gtin FROM silver "
    "WHERE regexp_full_match(code, '[0-9]{1,14}')) "
    "SELECT code, gtin, last_modified_t, product_name_clean, row_number() OVER (PARTITION BY gtin "
    "ORDER BY last_modified_t DESC NULLS LAST, source_row_id DESC) = 1 AS is_latest FROM barcodes "
    "QUALIFY count(*) OVER (PARTITION BY gtin) > 1"
)


def _comparison_row(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE o.{c} IS NOT DISTINCT FROM n.{c}) AS unchanged, "
        f"count(*) FILTER (WHERE o.{c} IS NULL AND n.{c} IS NOT NULL) AS filled, "
        f"count(*) FILTER (WHERE o.{c} IS NOT NULL AND n.{c} IS NULL) AS emptied, "
        f"count(*) FILTER (WHERE o.{c} <> n.{c}) AS changed FROM older o JOIN latest n USING (code)"
    )


_OLDER = latest_select(f"({clean_select(f'({legacy_bronze_select()})')})")
EXPORT_FIELD_COMPARISON_SQL = f"{_SILVER}, older AS ({_OLDER}) " + " UNION ALL ".join(
    _comparison_row(c) for c in [*_DESCRIPTION, "last_modified_t", *NUTRIENTS]
)

CONTRIBUTOR_QUALITY_REPORT_SQL = (
    f"{_SILVER}, kept AS (SELECT source_row_id, {SUGARS_RULE} OR {SALT_RULE} OR {RATIO_RULE} AS anomalous FROM clean) "
    "SELECT f.creator, count(*) AS records, count(*) FILTER (WHERE k.source_row_id IS NULL) AS rejected, "
    "count(*) FILTER (WHERE k.anomalous) AS anomalous, count(s.source_row_id) AS current_products "
    "FROM product_feed f LEFT JOIN kept k ON k.source_row_id = f.source_row_id "
    "LEFT JOIN silver s ON s.source_row_id = f.source_row_id GROUP BY f.creator"
)

BRAND_HISTORY_DRIFT_SQL = (
    f"{_SILVER}, versions AS (SELECT code, brand_sk FROM product_history_prev WHERE is_current = 1 QUALIFY "
    "row_number() OVER (PARTITION BY code ORDER BY effective_from DESC NULLS LAST, product_sk DESC) = 1), "
    "previous AS (SELECT v.code, b.brand_key AS previous_brand_key FROM versions v JOIN mart_brand_prev b "
    f"ON v.brand_sk = b.brand_id), present AS (SELECT code, {brand_key_sql('brands')} AS current_brand_key FROM silver), "
    "compared AS (SELECT * FROM previous JOIN present USING (code) WHERE length(current_brand_key) > 1), "
    "totals AS (SELECT previous_brand_key, count(*) AS previous_products FROM compared GROUP BY 1) "
    "SELECT previous_brand_key, current_brand_key, count(*) AS products, previous_products, "
    "CAST(count(*) AS DOUBLE) / previous_products AS moved_share FROM compared JOIN totals USING (previous_brand_key) "
    "WHERE previous_brand_key <> current_brand_key GROUP BY previous_brand_key, current_brand_key, previous_products"
)

CATALOGUE_SIZE_BY_YEAR_SQL = (
    "WITH years AS (SELECT CAST(unnest(range(min(year(effective_from)), max(year(effective_from)) + 1)) AS INTEGER) "
    "AS year FROM product_history_prev) SELECT y.year, c.country_code, count(DISTINCT h.code) AS products "
    "FROM years y JOIN product_history_prev h ON (h.effective_from IS NULL OR h.effective_from <= make_date(y.year, 12, 31)) "
    "AND (h.effective_to IS NULL OR h.effective_to > make_date(y.year, 12, 31)) "
    "LEFT JOIN mart_country_prev c ON h.country_sk = c.country_id GROUP BY 1, 2"
)

STORED_MART_REPORTS_SQL = (
    f"WITH {mart_ctes()}, brands AS (SELECT brand_name, count(*) AS n FROM dim_product JOIN dim_brand USING (brand_id) "
    "GROUP BY 1), grades AS (SELECT country_code, nutriscore_grade, count(*) AS n FROM dim_product "
    "JOIN dim_country USING (country_id) GROUP BY 1, 2) "
    "SELECT 'top_brands' AS report, CAST(row_number() OVER (ORDER BY n DESC, brand_name) AS INTEGER) AS position, "
    "brand_name AS label, CAST(NULL AS VARCHAR) AS nutriscore_grade, CAST(n AS DOUBLE) AS value FROM brands "
    "QUALIFY position <= 10 UNION ALL "
    "SELECT 'nutriscore_by_country', CAST(row_number() OVER (ORDER BY country_code, n DESC, nutriscore_grade "
    "NULLS LAST) AS INTEGER), country_code, nutriscore_grade, CAST(n AS DOUBLE) FROM grades UNION ALL "
    "SELECT 'sweetest_products', CAST(row_number() OVER (ORDER BY sugars_100g DESC, product_code) AS INTEGER) AS place, "
    "product_name, NULL, sugars_100g FROM dim_product WHERE sugars_100g IS NOT NULL QUALIFY place <= 10"
)

# An export without row ids: ties on the time go to the greatest of the other columns, in their order.
_PLAIN = ", ".join(
    f"NULLIF(translate(CAST({c} AS VARCHAR), chr(13) || chr(10), '  '), '') AS {c}"
    for c in [*TEXTS, "last_modified_t", *NUTRIENTS]
)
_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in ["last_modified_t", *TEXTS, *NUTRIENTS])
TSV_EXPORT_MART_SQL = (
    f"WITH plain AS (SELECT {_PLAIN} FROM product_feed), bronze AS ({bronze_select('plain', row_id='NULL')}), "
    f"clean AS ({clean_select('bronze')}), latest AS (SELECT * FROM clean QUALIFY row_number() OVER "
    f"(PARTITION BY code ORDER BY {_TIES}) = 1), silver AS ({score_select('latest')}), {dimension_ctes('silver')}, "
    f"keyed AS ({keyed_select('silver')}) {product_select('keyed')}"
)

_CATEGORY_VALUES = " UNION ALL ".join(
    f"SELECT code, category_key AS category_code, '{n}' AS nutrient, {n} AS value, "
    "quality_issues_json LIKE '%true%' AS already_flagged FROM keyed "
    f"WHERE length(category_key) > 3 AND {n} IS NOT NULL AND NOT isnan({n})"
    for n in NUTRIENTS
)
CATEGORY_NUTRIENT_OUTLIERS_SQL = (
    f"{_SILVER}, keyed AS ({keyed_select('silver')}), vals AS ({_CATEGORY_VALUES}), "
    "quartiles AS (SELECT category_code, nutrient, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 "
    "FROM vals GROUP BY category_code, nutrient), "
    "bounds AS (SELECT category_code, nutrient, q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound "
    "FROM quartiles) SELECT code, category_code, nutrient, value, lower_bound, upper_bound, already_flagged "
    "FROM vals JOIN bounds USING (category_code, nutrient) WHERE value < lower_bound OR value > upper_bound"
)
