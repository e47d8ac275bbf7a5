"""Plain SQL (DuckDB dialect) of the reports."""

from __future__ import annotations

from shelfmart.plans.mart_sql import mart_ctes
from shelfmart.plans.silver_sql import RATIO, RATIO_RULE, SALT_RULE, SUGARS_RULE, silver_ctes

_MART = f"WITH {mart_ctes()}"
_SILVER = f"WITH {silver_ctes()}"
_TRUE = "'{\"anomaly\":true}'"

TOP_BRANDS_SQL = (
    f"{_MART} SELECT b.brand_name, count(*) AS nb_products FROM dim_product p JOIN dim_brand b USING (brand_id) "
    "GROUP BY b.brand_name ORDER BY nb_products DESC, brand_name ASC LIMIT 10"
)
NUTRISCORE_BY_COUNTRY_SQL = (
    f"{_MART} SELECT c.country_code, p.nutriscore_grade, count(*) AS total FROM dim_product p "
    "JOIN dim_country c USING (country_id) GROUP BY 1, 2 ORDER BY country_code ASC, total DESC, "
    "nutriscore_grade ASC NULLS LAST"
)
SWEETEST_PRODUCTS_SQL = (
    f"{_MART} SELECT product_name, sugars_100g FROM dim_product WHERE sugars_100g IS NOT NULL "
    "ORDER BY sugars_100g DESC, product_code ASC LIMIT 10"
)
QUALITY_PREVIEW_SQL = (
    f"{_SILVER} SELECT code, product_name_clean, brands, countries_tags, nutriscore_grade, sugars_100g, "
    "salt_100g, completeness_score, quality_issues_json FROM silver ORDER BY code LIMIT 10"
)
ANOMALY_RATE_BY_BRAND_SQL = (
    f"{_MART} SELECT b.brand_name, count(*) AS products, count(*) FILTER (WHERE quality_issues_json = {_TRUE}) "
    "AS anomalous, CAST(count(*) FILTER (WHERE quality_issues_json = " + _TRUE + ") AS DOUBLE) / count(*) "
    "AS anomaly_rate FROM dim_product p JOIN dim_brand b USING (brand_id) GROUP BY 1"
)
COMPLETENESS_BY_COUNTRY_SQL = (
    f"{_MART} SELECT c.country_code, count(*) AS products, avg(completeness_score) AS avg_completeness, "
    "count(*) FILTER (WHERE completeness_score = 1.0) AS complete_products FROM dim_product p "
    "JOIN dim_country c USING (country_id) GROUP BY 1"
)
NUTRISCORE_BY_CATEGORY_SQL = (
    f"{_MART} SELECT g.category_code, p.nutriscore_grade, count(*) AS products FROM dim_product p "
    "JOIN dim_category g USING (category_id) GROUP BY 1, 2"
)


def _clean(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


NUTRIENT_PROFILE_BY_CATEGORY_SQL = (
    f"{_MART} SELECT g.category_code, count(*) AS products, avg({_clean('sugars_100g')}) AS sugars_avg, "
    f"min({_clean('sugars_100g')}) AS sugars_min, max({_clean('sugars_100g')}) AS sugars_max, "
    f"avg({_clean('salt_100g')}) AS salt_avg, min({_clean('salt_100g')}) AS salt_min, "
    f"max({_clean('salt_100g')}) AS salt_max FROM dim_product p JOIN dim_category g USING (category_id) GROUP BY 1"
)
PRODUCTS_MODIFIED_PER_MONTH_SQL = (
    f"{_MART} SELECT t.year, t.month, count(*) AS products FROM dim_product p JOIN dim_time t USING (time_id) "
    "GROUP BY 1, 2"
)
GRADE_CROSSTAB_SQL = (
    f"{_SILVER} SELECT nutriscore_grade, ecoscore_grade, count(*) AS products FROM silver GROUP BY 1, 2"
)
NOVA_BY_COUNTRY_SQL = (
    f"{_MART} SELECT c.country_code, p.nova_group, count(*) AS products FROM dim_product p "
    "JOIN dim_country c USING (country_id) GROUP BY 1, 2"
)
REVISION_DEPTH_HISTOGRAM_SQL = (
    f"{_SILVER} SELECT r AS revisions, count(*) AS codes, r * count(*) AS records FROM "
    "(SELECT code, count(*) AS r FROM clean GROUP BY code) GROUP BY r"
)
BRONZE_DUPLICATE_CODES_SQL = (
    f"{_SILVER} SELECT code, count(*) AS records, count(DISTINCT last_modified_t) AS distinct_timestamps "
    "FROM clean GROUP BY code HAVING count(*) > 1"
)
QUARANTINE_ANOMALOUS_PRODUCTS_SQL = (
    f"{_SILVER} SELECT code, {SUGARS_RULE} AS sugars_out_of_bounds, {SALT_RULE} AS salt_out_of_bounds, "
    f"{RATIO_RULE} AS salt_sodium_inconsistent, sugars_100g, salt_100g, sodium_100g FROM silver "
    f"WHERE {SUGARS_RULE} OR {SALT_RULE} OR {RATIO_RULE}"
)
SALT_SODIUM_RATIO_BUCKETS_SQL = (
    f"{_SILVER} SELECT CASE WHEN isnan(r) THEN 'nan' WHEN r < 0.8 THEN 'below_0.8' WHEN r > 1.2 THEN 'above_1.2' "
    f"ELSE '0.8_to_1.2' END AS bucket, count(*) AS products FROM (SELECT {RATIO} AS r FROM silver) "
    "WHERE r IS NOT NULL GROUP BY 1"
)
COMPLETENESS_HISTOGRAM_SQL = (
    f"{_SILVER} SELECT completeness_score, count(*) AS products, count(*) FILTER "
    f"(WHERE quality_issues_json = {_TRUE}) AS anomalous FROM silver GROUP BY 1"
)
TIMESTAMP_TIE_CODES_SQL = (
    f"{_SILVER}, ranked AS (SELECT code, source_row_id, last_modified_t, max(last_modified_t) OVER (PARTITION BY code) "
    "AS top FROM clean) SELECT code, count(*) AS tied, max(source_row_id) AS winner_source_row_id FROM ranked "
    "WHERE last_modified_t = top OR (top IS NULL) GROUP BY code HAVING count(*) >= 2"
)


def _rejections(dimension: str, missing: str, valid: str) -> str:
    return (
        f"SELECT '{dimension}' AS dimension, 'no_value' AS outcome, count(*) FILTER (WHERE {missing}) AS products "
        f"FROM silver UNION ALL SELECT '{dimension}', 'rejected', count(*) FILTER (WHERE NOT ({missing}) AND NOT "
        f"coalesce({valid}, false)) FROM silver UNION ALL SELECT '{dimension}', 'matched', count(*) FILTER "
        f"(WHERE NOT ({missing}) AND coalesce({valid}, false)) FROM silver"
    )


def _dimension_key_rejections_sql() -> str:
    from shelfmart.plans.silver_sql import brand_key_sql, tag_key_sql

    parts = [
        _rejections("brand", "brands IS NULL", f"length({brand_key_sql('brands')}) > 1"),
        _rejections(
            "country",
            "countries_tags IS NULL OR split_part(countries_tags, ',', 1) = ''",
            f"regexp_matches({tag_key_sql('countries_tags', 64)}, '^[a-z]{{2}}:[a-z0-9-]+$')",
        ),
        _rejections(
            "category",
            "categories_tags IS NULL OR split_part(categories_tags, ',', 1) = ''",
            f"length({tag_key_sql('categories_tags', 255)}) > 3",
        ),
        _rejections(
            "time", "last_modified_t IS NULL", "last_modified_t BETWEEN -30610224000 AND 253402300799"
        ),
    ]
    return f"{_SILVER} " + " UNION ALL ".join(parts)


DIMENSION_KEY_REJECTIONS_SQL = _dimension_key_rejections_sql()


def _brand_spelling_variants_sql() -> str:
    from shelfmart.plans.silver_sql import brand_key_sql

    return (
        f"{_SILVER}, k AS (SELECT {brand_key_sql('brands')} AS brand_key, brands FROM clean WHERE brands IS NOT NULL) "
        "SELECT brand_key, count(DISTINCT brands) AS variants, count(*) AS records, min(brands) AS sample FROM k "
        "WHERE length(brand_key) > 1 GROUP BY brand_key HAVING count(DISTINCT brands) >= 2"
    )


BRAND_SPELLING_VARIANTS_SQL = _brand_spelling_variants_sql()


def _rejected_country_tags_sql() -> str:
    from shelfmart.plans.silver_sql import tag_key_sql

    return (
        f"{_SILVER}, t AS (SELECT split_part(countries_tags, ',', 1) AS country_tag, "
        f"{tag_key_sql('countries_tags', 64)} AS country_key FROM silver WHERE countries_tags IS NOT NULL "
        "AND split_part(countries_tags, ',', 1) <> '') SELECT country_tag, country_key, count(*) AS products "
        "FROM t WHERE NOT regexp_matches(country_key, '^[a-z]{2}:[a-z0-9-]+$') GROUP BY 1, 2"
    )


REJECTED_COUNTRY_TAGS_SQL = _rejected_country_tags_sql()
