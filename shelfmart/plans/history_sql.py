"""Plain SQL (DuckDB dialect) of the product history, the nutrition facts and the history audits.

The fact table is tied to versions with a plain range join here, the
definition of "the version valid that day"; the Spark job reaches the same
rows with an equi-join on the version number.
"""

from __future__ import annotations

from shelfmart.plans.mart_sql import dimension_ctes, keyed_select
from shelfmart.plans.silver_sql import NUTRIENTS, score_select, silver_ctes

HISTORY_CTES = (
    f"{silver_ctes()}, {dimension_ctes('clean', prefix='h_')}, hkeyed AS ({keyed_select('clean')}), "
    "daily AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY code, date_value ORDER BY "
    "last_modified_t DESC NULLS LAST, source_row_id DESC) AS _rn FROM hkeyed WHERE date_value IS NOT NULL) "
    "WHERE _rn = 1), "
    "walk AS (SELECT *, lag(date_value) OVER w AS p_date, lag(product_name_clean) OVER w AS p_name, "
    "lag(brand_key) OVER w AS p_brand, lag(category_key) OVER w AS p_cat, lag(country_key) OVER w AS p_country "
    "FROM daily WINDOW w AS (PARTITION BY code ORDER BY date_value)), "
    "starts AS (SELECT * FROM walk WHERE p_date IS NULL OR product_name_clean IS DISTINCT FROM p_name "
    "OR brand_key IS DISTINCT FROM p_brand OR category_key IS DISTINCT FROM p_cat "
    "OR country_key IS DISTINCT FROM p_country), "
    "dated AS (SELECT code, product_name_clean, brand_key, category_key, country_key, date_value AS effective_from, "
    "lead(date_value) OVER (PARTITION BY code ORDER BY date_value) AS effective_to FROM starts), "
    "undated AS (SELECT code, product_name_clean, brand_key, category_key, country_key, "
    "CAST(NULL AS DATE) AS effective_from, CAST(NULL AS DATE) AS effective_to FROM (SELECT *, row_number() OVER "
    "(PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, source_row_id DESC) AS _rn FROM hkeyed "
    "WHERE code NOT IN (SELECT code FROM daily)) WHERE _rn = 1), "
    "versions AS (SELECT * FROM dated UNION ALL SELECT * FROM undated), "
    "history AS (SELECT row_number() OVER (ORDER BY v.code, v.effective_from NULLS FIRST) AS product_sk, v.code, "
    "v.product_name_clean AS product_name, b.brand_id AS brand_sk, g.category_id AS primary_category_sk, "
    "c.country_id AS country_sk, v.effective_from, v.effective_to, CAST(v.effective_to IS NULL AS INTEGER) "
    "AS is_current FROM versions v LEFT JOIN h_dim_brand b ON v.brand_key = b.brand_key "
    "LEFT JOIN h_dim_category g ON v.category_key = g.category_code "
    "LEFT JOIN h_dim_country c ON v.country_key = c.country_code), "
    f"scored_daily AS ({score_select('daily')}), "
    "snapshot AS (SELECT row_number() OVER (ORDER BY d.code, d.date_value) AS fact_id, h.product_sk, "
    "t.time_id AS time_sk, "
    + ", ".join(f"d.{n}" for n in NUTRIENTS)
    + ", d.nutriscore_grade, d.nova_group, d.ecoscore_grade, d.completeness_score, d.quality_issues_json, "
    "d.date_value FROM scored_daily d LEFT JOIN history h ON h.code = d.code AND h.effective_from <= d.date_value "
    "AND (h.effective_to IS NULL OR d.date_value < h.effective_to) "
    "LEFT JOIN h_dim_time t ON t.date_value = d.date_value)"
)

PRODUCT_HISTORY_BUILD_SQL = f"WITH {HISTORY_CTES} SELECT * FROM history"
NUTRITION_SNAPSHOT_BUILD_SQL = f"WITH {HISTORY_CTES} SELECT * EXCLUDE (date_value) FROM snapshot"
PRODUCTS_CHANGED_BRAND_SQL = (
    f"WITH {HISTORY_CTES} SELECT code, count(DISTINCT brand_sk) AS brands, count(*) AS versions FROM history "
    "GROUP BY code HAVING count(DISTINCT brand_sk) >= 2"
)
NUTRIENT_TREND_BY_YEAR_SQL = (
    f"WITH {HISTORY_CTES} SELECT t.year, count(*) AS snapshots, "
    "avg(CASE WHEN NOT isnan(s.sugars_100g) THEN s.sugars_100g END) AS avg_sugars_100g, "
    "avg(CASE WHEN NOT isnan(s.salt_100g) THEN s.salt_100g END) AS avg_salt_100g, "
    "count(*) FILTER (WHERE s.quality_issues_json = '{\"anomaly\":true}') AS anomalous "
    "FROM snapshot s JOIN h_dim_time t ON s.time_sk = t.time_id GROUP BY t.year"
)
HISTORY_CURRENT_MISMATCH_SQL = (
    f"WITH {HISTORY_CTES}, per_code AS (SELECT code, count(*) FILTER (WHERE is_current = 1) AS n, "
    "max(CASE WHEN is_current = 1 THEN product_name END) AS name FROM history GROUP BY code), "
    "j AS (SELECT s.code, coalesce(p.n, 0) AS current_versions, s.product_name_clean AS silver_name, "
    "CASE WHEN coalesce(p.n, 0) = 1 THEN p.name END AS history_name FROM silver s LEFT JOIN per_code p USING (code)) "
    "SELECT * FROM j WHERE current_versions <> 1 OR silver_name IS DISTINCT FROM history_name"
)

HISTORY_VALIDITY_AUDIT_SQL = (
    "WITH h AS (SELECT * FROM product_history_prev), "
    "cur AS (SELECT code, 'current_count' AS problem, count(*) FILTER (WHERE is_current = 1) AS rows FROM h "
    "GROUP BY code HAVING count(*) FILTER (WHERE is_current = 1) <> 1), "
    "ov AS (SELECT a.code, 'overlap' AS problem, count(DISTINCT a.product_sk) AS rows FROM h a JOIN h b "
    "ON a.code = b.code AND a.product_sk <> b.product_sk "
    f"AND greatest(coalesce(a.effective_from, DATE '-infinity'), coalesce(b.effective_from, DATE '-infinity')) "
    f"< least(coalesce(a.effective_to, DATE 'infinity'), coalesce(b.effective_to, DATE 'infinity')) GROUP BY a.code), "
    "er AS (SELECT code, 'empty_range' AS problem, count(*) AS rows FROM h WHERE effective_to IS NOT NULL "
    "AND effective_from IS NOT NULL AND effective_to <= effective_from GROUP BY code), "
    "onc AS (SELECT code, 'open_not_current' AS problem, count(*) AS rows FROM h WHERE (effective_to IS NULL AND "
    "is_current = 0) OR (effective_to IS NOT NULL AND is_current = 1) GROUP BY code) "
    "SELECT * FROM cur UNION ALL SELECT * FROM ov UNION ALL SELECT * FROM er UNION ALL SELECT * FROM onc"
)


def _dangling(column: str, parent: str, parent_id: str) -> str:
    return (
        f"SELECT '{column}' AS column_name, count({column}) AS non_null, "
        f"count({column}) FILTER (WHERE {column} NOT IN (SELECT {parent_id} FROM {parent})) AS dangling, "
        f"count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {parent_id} FROM {parent})) "
        f"AS dangling_values FROM product_history_prev"
    )


PRIOR_HISTORY_FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    [
        _dangling("brand_sk", "mart_brand_prev", "brand_id"),
        _dangling("primary_category_sk", "mart_category_prev", "category_id"),
        _dangling("country_sk", "mart_country_prev", "country_id"),
    ]
)


def _merge_sql() -> str:
    from shelfmart.plans.deltas_sql import _upsert
    from shelfmart.plans.mart_sql import keyed_select as keyed

    dims = (
        f"m_brand AS ({_upsert('mart_brand_prev', 'dim_brand', 'brand_key', 'brand_id', 'brand_name')}), "
        f"m_country AS ({_upsert('mart_country_prev', 'dim_country', 'country_code', 'country_id')}), "
        f"m_category AS ({_upsert('mart_category_prev', 'dim_category', 'category_code', 'category_id')})"
    )
    return (
        f"WITH {silver_ctes()}, {dimension_ctes('silver')}, {dims}, ks AS ({keyed('silver')}), "
        "s AS (SELECT k.code, k.product_name_clean AS product_name, b.brand_id AS brand_sk, "
        "g.category_id AS primary_category_sk, c.country_id AS country_sk, k.date_value AS d FROM ks k "
        "LEFT JOIN m_brand b ON k.brand_key = b.brand_key LEFT JOIN m_category g ON k.category_key = g.category_code "
        "LEFT JOIN m_country c ON k.country_key = c.country_code WHERE k.date_value IS NOT NULL), "
        "cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY "
        "effective_from DESC NULLS LAST, product_sk DESC) AS _rn FROM product_history_prev WHERE is_current = 1) "
        "WHERE _rn = 1), "
        "j AS (SELECT s.*, c.product_sk AS cur_sk, c.effective_from AS cur_from, c.product_name AS c_name, "
        "c.brand_sk AS c_brand, c.primary_category_sk AS c_cat, c.country_sk AS c_country FROM s "
        "LEFT JOIN cur c USING (code)), "
        "ch AS (SELECT * FROM j WHERE (cur_sk IS NULL AND NOT EXISTS (SELECT 1 FROM product_history_prev h "
        "WHERE h.code = j.code AND (h.effective_to IS NULL OR h.effective_to > j.d))) OR (cur_sk IS NOT NULL "
        "AND (cur_from IS NULL OR d > cur_from) AND (product_name IS DISTINCT FROM c_name "
        "OR brand_sk IS DISTINCT FROM c_brand OR primary_category_sk IS DISTINCT FROM c_cat "
        "OR country_sk IS DISTINCT FROM c_country))) "
        "SELECT p.product_sk, p.code, p.product_name, p.brand_sk, p.primary_category_sk, p.country_sk, "
        "p.effective_from, coalesce(ch.d, p.effective_to) AS effective_to, "
        "CASE WHEN ch.d IS NOT NULL THEN 0 ELSE p.is_current END AS is_current "
        "FROM product_history_prev p LEFT JOIN ch ON ch.cur_sk = p.product_sk "
        "UNION ALL SELECT CAST((SELECT coalesce(max(product_sk), 0) FROM product_history_prev) + "
        "row_number() OVER (ORDER BY code) AS BIGINT), code, product_name, brand_sk, primary_category_sk, "
        "country_sk, d, CAST(NULL AS DATE), 1 FROM ch"
    )


PRODUCT_HISTORY_MERGE_SQL = _merge_sql()
