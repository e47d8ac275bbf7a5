"""Plain SQL (DuckDB dialect) of the delivery jobs and the dimension upserts."""

from __future__ import annotations

from shelfmart.plans.mart_sql import dimension_ctes
from shelfmart.plans.silver_sql import (
    CLEANED,
    NUTRIENTS,
    RATIO_RULE,
    SALT_RULE,
    SUGARS_RULE,
    TEXTS,
    clean_select,
    latest_select,
    legacy_bronze_select,
    score_select,
    silver_ctes,
    to_double_sql,
    to_long_sql,
)

RECORD = TEXTS + ["last_modified_t"] + NUTRIENTS
APPLIED = (
    [c for c in RECORD]
    + ["product_name_clean", "has_name", "has_brand", "has_category", "has_country", "has_nutrients",
       "completeness_score", "quality_issues_json", "delivery_id"]
)
INFORMATIVE = (
    "(product_name_clean IS NOT NULL OR brands IS NOT NULL OR categories_tags IS NOT NULL "
    "OR countries_tags IS NOT NULL OR sugars_100g IS NOT NULL OR salt_100g IS NOT NULL OR energy_100g IS NOT NULL)"
)


def _typed_deliveries(source: str) -> str:
    texts = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in TEXTS)
    nums = ", ".join(f"{to_double_sql(c)} AS {c}" for c in NUTRIENTS)
    return (
        f"SELECT delivery_id, received_at, export_hour, op, code AS raw_code, {texts}, "
        f"{to_long_sql('last_modified_t')} AS last_modified_t, {nums} FROM {source}"
    )


def _cleaned_deliveries(source: str) -> str:
    cols = ", ".join(f"NULLIF(trim({c}, ' '), '') AS {c}" if c in CLEANED else c for c in RECORD)
    return (
        f"SELECT delivery_id, received_at, export_hour, op, raw_code, {cols}, "
        f"coalesce(NULLIF(trim(product_name_fr, ' '), ''), NULLIF(trim(product_name, ' '), '')) "
        f"AS product_name_clean FROM ({_typed_deliveries(source)})"
    )


DELIVERY_CTES = (
    "dd AS (SELECT DISTINCT * FROM feed_deltas), "
    f"dcl AS ({_cleaned_deliveries('dd')}), "
    f"dcand AS (SELECT {', '.join(RECORD)}, product_name_clean, 1 AS from_d, received_at, delivery_id, op "
    f"FROM dcl WHERE code IS NOT NULL AND (op = 'delete' OR {INFORMATIVE}))"
)


def _winners(candidates: str) -> str:
    ranked = (
        f"SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, from_d DESC, "
        f"received_at DESC NULLS LAST, delivery_id DESC NULLS LAST) AS _rn FROM {candidates}"
    )
    best = f"SELECT * EXCLUDE (_rn, from_d, received_at, op) FROM ({ranked}) WHERE _rn = 1 AND op = 'upsert'"
    return f"SELECT {', '.join(APPLIED)} FROM ({score_select(f'({best})')})"


SILVER_CANDIDATES = (
    f"scand AS (SELECT {', '.join(RECORD)}, product_name_clean, 0 AS from_d, CAST(NULL AS TIMESTAMPTZ) AS received_at, "
    "CAST(NULL AS BIGINT) AS delivery_id, 'upsert' AS op FROM silver)"
)

DELTA_DELIVERIES_DEDUP_SQL = "SELECT DISTINCT * FROM feed_deltas"

DELTA_APPLY_SILVER_SQL = (
    f"WITH {silver_ctes()}, {DELIVERY_CTES}, {SILVER_CANDIDATES}, "
    f"applied AS ({_winners('(SELECT * FROM scand UNION ALL SELECT * FROM dcand)')}) SELECT * FROM applied"
)

DELTA_STREAM_UPSERT_SQL = f"WITH {DELIVERY_CTES} {_winners('dcand')}"

DELTA_CHANGE_SUMMARY_SQL = (
    f"WITH {silver_ctes()}, {DELIVERY_CTES}, {SILVER_CANDIDATES}, "
    f"applied AS ({_winners('(SELECT * FROM scand UNION ALL SELECT * FROM dcand)')}), "
    "j AS (SELECT s.code AS b, a.code AS a, a.delivery_id FROM silver s FULL OUTER JOIN applied a ON s.code = a.code) "
    "SELECT 'inserted' AS change, count(*) FILTER (WHERE b IS NULL) AS products FROM j "
    "UNION ALL SELECT 'updated', count(*) FILTER (WHERE b IS NOT NULL AND a IS NOT NULL AND delivery_id IS NOT NULL) FROM j "
    "UNION ALL SELECT 'deleted', count(*) FILTER (WHERE a IS NULL) FROM j "
    "UNION ALL SELECT 'unchanged', count(*) FILTER (WHERE b IS NOT NULL AND a IS NOT NULL AND delivery_id IS NULL) FROM j"
)

# Every day looks at all that arrived up to its end.
QUALITY_REPORT_DAILY_SQL = (
    f"WITH {silver_ctes()}, {DELIVERY_CTES}, {SILVER_CANDIDATES}, "
    "days AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS report_date, count(*) AS n FROM dd GROUP BY 1), "
    "cand AS (SELECT report_date, c.* FROM days JOIN (SELECT * FROM scand UNION ALL SELECT * FROM dcand) c "
    "ON c.received_at IS NULL OR CAST(c.received_at AT TIME ZONE 'UTC' AS DATE) <= report_date), "
    "best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY report_date, code ORDER BY last_modified_t "
    "DESC NULLS LAST, from_d DESC, received_at DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1), "
    f"state AS ({score_select("(SELECT * FROM best WHERE op = 'upsert')")}) "
    "SELECT report_date, (SELECT count(*) FROM bronze) + (SELECT CAST(sum(n) AS BIGINT) FROM days d "
    "WHERE d.report_date <= s.report_date) AS bronze_count, count(*) AS silver_count, "
    "count(*) - count(DISTINCT code) AS duplicates_after_dedup, avg(completeness_score) AS avg_completeness_score, "
    f"struct_pack(sugars_out_of_bounds := count(*) FILTER (WHERE {SUGARS_RULE}), "
    f"salt_out_of_bounds := count(*) FILTER (WHERE {SALT_RULE}), "
    f"salt_sodium_inconsistent := count(*) FILTER (WHERE {RATIO_RULE})) AS anomalies FROM state s GROUP BY report_date"
)

_DELAY_US = f"(epoch_us(received_at) - CAST({to_long_sql('last_modified_t')} AS HUGEINT) * 1000000)"

LATE_DELIVERIES_SQL = (
    f"SELECT delivery_id, code, op, received_at, CAST(floor({_DELAY_US} / 1000000) AS BIGINT) AS delay_seconds "
    f"FROM (SELECT DISTINCT * FROM feed_deltas) WHERE {_DELAY_US} > 86400000000"
)

_TYPED_RULES = f"({SUGARS_RULE} OR {SALT_RULE} OR {RATIO_RULE})"

DELTA_HOURLY_QUALITY_SQL = (
    f"WITH {DELIVERY_CTES} SELECT export_hour, count(DISTINCT delivery_id) AS deliveries, "
    "count(DISTINCT delivery_id) FILTER (WHERE op = 'delete') AS deletes, "
    "count(DISTINCT delivery_id) FILTER (WHERE coalesce((epoch_us(received_at) - CAST(last_modified_t AS HUGEINT) "
    "* 1000000) > 86400000000, false)) AS late, "
    f"count(DISTINCT delivery_id) FILTER (WHERE op = 'upsert' AND {_TYPED_RULES}) AS anomalous "
    "FROM dcl GROUP BY export_hour"
)

DELTA_STREAM_QUARANTINE_SQL = (
    f"WITH {DELIVERY_CTES} SELECT delivery_id, received_at, op, raw_code AS code, "
    f"CASE WHEN code IS NULL THEN 'no_code' ELSE 'uninformative' END AS reason FROM dcl "
    f"WHERE code IS NULL OR (op = 'upsert' AND NOT {INFORMATIVE})"
)

LEGACY_ONLY_CODES_SQL = (
    f"WITH {silver_ctes()}, lb AS ({legacy_bronze_select()}), lc AS ({clean_select('lb')}), "
    f"ll AS ({latest_select('lc')}) SELECT code, last_modified_t AS legacy_last_modified_t, product_name_clean "
    "FROM ll ANTI JOIN (SELECT DISTINCT code FROM clean) USING (code)"
)


def _upsert(prev: str, current: str, key: str, id_col: str, extra: str = "") -> str:
    extra_sel = f"{extra}, " if extra else ""
    return (
        f"SELECT {id_col}, {extra_sel}{key}, false AS is_new FROM {prev} UNION ALL "
        f"SELECT CAST((SELECT coalesce(max({id_col}), 0) FROM {prev}) + row_number() OVER (ORDER BY n.{key}) AS BIGINT), "
        f"{extra_sel.replace(extra, 'n.' + extra) if extra else ''}n.{key}, true FROM {current} n "
        f"ANTI JOIN {prev} p ON n.{key} = p.{key}"
    )


_DIMS = f"WITH {silver_ctes()}, {dimension_ctes('silver')}"
BRAND_DIM_UPSERT_SQL = f"{_DIMS} {_upsert('mart_brand_prev', 'dim_brand', 'brand_key', 'brand_id', 'brand_name')}"
COUNTRY_DIM_UPSERT_SQL = f"{_DIMS} {_upsert('mart_country_prev', 'dim_country', 'country_code', 'country_id')}"
CATEGORY_DIM_UPSERT_SQL = f"{_DIMS} {_upsert('mart_category_prev', 'dim_category', 'category_code', 'category_id')}"


def _dim_product_upsert_sql() -> str:
    from shelfmart.plans.mart_sql import keyed_select, mart_ctes

    applied = _winners("(SELECT * FROM scand UNION ALL SELECT * FROM dcand)")
    new_time = (
        "SELECT time_id, date_value FROM dim_time UNION ALL SELECT CAST((SELECT coalesce(max(time_id), 0) "
        "FROM dim_time) + row_number() OVER (ORDER BY n.date_value) AS BIGINT), n.date_value FROM a_dim_time n "
        "ANTI JOIN dim_time p ON n.date_value = p.date_value"
    )
    nutrients = ", ".join(f"k.{n}" for n in NUTRIENTS)
    return (
        f"WITH {mart_ctes()}, {DELIVERY_CTES}, {SILVER_CANDIDATES}, applied AS ({applied}), "
        f"{dimension_ctes('applied', prefix='a_')}, "
        f"r_brand AS ({_upsert('dim_brand', 'a_dim_brand', 'brand_key', 'brand_id', 'brand_name')}), "
        f"r_country AS ({_upsert('dim_country', 'a_dim_country', 'country_code', 'country_id')}), "
        f"r_category AS ({_upsert('dim_category', 'a_dim_category', 'category_code', 'category_id')}), "
        f"r_time AS ({new_time}), ak AS ({keyed_select('applied')}), "
        "r AS (SELECT k.code AS product_code, k.product_name_clean AS product_name, b.brand_id, c.country_id, "
        "g.category_id, t.time_id, k.nutriscore_grade, k.ecoscore_grade, k.nova_group, "
        f"{nutrients}, k.completeness_score, k.quality_issues_json FROM ak k "
        "LEFT JOIN r_brand b ON k.brand_key = b.brand_key LEFT JOIN r_country c ON k.country_key = c.country_code "
        "LEFT JOIN r_category g ON k.category_key = g.category_code LEFT JOIN r_time t ON k.date_value = t.date_value), "
        "numbered AS (SELECT r.*, p.product_id AS old_id, row_number() OVER (PARTITION BY p.product_id IS NULL "
        "ORDER BY r.product_code) AS rn FROM r LEFT JOIN dim_product p ON r.product_code = p.product_code) "
        "SELECT CAST(coalesce(old_id, (SELECT max(product_id) FROM dim_product) + rn) AS BIGINT) AS product_id, "
        "* EXCLUDE (old_id, rn) FROM numbered"
    )


DIM_PRODUCT_UPSERT_SQL = _dim_product_upsert_sql()
