"""Plain SQL (DuckDB dialect) of the feed layers and the silver table.

These statements restate, in plain SQL over the input tables registered as
views, what the Spark jobs compute. The test suite runs both and compares.
"""

from __future__ import annotations

from shelfmart.functions.text import FOLD_FROM, FOLD_TO

WS = r"[ \t\n\x0B\f\r]"
INTEGER_RE = rf"^{WS}*([+-]?[0-9]+){WS}*$"
DOUBLE_RE = rf"^{WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN){WS}*$"

NUTRIENTS = [
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "sugars_100g",
    "salt_100g",
    "proteins_100g",
    "fiber_100g",
    "sodium_100g",
]
TEXTS = [
    "code",
    "product_name",
    "product_name_fr",
    "brands",
    "categories_tags",
    "countries_tags",
    "nutriscore_grade",
    "nova_group",
    "ecoscore_grade",
]
CLEANED = ["code", "product_name", "product_name_fr", "brands", "categories_tags", "countries_tags",
           "nutriscore_grade", "ecoscore_grade"]


def to_long_sql(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{INTEGER_RE}', 1), '') AS BIGINT)"


def to_double_sql(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{DOUBLE_RE}', 1), '') AS DOUBLE)"


def ascii_key_sql(x: str) -> str:
    s = f"trim(lower({x}), ' ')"
    s = f"regexp_replace({s}, '{WS}+', ' ', 'g')"
    s = f"translate({s}, '{FOLD_FROM}', '{FOLD_TO}')"
    s = f"replace(replace(replace({s}, 'ß', 'ss'), 'œ', 'oe'), 'æ', 'ae')"
    s = f"regexp_replace({s}, '[^a-z0-9:_\\- ]', '', 'g')"
    s = f"regexp_replace({s}, ' +', ' ', 'g')"
    return f"trim({s}, ' ')"


def brand_key_sql(x: str) -> str:
    return f"substring({ascii_key_sql(f'substring({x}, 1, 255)')}, 1, 255)"


def tag_key_sql(x: str, length: int) -> str:
    return f"substring(replace({ascii_key_sql(f'split_part({x}, {chr(39)},{chr(39)}, 1)')}, ' ', ''), 1, {length})"


def date_sql(t: str) -> str:
    return (
        f"CASE WHEN {t} BETWEEN -30610224000 AND 253402300799 "
        f"THEN DATE '1970-01-01' + CAST(floor({t} / 86400) AS INTEGER) END"
    )


def bronze_select(source: str, countries: str = "countries_tags", fr: str = "product_name_fr",
                  eco: str = "ecoscore_grade", row_id: str = "source_row_id") -> str:
    texts = []
    for c in TEXTS:
        if c == "countries_tags":
            texts.append(f"CAST({countries} AS VARCHAR) AS countries_tags")
        elif c == "product_name_fr":
            texts.append(f"CAST({fr} AS VARCHAR) AS product_name_fr")
        elif c == "ecoscore_grade":
            texts.append(f"CAST({eco} AS VARCHAR) AS ecoscore_grade")
        else:
            texts.append(f"CAST({c} AS VARCHAR) AS {c}")
    nums = [f"{to_double_sql(c)} AS {c}" for c in NUTRIENTS]
    return (
        f"SELECT CAST({row_id} AS BIGINT) AS source_row_id, {', '.join(texts)}, "
        f"{to_long_sql('last_modified_t')} AS last_modified_t, {', '.join(nums)} FROM {source}"
    )


BRONZE_COLUMNS = ["source_row_id"] + TEXTS + ["last_modified_t"] + NUTRIENTS


def clean_select(source: str) -> str:
    cols = []
    for c in BRONZE_COLUMNS:
        cols.append(f"NULLIF(trim({c}, ' '), '') AS {c}" if c in CLEANED else c)
    inner = f"SELECT {', '.join(cols)} FROM {source}"
    return (
        f"SELECT *, coalesce(product_name_fr, product_name) AS product_name_clean FROM ({inner}) "
        "WHERE code IS NOT NULL AND (coalesce(product_name_fr, product_name) IS NOT NULL OR brands IS NOT NULL "
        "OR categories_tags IS NOT NULL OR countries_tags IS NOT NULL OR sugars_100g IS NOT NULL "
        "OR salt_100g IS NOT NULL OR energy_100g IS NOT NULL)"
    )


def latest_select(source: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY code "
        f"ORDER BY last_modified_t DESC NULLS LAST, source_row_id DESC) AS _rn FROM {source}) WHERE _rn = 1"
    )


SUGARS_RULE = "coalesce(sugars_100g < 0 OR sugars_100g > 100, false)"
SALT_RULE = "coalesce(salt_100g < 0 OR salt_100g > 25, false)"
RATIO = "CASE WHEN sodium_100g > 0 AND salt_100g IS NOT NULL THEN salt_100g / (sodium_100g * 2.5) END"
RATIO_RULE = f"coalesce(({RATIO}) < 0.8 OR ({RATIO}) > 1.2, false)"


def score_select(source: str) -> str:
    flags = (
        "CAST(product_name_clean IS NOT NULL AS INTEGER) AS has_name, "
        "CAST(brands IS NOT NULL AS INTEGER) AS has_brand, "
        "CAST(categories_tags IS NOT NULL AS INTEGER) AS has_category, "
        "CAST(countries_tags IS NOT NULL AS INTEGER) AS has_country, "
        "CAST(energy_100g IS NOT NULL OR sugars_100g IS NOT NULL OR salt_100g IS NOT NULL AS INTEGER) AS has_nutrients"
    )
    return (
        f"SELECT *, CAST(has_name + has_brand + has_category + has_country + has_nutrients AS DOUBLE) / 5.0 "
        f"AS completeness_score, CASE WHEN {SUGARS_RULE} OR {SALT_RULE} OR {RATIO_RULE} "
        f"THEN '{{\"anomaly\":true}}' ELSE '{{\"anomaly\":false}}' END AS quality_issues_json "
        f"FROM (SELECT *, {flags} FROM {source})"
    )


def silver_ctes(feed: str = "product_feed") -> str:
    """CTEs ``bronze``, ``clean``, ``latest`` and ``silver`` over the current export."""
    return (
        f"bronze AS ({bronze_select(feed)}), clean AS ({clean_select('bronze')}), "
        f"latest AS ({latest_select('clean')}), silver AS ({score_select('latest')})"
    )


def legacy_bronze_select() -> str:
    return bronze_select("legacy_feed", countries="countries", fr="NULL", eco="NULL")


BRONZE_FEED_SQL = f"WITH {silver_ctes()} SELECT * FROM bronze"
LEGACY_BRONZE_FEED_SQL = legacy_bronze_select()
CLEAN_FEED_RECORDS_SQL = f"WITH {silver_ctes()} SELECT * FROM clean"
LATEST_PRODUCT_RECORDS_SQL = f"WITH {silver_ctes()} SELECT * FROM latest"
SILVER_PRODUCTS_SQL = f"WITH {silver_ctes()} SELECT * FROM silver"
MULTI_FEED_SILVER_SQL = (
    f"WITH bronze AS ({bronze_select('product_feed')} UNION ALL {legacy_bronze_select()}), "
    f"clean AS ({clean_select('bronze')}), latest AS ({latest_select('clean')}), "
    f"silver AS ({score_select('latest')}) SELECT * FROM silver"
)
ASCII_MATCH_KEYS_SQL = (
    f"SELECT raw_text, {ascii_key_sql('raw_text')} AS key FROM "
    "(SELECT DISTINCT brands AS raw_text FROM product_feed WHERE brands IS NOT NULL)"
)
DIMENSION_KEYS_SQL = (
    f"WITH {silver_ctes()} SELECT code, {brand_key_sql('brands')} AS brand_key, "
    f"{tag_key_sql('categories_tags', 255)} AS category_key, {tag_key_sql('countries_tags', 64)} AS country_key, "
    f"{date_sql('last_modified_t')} AS date_value FROM silver"
)
QUARANTINE_REJECTED_RECORDS_SQL = (
    f"WITH {silver_ctes()} SELECT b.source_row_id, b.code, CASE WHEN NULLIF(trim(b.code, ' '), '') IS NULL "
    "THEN 'no_code' ELSE 'uninformative' END AS reason FROM bronze b ANTI JOIN clean c USING (source_row_id)"
)


def _unparsed_row(c: str, long_type: bool) -> str:
    conv = to_long_sql(c) if long_type else to_double_sql(c)
    nan = "0" if long_type else f"count(*) FILTER (WHERE isnan({conv}))"
    return (
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '') AS raw_present, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND {conv} IS NULL) AS unparsed, "
        f"{nan} AS nan_values FROM product_feed"
    )


UNPARSEABLE_NUMERIC_REPORT_SQL = " UNION ALL ".join(
    [_unparsed_row("last_modified_t", True)] + [_unparsed_row(c, False) for c in NUTRIENTS]
)
