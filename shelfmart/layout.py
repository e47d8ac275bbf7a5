"""Column layout of the feed, the silver table and the mart tables."""

from __future__ import annotations

# Text columns of the typed record layout, in output order.
TEXT_COLUMNS = [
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

# The eight nutrients per 100 g, converted to doubles.
NUTRIENT_COLUMNS = [
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "sugars_100g",
    "salt_100g",
    "proteins_100g",
    "fiber_100g",
    "sodium_100g",
]

# Epoch-seconds modification time, converted to a 64-bit integer.
TIME_COLUMN = "last_modified_t"

# The typed record layout ("bronze") without the row id.
RECORD_COLUMNS = TEXT_COLUMNS + [TIME_COLUMN] + NUTRIENT_COLUMNS

# Numeric feed columns, in the order reports list them.
NUMERIC_COLUMNS = [TIME_COLUMN] + NUTRIENT_COLUMNS

# When an export's header lacks a wanted column, the first of these
# alternative header names that is present is read instead.
HEADER_FALLBACKS = {
    "countries_tags": ["countries"],
    "saturated_fat_100g": ["saturated-fat_100g"],
}

# Text columns trimmed and blank-to-null'ed by the cleaning step
# (nova_group is deliberately kept exactly as exported).
CLEANED_TEXT_COLUMNS = [
    "code",
    "product_name",
    "product_name_fr",
    "brands",
    "categories_tags",
    "countries_tags",
    "nutriscore_grade",
    "ecoscore_grade",
]

# Fields of which at least one must be present for a record to be kept.
INFORMATIVE_COLUMNS = [
    "product_name_clean",
    "brands",
    "categories_tags",
    "countries_tags",
    "sugars_100g",
    "salt_100g",
    "energy_100g",
]

PRESENCE_FLAGS = ["has_name", "has_brand", "has_category", "has_country", "has_nutrients"]

CLEAN_COLUMNS = ["source_row_id"] + RECORD_COLUMNS + ["product_name_clean"]
SILVER_COLUMNS = CLEAN_COLUMNS + PRESENCE_FLAGS + ["completeness_score", "quality_issues_json"]

PRODUCT_COLUMNS = [
    "product_id",
    "product_code",
    "product_name",
    "brand_id",
    "country_id",
    "category_id",
    "time_id",
    "nutriscore_grade",
    "ecoscore_grade",
    "nova_group",
] + NUTRIENT_COLUMNS + ["completeness_score", "quality_issues_json"]

HISTORY_COLUMNS = [
    "product_sk",
    "code",
    "product_name",
    "brand_sk",
    "primary_category_sk",
    "country_sk",
    "effective_from",
    "effective_to",
    "is_current",
]

# What the nutrition fact table holds per product version and date.
MEASURE_COLUMNS = NUTRIENT_COLUMNS + [
    "nutriscore_grade",
    "nova_group",
    "ecoscore_grade",
    "completeness_score",
    "quality_issues_json",
]

SNAPSHOT_COLUMNS = ["fact_id", "product_sk", "time_sk"] + MEASURE_COLUMNS

# Width limits of the mart's text columns, in characters.
BRAND_KEY_LENGTH = 255
CATEGORY_KEY_LENGTH = 255
COUNTRY_KEY_LENGTH = 64
GRADE_LENGTH = 16
