"""Hand-made export rows covering each cleaning, deduplication, key and rule edge."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfmart.layout import RECORD_COLUMNS
from shelfmart.operators.cleaning import rejected_records
from shelfmart.operators.dims import (
    brand_names,
    category_codes,
    country_codes,
    dim_brand,
    dim_category,
    dim_country,
    dim_time,
    with_keys,
)
from shelfmart.operators.product import dim_product
from shelfmart.operators.quality import quality_report
from shelfmart.plans.silver import bronze_feed, silver_from_bronze

COLUMNS = ["source_row_id"] + [c for c in RECORD_COLUMNS]

# Export rows made up for the test, one per edge case.
# (id, code, name, name_fr, brands, categories, countries, nutriscore, modified, energy, sugars, salt, sodium)
EDGE_ROWS = [
    (1, "001", "Old", None, "Nestlé", "en:snacks", "en:france", "a", "1600000000", "100", "10", "1", "0.4"),
    (2, " 001 ", "New", "Nouveau", " NESTLE ", "en:snacks,en:sweet", "en:france,en:spain", "b", "1609459200",
     "100", "100", "25", "10"),
    (3, "001", None, None, None, None, None, "c", "1700000000", None, None, None, "1"),
    (4, "  ", "No code", None, None, None, None, None, "1", None, None, None, None),
    (5, "002", "Dated", " ", "Nestlé", "fr:Pâtes fraîches", " EN: France", "a", "1735516800", None, "100.1",
     None, None),
    (6, "002", "Undated", None, None, None, None, None, None, None, None, None, None),
    (7, "003", "Tie A", None, None, None, None, None, "0", None, None, None, None),
    (8, "003", "Tie B", None, "Cœur & Blé,Bio", "en:", "France", None, "0", None, "-1", "26", "10.4"),
    (9, "004", None, None, "日本", ",en:tea", "en:côte-d'ivoire", "", "n/a", None, "1,5", "2", "1"),
    (10, "005", "Edge", None, "X", None, "en:united_states", "e", "1609459199", None, None, "0.6", "0.3"),
    (11, "006", None, None, None, None, None, None, None, None, "NaN", "3", "0"),
    (12, "1", "Short code", None, None, None, None, None, None, None, None, None, None),
]


def raw_rows(spark):
    rows = []
    for r in EDGE_ROWS:
        (sid, code, name, fr, brands, cats, countries, nutri, modified, energy, sugars, salt, sodium) = r
        values = {
            "source_row_id": sid,
            "code": code,
            "product_name": name,
            "product_name_fr": fr,
            "brands": brands,
            "categories_tags": cats,
            "countries_tags": countries,
            "nutriscore_grade": nutri,
            "last_modified_t": modified,
            "energy_100g": energy,
            "sugars_100g": sugars,
            "salt_100g": salt,
            "sodium_100g": sodium,
        }
        rows.append(tuple(values.get(c) for c in COLUMNS))
    schema = ", ".join(f"{c} {'long' if c == 'source_row_id' else 'string'}" for c in COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def silver(spark):
    return silver_from_bronze(bronze_feed(raw_rows(spark))).cache()


EXPECTED = {
    # code: (winning row id, name, brand key, category key, country key, date, score, json)
    "001": (2, "Nouveau", "nestle", "en:snacks", "en:france", dt.date(2021, 1, 1), 1.0, False),
    "002": (5, "Dated", "nestle", "fr:patesfraiches", "en:france", dt.date(2024, 12, 30), 1.0, True),
    "003": (8, "Tie B", "coeur blebio", "en:", "france", dt.date(1970, 1, 1), 1.0, True),
    "004": (9, None, "", "", "en:cote-divoire", None, 0.8, False),
    "005": (10, "Edge", "x", None, "en:united_states", dt.date(2020, 12, 31), 0.8, True),
    "006": (11, None, None, None, None, None, 0.2, True),
    "1": (12, "Short code", None, None, None, None, 0.2, False),
}


def test_silver_rows(silver):
    rows = {r.code: r for r in with_keys(silver).collect()}
    assert set(rows) == set(EXPECTED)
    for code, (sid, name, brand, cat, country, date, score, anomaly) in EXPECTED.items():
        r = rows[code]
        assert r.source_row_id == sid, code
        assert r.product_name_clean == name, code
        assert (r.brand_key, r.category_key, r.country_key, r.date_value) == (brand, cat, country, date), code
        assert r.completeness_score == score, code
        assert r.quality_issues_json == ('{"anomaly":true}' if anomaly else '{"anomaly":false}'), code


def test_dimensions_reject_bad_keys(silver):
    assert sorted(r.brand_key for r in brand_names(silver).collect()) == ["coeur blebio", "nestle"]
    assert sorted(r.country_code for r in country_codes(silver).collect()) == ["en:cote-divoire", "en:france"]
    assert sorted(r.category_code for r in category_codes(silver).collect()) == ["en:snacks", "fr:patesfraiches"]
    brand = dim_brand(silver).collect()
    assert [(r.brand_id, r.brand_key) for r in sorted(brand, key=lambda r: r.brand_id)] == [
        (1, "coeur blebio"),
        (2, "nestle"),
    ]
    # The smallest raw spelling in binary order names the brand.
    assert {r.brand_key: r.brand_name for r in brand}["nestle"] == "NESTLE"


def test_product_table_ids(silver):
    products = dim_product(silver, dim_brand(silver), dim_country(silver), dim_category(silver), dim_time(silver))
    rows = {r.product_code: r for r in products.collect()}
    assert sorted(r.product_id for r in rows.values()) == list(range(1, 8))
    assert rows["001"].product_id == 1 and rows["1"].product_id == 7
    assert rows["003"].brand_id == 1 and rows["003"].country_id is None and rows["003"].category_id is None
    assert rows["004"].country_id == 1 and rows["004"].brand_id is None and rows["004"].time_id is None


def test_quality_report(spark, silver):
    report = quality_report(silver, 12, "feed.tsv").first()
    assert report.bronze_count == 12 and report.silver_count == 7 and report.duplicates_after_dedup == 0
    assert report.avg_completeness_score == pytest.approx(25 / 35)
    assert tuple(report.anomalies) == (3, 1, 1)


def test_rejected_rows(spark):
    rejected = {r.source_row_id: (r.code, r.reason) for r in rejected_records(bronze_feed(raw_rows(spark))).collect()}
    assert rejected == {3: ("001", "uninformative"), 4: ("  ", "no_code")}


def test_empty_silver_report_keeps_null_average(spark, silver):
    report = quality_report(silver.limit(0), 0, "empty").first()
    assert report.silver_count == 0 and report.avg_completeness_score is None
    assert tuple(report.anomalies) == (0, 0, 0)


def test_single_measures(spark, silver):
    from shelfmart.operators.quality import anomaly_counts, avg_completeness, duplicate_key_count, layer_counts

    bronze = bronze_feed(raw_rows(spark))
    assert {r.layer: r.rows for r in layer_counts(bronze, silver).collect()} == {"bronze": 12, "silver": 7}
    assert duplicate_key_count(silver, ["code"]).first().duplicate_keys == 0
    assert duplicate_key_count(bronze, ["code"]).first().duplicate_keys == 3
    assert tuple(anomaly_counts(silver).first()) == (3, 1, 1)
    assert avg_completeness(silver).first()[0] == pytest.approx(25 / 35)
