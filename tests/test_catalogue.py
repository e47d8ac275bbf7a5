"""Catalogue reviews against their plain-SQL statements, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duckdb_result

from shelfmart.plans import catalogue, catalogue_sql, deltas, deltas_sql, jobs
from shelfmart.plans.mart import build_mart
from shelfmart.plans.reports import stored_reports
from shelfmart.session import job_output
from shelfmart.sources.feed import read_table

CASES = [
    (catalogue.consolidated_products_job, catalogue_sql.CONSOLIDATED_PRODUCTS_SQL),
    (catalogue.product_tag_bridges_job, catalogue_sql.PRODUCT_TAG_BRIDGES_SQL),
    (catalogue.duplicate_barcode_products_job, catalogue_sql.DUPLICATE_BARCODE_PRODUCTS_SQL),
    (catalogue.export_field_comparison_job, catalogue_sql.EXPORT_FIELD_COMPARISON_SQL),
    (catalogue.contributor_quality_report_job, catalogue_sql.CONTRIBUTOR_QUALITY_REPORT_SQL),
    (catalogue.brand_history_drift_job, catalogue_sql.BRAND_HISTORY_DRIFT_SQL),
    (catalogue.catalogue_size_by_year_job, catalogue_sql.CATALOGUE_SIZE_BY_YEAR_SQL),
    (catalogue.category_nutrient_outliers_job, catalogue_sql.CATEGORY_NUTRIENT_OUTLIERS_SQL),
    (deltas.quality_report_daily_job, deltas_sql.QUALITY_REPORT_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_matches_sql(spark, data_root, folder, job, sql):
    if not (data_root / folder).is_dir():
        pytest.skip(f"no {folder} tables")
    tables = str(data_root / folder)
    assert_same_rows(job(spark, tables), duckdb_result(tables, sql))


def test_reports_of_a_stored_mart(spark, tables):
    location = job_output(spark, tables, "stored_mart")
    build_mart(spark, read_table(spark, tables, jobs.FEED), location, "export")
    assert_same_rows(stored_reports(spark, location), duckdb_result(tables, catalogue_sql.STORED_MART_REPORTS_SQL))


def test_barcodes_with_and_without_leading_zeros(spark):
    rows = [
        ("12345678", 5, 1, "old"),
        ("0012345678", 9, 2, "new"),
        ("00000000000012345678", 9, 3, "too long"),
        ("12345678x", 9, 4, "no barcode"),
        ("777", 1, 5, "alone"),
    ]
    products = spark.createDataFrame(
        rows, "code string, last_modified_t bigint, source_row_id bigint, product_name_clean string"
    )
    found = {r.code: r.is_latest for r in catalogue.duplicate_barcodes(products).collect()}
    assert found == {"12345678": False, "0012345678": True}


def test_catalogue_size_counts_the_last_day_of_a_year(spark):
    day = dt.date
    rows = [
        ("a", 1, day(2020, 12, 31), day(2021, 12, 31)),  # holds at the end of 2020 only
        ("b", 1, None, day(2021, 1, 1)),
        ("b", 9, day(2022, 5, 1), None),  # a country without a row
        ("c", None, day(2022, 1, 1), None),
    ]
    history = spark.createDataFrame(rows, "code string, country_sk bigint, effective_from date, effective_to date")
    countries = spark.createDataFrame([(1, "en:france")], "country_id bigint, country_code string")
    found = {tuple(r) for r in catalogue.size_by_year(history, countries).collect()}
    assert found == {(2020, "en:france", 2), (2022, None, 2)}
    assert catalogue.size_by_year(history.where("false"), countries).count() == 0


def test_suggested_categories_of_unseen_products(spark, tables_sf001):
    products = jobs.silver(spark, tables_sf001, "test_suggestions")
    suggestions, evaluation = catalogue.category_suggestions(products)
    quality = evaluation.first()
    assert quality.held_out >= 500
    assert quality.right_share >= max(0.75, quality.usual_share + 0.2)
    missing = products.where("product_name_clean is not null and categories_tags is null").select("code")
    assert missing.join(suggestions, "code", "left_anti").count() == 0
    assert suggestions.where("suggested_category is null").count() == 0
    assert suggestions.count() == suggestions.select("code").distinct().count()


def test_stored_daily_reports_stay(spark, tmp_path):
    first = spark.createDataFrame([(dt.date(2024, 1, 1), 5)], "report_date date, silver_count bigint")
    later = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 9), (dt.date(2024, 1, 2), 7)], "report_date date, silver_count bigint"
    )
    path = str(tmp_path / "reports")
    deltas.append_daily_reports(spark, first, path)
    for _ in range(2):
        found = deltas.append_daily_reports(spark, later, path)
        assert sorted(map(tuple, found.collect())) == [(dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 2), 7)]
