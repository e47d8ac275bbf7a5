"""Every job with a plain-SQL statement of its result, compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_result

from shelfmart.plans import deltas, deltas_sql, history, history_sql, jobs, mart_sql, reports_sql, silver_sql
from shelfmart.streaming import jobs as streaming

CASES = [
    (jobs.bronze_feed_job, silver_sql.BRONZE_FEED_SQL),
    (jobs.legacy_bronze_feed_job, silver_sql.LEGACY_BRONZE_FEED_SQL),
    (jobs.clean_feed_records_job, silver_sql.CLEAN_FEED_RECORDS_SQL),
    (jobs.latest_product_records_job, silver_sql.LATEST_PRODUCT_RECORDS_SQL),
    (jobs.silver_products_job, silver_sql.SILVER_PRODUCTS_SQL),
    (jobs.multi_feed_silver_job, silver_sql.MULTI_FEED_SILVER_SQL),
    (jobs.ascii_match_keys_job, silver_sql.ASCII_MATCH_KEYS_SQL),
    (jobs.dimension_keys_job, silver_sql.DIMENSION_KEYS_SQL),
    (jobs.quarantine_rejected_records_job, silver_sql.QUARANTINE_REJECTED_RECORDS_SQL),
    (jobs.unparseable_numeric_report_job, silver_sql.UNPARSEABLE_NUMERIC_REPORT_SQL),
    (jobs.dim_brand_build_job, mart_sql.DIM_BRAND_BUILD_SQL),
    (jobs.dim_country_build_job, mart_sql.DIM_COUNTRY_BUILD_SQL),
    (jobs.dim_category_build_job, mart_sql.DIM_CATEGORY_BUILD_SQL),
    (jobs.dim_time_build_job, mart_sql.DIM_TIME_BUILD_SQL),
    (jobs.dim_product_build_job, mart_sql.DIM_PRODUCT_BUILD_SQL),
    (jobs.build_mart_job, mart_sql.BUILD_MART_SQL),
    (jobs.mart_refresh_rerun_job, mart_sql.MART_REFRESH_RERUN_SQL),
    (jobs.mart_constraint_audit_job, mart_sql.MART_CONSTRAINT_AUDIT_SQL),
    (jobs.top_brands_report_job, reports_sql.TOP_BRANDS_SQL),
    (jobs.nutriscore_by_country_report_job, reports_sql.NUTRISCORE_BY_COUNTRY_SQL),
    (jobs.sweetest_products_report_job, reports_sql.SWEETEST_PRODUCTS_SQL),
    (jobs.quality_preview_job, reports_sql.QUALITY_PREVIEW_SQL),
    (jobs.anomaly_rate_by_brand_job, reports_sql.ANOMALY_RATE_BY_BRAND_SQL),
    (jobs.completeness_by_country_job, reports_sql.COMPLETENESS_BY_COUNTRY_SQL),
    (jobs.nutriscore_by_category_job, reports_sql.NUTRISCORE_BY_CATEGORY_SQL),
    (jobs.nutrient_profile_by_category_job, reports_sql.NUTRIENT_PROFILE_BY_CATEGORY_SQL),
    (jobs.products_modified_per_month_job, reports_sql.PRODUCTS_MODIFIED_PER_MONTH_SQL),
    (jobs.grade_crosstab_job, reports_sql.GRADE_CROSSTAB_SQL),
    (jobs.nova_by_country_job, reports_sql.NOVA_BY_COUNTRY_SQL),
    (jobs.revision_depth_histogram_job, reports_sql.REVISION_DEPTH_HISTOGRAM_SQL),
    (jobs.bronze_duplicate_codes_job, reports_sql.BRONZE_DUPLICATE_CODES_SQL),
    (jobs.timestamp_tie_codes_job, reports_sql.TIMESTAMP_TIE_CODES_SQL),
    (jobs.brand_spelling_variants_job, reports_sql.BRAND_SPELLING_VARIANTS_SQL),
    (jobs.rejected_country_tags_job, reports_sql.REJECTED_COUNTRY_TAGS_SQL),
    (jobs.quarantine_anomalous_products_job, reports_sql.QUARANTINE_ANOMALOUS_PRODUCTS_SQL),
    (jobs.salt_sodium_ratio_buckets_job, reports_sql.SALT_SODIUM_RATIO_BUCKETS_SQL),
    (jobs.completeness_histogram_job, reports_sql.COMPLETENESS_HISTOGRAM_SQL),
    (jobs.dimension_key_rejections_job, reports_sql.DIMENSION_KEY_REJECTIONS_SQL),
    (history.brand_dim_upsert_job, deltas_sql.BRAND_DIM_UPSERT_SQL),
    (history.country_dim_upsert_job, deltas_sql.COUNTRY_DIM_UPSERT_SQL),
    (history.category_dim_upsert_job, deltas_sql.CATEGORY_DIM_UPSERT_SQL),
    (history.product_history_build_job, history_sql.PRODUCT_HISTORY_BUILD_SQL),
    (history.nutrition_snapshot_build_job, history_sql.NUTRITION_SNAPSHOT_BUILD_SQL),
    (history.products_changed_brand_job, history_sql.PRODUCTS_CHANGED_BRAND_SQL),
    (history.nutrient_trend_by_year_job, history_sql.NUTRIENT_TREND_BY_YEAR_SQL),
    (history.history_current_mismatch_job, history_sql.HISTORY_CURRENT_MISMATCH_SQL),
    (history.history_validity_audit_job, history_sql.HISTORY_VALIDITY_AUDIT_SQL),
    (history.product_history_merge_job, history_sql.PRODUCT_HISTORY_MERGE_SQL),
    (history.prior_history_foreign_key_audit_job, history_sql.PRIOR_HISTORY_FOREIGN_KEY_AUDIT_SQL),
    (deltas.delta_deliveries_dedup_job, deltas_sql.DELTA_DELIVERIES_DEDUP_SQL),
    (deltas.delta_apply_silver_job, deltas_sql.DELTA_APPLY_SILVER_SQL),
    (deltas.dim_product_upsert_job, deltas_sql.DIM_PRODUCT_UPSERT_SQL),
    (deltas.delta_change_summary_job, deltas_sql.DELTA_CHANGE_SUMMARY_SQL),
    (deltas.late_deliveries_job, deltas_sql.LATE_DELIVERIES_SQL),
    (deltas.legacy_only_codes_job, deltas_sql.LEGACY_ONLY_CODES_SQL),
    (streaming.feed_stream_silver_job, silver_sql.SILVER_PRODUCTS_SQL),
    (streaming.delta_stream_upsert_job, deltas_sql.DELTA_STREAM_UPSERT_SQL),
    (streaming.delta_hourly_quality_job, deltas_sql.DELTA_HOURLY_QUALITY_SQL),
    (streaming.delta_stream_quarantine_job, deltas_sql.DELTA_STREAM_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), duckdb_result(tables, sql))


ORDERED = [
    (jobs.top_brands_report_job, reports_sql.TOP_BRANDS_SQL),
    (jobs.nutriscore_by_country_report_job, reports_sql.NUTRISCORE_BY_COUNTRY_SQL),
    (jobs.sweetest_products_report_job, reports_sql.SWEETEST_PRODUCTS_SQL),
    (jobs.quality_preview_job, reports_sql.QUALITY_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_report_order_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), duckdb_result(tables, sql), ordered=True)


def test_quality_report_matches_sql(spark, tables):
    report = jobs.quality_metrics_job(spark, tables)
    path = report.first().input_path
    assert path.endswith("product_feed.parquet")
    assert_same_rows(report, duckdb_result(tables, mart_sql.QUALITY_METRICS_SQL.replace("{input_path}", path)))


def test_product_refresh_keeps_ids(spark, tables):
    previous = jobs.mart(spark, tables, "test_refresh_previous").dim_product
    refreshed = deltas.dim_product_upsert_job(spark, tables)
    applied = deltas.delta_apply_silver_job(spark, tables)
    old = {r.product_code: r.product_id for r in previous.collect()}
    new = {r.product_code: r.product_id for r in refreshed.collect()}
    assert set(new) == {r.code for r in applied.select("code").collect()}
    assert refreshed.count() == len(new)
    for code, pid in new.items():
        if code in old:
            assert pid == old[code]
    added = sorted((code, pid) for code, pid in new.items() if code not in old)
    assert [pid for _, pid in added] == list(range(max(old.values()) + 1, max(old.values()) + 1 + len(added)))
