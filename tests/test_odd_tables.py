"""The core jobs on the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_result

from shelfmart.plans import deltas, deltas_sql, history, history_sql, jobs, mart_sql, reports_sql, silver_sql

CASES = [
    (jobs.silver_products_job, silver_sql.SILVER_PRODUCTS_SQL),
    (jobs.multi_feed_silver_job, silver_sql.MULTI_FEED_SILVER_SQL),
    (jobs.build_mart_job, mart_sql.BUILD_MART_SQL),
    (jobs.dim_brand_build_job, mart_sql.DIM_BRAND_BUILD_SQL),
    (jobs.timestamp_tie_codes_job, reports_sql.TIMESTAMP_TIE_CODES_SQL),
    (history.product_history_build_job, history_sql.PRODUCT_HISTORY_BUILD_SQL),
    (history.history_validity_audit_job, history_sql.HISTORY_VALIDITY_AUDIT_SQL),
    (history.brand_dim_upsert_job, deltas_sql.BRAND_DIM_UPSERT_SQL),
    (deltas.delta_apply_silver_job, deltas_sql.DELTA_APPLY_SILVER_SQL),
    (deltas.late_deliveries_job, deltas_sql.LATE_DELIVERIES_SQL),
]


@pytest.fixture(scope="module")
def odd_tables(data_root):
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd tables beside the scale folders")
    return str(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), duckdb_result(odd_tables, sql))
