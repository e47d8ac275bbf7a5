"""Approximate summaries against exact answers, and held-out accuracy of the grade model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmart.operators.model import is_held_out, is_labelled, train_grade_model
from shelfmart.operators.sketches import (
    approx_brand_heavy_hitters,
    approx_distinct_codes_by_country,
    approx_sugar_quantiles_by_category,
    category_code_column,
    country_code_column,
)
from shelfmart.functions.text import brand_key, valid_brand_key
from shelfmart.plans.jobs import silver
from shelfmart.plans.silver import bronze_feed, clean_feed
from shelfmart.sources.feed import read_table


@pytest.fixture(scope="module")
def clean(spark, tables_sf001):
    return clean_feed(bronze_feed(read_table(spark, tables_sf001, "product_feed"))).cache()


def test_distinct_codes_within_bounds(clean):
    approx = {r.country_code: r.approx_codes for r in approx_distinct_codes_by_country(clean).collect()}
    exact_df = clean.select(country_code_column().alias("c"), "code").where("c IS NOT NULL")
    exact = {r.c: r.n for r in exact_df.groupBy("c").agg(F.count_distinct("code").alias("n")).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        if n < 100:
            assert approx[country] == n
        else:
            assert abs(approx[country] - n) <= 0.05 * n


def test_sugar_quantiles_rank_error(spark, tables_sf001):
    rows = silver(spark, tables_sf001, "test_quantiles")
    approx = {r.category_code: r for r in approx_sugar_quantiles_by_category(rows).collect()}
    values = (
        rows.select(category_code_column().alias("c"), "sugars_100g")
        .where("c IS NOT NULL AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)")
        .groupBy("c")
        .agg(F.collect_list("sugars_100g").alias("v"))
        .collect()
    )
    assert set(approx) == {r.c for r in values}
    for r in values:
        vs, n = r.v, len(r.v)
        got = approx[r.c]
        assert got.n == n
        for q, value in ((0.5, got.p50), (0.9, got.p90)):
            assert value in vs
            assert sum(x <= value for x in vs) >= q * n - 0.01 * n
            assert sum(x < value for x in vs) <= q * n + 0.01 * n


def test_heavy_hitters(clean):
    keys = clean.select(brand_key("brands").alias("k")).where(F.col("k").isNotNull() & valid_brand_key("k"))
    n = keys.count()
    exact = {r.k: r.c for r in keys.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.brand_key: r.approx_records for r in approx_brand_heavy_hitters(clean).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, estimate in got.items():
        assert abs(estimate - exact[key]) <= 0.001 * n


def test_grade_model_held_out_accuracy(spark, tables):
    rows = silver(spark, tables.replace("sf0.001", "sf0.1"), "test_model")
    model = train_grade_model(rows)
    ev = model.evaluation.first()
    assert ev.held_out >= 500
    assert ev.accuracy >= 0.55 and ev.accuracy >= ev.majority_share + 0.15
    unlabelled = rows.where(~F.coalesce(F.col("nutriscore_grade").isin(list("abcde")), F.lit(False)))
    predicted = model.predictions
    assert predicted.select("code").distinct().count() == predicted.count()
    assert predicted.where(~F.col("predicted_grade").isin(list("abcde"))).count() == 0
    assert predicted.join(unlabelled, "code", "left_anti").count() == 0
    assert rows.where(is_labelled() & is_held_out()).count() == ev.held_out
