"""Reruns: the mart refresh replaces every table whole, and re-applying deliveries changes nothing."""

from __future__ import annotations

import tempfile

from compare import assert_same_frames, rows_of_spark

from shelfmart.operators.deltas import apply_deliveries, dedup_deliveries
from shelfmart.plans.mart import MART_TABLES, build_mart
from shelfmart.plans.silver import bronze_feed, silver_from_bronze
from shelfmart.sources.feed import read_table
from shelfmart.sources.sinks import read_back


def test_refresh_replaces_a_stale_copy_and_reruns_identically(spark, tables):
    target = tempfile.mkdtemp(prefix="mart-")
    feed = read_table(spark, tables, "product_feed")
    # A stale, different copy of one table left by an earlier run (made up for the test).
    spark.createDataFrame([(999, "stale", "stale")], "brand_id long, brand_name string, brand_key string").write.parquet(
        f"{target}/dim_brand"
    )
    first = build_mart(spark, feed, target, "feed")
    snapshot = {name: sorted(rows_of_spark(read_back(spark, f"{target}/{name}")), key=str) for name in MART_TABLES}
    assert all(r[2] != "stale" for r in snapshot["dim_brand"])
    assert len(snapshot["dim_product"]) == first.silver.count()
    build_mart(spark, feed, target, "feed")
    again = {name: sorted(rows_of_spark(read_back(spark, f"{target}/{name}")), key=str) for name in MART_TABLES}
    assert again == snapshot


def test_applying_deliveries_twice_changes_nothing(spark, tables):
    silver = silver_from_bronze(bronze_feed(read_table(spark, tables, "product_feed")))
    deliveries = dedup_deliveries(read_table(spark, tables, "feed_deltas"))
    once = apply_deliveries(silver, deliveries).cache()
    twice = apply_deliveries(once, deliveries)
    assert_same_frames(twice, once)
    assert once.select("code").distinct().count() == once.count()


def test_redelivered_copies_count_once(spark, tables):
    deltas = read_table(spark, tables, "feed_deltas")
    doubled = deltas.unionByName(deltas)
    assert dedup_deliveries(doubled).count() == deltas.select("delivery_id").distinct().count()
    assert_same_frames(dedup_deliveries(dedup_deliveries(deltas)), dedup_deliveries(deltas))


def test_refresh_mart_copies_tables_under_fixed_schemas(spark, tables):
    from shelfmart.plans.mart import MART_SCHEMAS, refresh_mart

    built = build_mart(spark, read_table(spark, tables, "product_feed"), tempfile.mkdtemp(prefix="mart-"), "feed")
    target = tempfile.mkdtemp(prefix="copy-")
    copied = refresh_mart(spark, built.tables(), target)
    for name, df in copied.items():
        assert [f.name for f in df.schema.fields] == [f.name for f in MART_SCHEMAS[name].fields]
        assert df.count() == built.tables()[name].count()
