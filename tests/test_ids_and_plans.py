"""Dense ids and the shape of the physical plans."""

from __future__ import annotations

import contextlib
from datetime import date

from plans import plan_text
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmart.operators import dims, history
from shelfmart.operators.ids import assign_dense_ids
from shelfmart.operators.latest import latest_per_key, newest_first
from shelfmart.operators.lookup import lookup_ids


def test_dense_ids_match_row_number(spark):
    keys = spark.range(0, 5000).select(F.format_string("k%07d", (F.col("id") * 7919) % 100003).alias("key"))
    keys = keys.distinct().repartition(13)
    ids = assign_dense_ids(keys, ["key"], "key_id", start=1)
    expected = keys.select("key", F.row_number().over(Window.orderBy("key")).alias("expected"))
    joined = ids.join(expected, "key")
    assert joined.where(F.col("key_id") != F.col("expected")).count() == 0
    assert ids.count() == keys.count()


def test_dense_ids_offset_and_empty(spark):
    keys = spark.createDataFrame([("b",), ("a",), ("c",)], "key string")
    got = [(r.key, r.key_id) for r in assign_dense_ids(keys, ["key"], "key_id", start=41).orderBy("key").collect()]
    assert got == [("a", 41), ("b", 42), ("c", 43)]
    assert assign_dense_ids(keys.limit(0), ["key"], "key_id").count() == 0


def test_ids_ignore_input_partitioning(spark):
    keys = spark.range(0, 2000).select(F.col("id").cast("string").alias("key"))
    a = {r.key: r.key_id for r in assign_dense_ids(keys.repartition(3), ["key"], "key_id").collect()}
    b = {r.key: r.key_id for r in assign_dense_ids(keys.repartition(17), ["key"], "key_id").collect()}
    assert a == b


def test_latest_per_key_limits_before_shuffle(spark):
    rows = spark.range(0, 1000).select(
        (F.col("id") % 3).cast("string").alias("code"),
        F.col("id").alias("source_row_id"),
        (F.col("id") % 10).alias("last_modified_t"),
    )
    plan = plan_text(latest_per_key(rows, ["code"], newest_first()))
    assert plan.count("WindowGroupLimit") >= 2
    assert "BatchEvalPython" not in plan


def test_hot_key_is_reduced_before_the_shuffle(spark):
    # One code holding most rows: each map task forwards at most one row per code.
    rows = spark.range(0, 20000, numPartitions=8).select(
        F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise(F.lit("0000000000000")).alias("code"),
        F.col("id").alias("source_row_id"),
        F.lit(5).cast("long").alias("last_modified_t"),
    )
    best = latest_per_key(rows, ["code"], newest_first())
    hot = best.where(F.col("code") == "0000000000000").first()
    assert hot.source_row_id == 19999


@contextlib.contextmanager
def no_broadcasts(spark):
    """Joins as Spark plans them for tables beyond its broadcast threshold."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def test_lookup_of_frequent_and_null_keys_broadcast_or_shuffled(spark, tmp_path):
    # A fact table where one key holds most rows, made up for the test.
    facts = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(
            (F.col("id") % 50).cast("string")
        ).alias("k"),
        F.col("id"),
    )
    spark.range(0, 40).select(
        F.when(F.col("id") == 39, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("code"),
        (F.col("id") + 100).alias("code_id"),
    ).write.parquet(str(tmp_path / "dim"))
    dim = spark.read.parquet(str(tmp_path / "dim"))

    def looked_up():
        joined = lookup_ids(facts, dim, "k", "code", "code_id")
        return plan_text(joined), {r.id: (r.k, r.code_id) for r in joined.collect()}, joined.count()

    plan, found, rows = looked_up()
    assert "BroadcastHashJoin" in plan and rows == len(found) == 20000
    ids = {"hot": 139} | {str(n): n + 100 for n in range(39)}
    assert all(code_id == ids.get(k) for k, code_id in found.values())
    with no_broadcasts(spark):
        plan, shuffled, rows = looked_up()
    assert "SortMergeJoin" in plan and rows == 20000 and shuffled == found


def test_chained_shuffle_lookups_scan_the_input_once(spark, tmp_path):
    keys = ["k1", "k2", "k3", "k4"]
    spark.range(100).select("id", *[F.col("id").alias(k) for k in keys]).write.parquet(str(tmp_path / "facts"))
    spark.range(100).select("id", (F.col("id") + 1).alias("number")).write.parquet(str(tmp_path / "dim"))
    rows, dim = (spark.read.parquet(str(tmp_path / name)) for name in ("facts", "dim"))
    for key in keys:
        rows = lookup_ids(rows, dim.withColumnRenamed("number", f"{key}_id"), key, "id", f"{key}_id")
    with no_broadcasts(spark):
        assert plan_text(rows, "simple").count("FileScan") == 1 + len(keys)


def test_silver_and_product_plans(spark, tables):
    from shelfmart.operators.dims import dim_brand, dim_category, dim_country, dim_time
    from shelfmart.operators.product import dim_product, resolve_ids
    from shelfmart.plans.reports import top_brands
    from shelfmart.plans.silver import bronze_feed, silver_from_bronze
    from shelfmart.sources.feed import read_table

    silver = silver_from_bronze(bronze_feed(read_table(spark, tables, "product_feed")))
    plan = plan_text(silver)
    for python_eval in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_eval not in plan
    assert "WindowGroupLimit" in plan
    assert "ingredients_text" not in plan.split("ReadSchema")[1].split("\n")[0]
    dims = (dim_brand(silver), dim_country(silver), dim_category(silver), dim_time(silver))
    assert plan_text(resolve_ids(silver, *dims)).count("BroadcastHashJoin") >= 4
    products = dim_product(silver, *dims)
    report = plan_text(top_brands(products, dim_brand(silver)))
    assert "TakeOrderedAndProject" in report


def test_jobs_write_only_the_dimensions_they_use(spark, tables):
    from pathlib import Path

    from shelfmart.plans import jobs
    from shelfmart.session import checkpoint_dir, job_output

    scratch = Path(checkpoint_dir(spark).removeprefix("file:")) / "tables"

    def written_by(job, name):
        before = set(scratch.glob("*"))
        assert job(spark, tables).count() > 0
        assert set(scratch.glob("*")) == before  # no intermediate table is left
        return {p.name for p in Path(job_output(spark, tables, name)).glob("*")}

    assert written_by(jobs.sweetest_products_report_job, "sweetest_products_report") == {"silver"}
    assert written_by(jobs.top_brands_report_job, "top_brands_report") == {"silver", "dim_brand"}
    assert written_by(jobs.dim_brand_build_job, "dim_brand_build") == {"silver", "dim_brand"}
    assert "bronze" not in written_by(jobs.build_mart_job, "build_mart")


def test_stored_keys_are_not_derived_again(spark):
    silver = spark.createDataFrame(
        [("1", "Café", "Nestlé", "en:snacks", "en:france", 86400)],
        "code string, product_name_clean string, brands string, categories_tags string, countries_tags string,"
        " last_modified_t long",
    )
    keyed = dims.keyed_once(silver)
    assert tuple(keyed.first()) == ("1", "Café", "Nestlé", "nestle", "en:snacks", "en:france", date(1970, 1, 2))
    for rows in (dims.with_keys(keyed), dims.brand_names(keyed), dims.country_codes(keyed), dims.category_codes(keyed)):
        assert rows.count() == 1
        assert "regexp_replace" not in plan_text(rows)


def test_replay_folds_each_product_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(history, "materialize_table", lambda df: plans.append(plan_text(df)) or df)
    attributes = "product_name string, brand_sk long, primary_category_sk long, country_sk long"
    previous = spark.createDataFrame(
        [(1, "a", "old", 1, 1, 1, date(2024, 1, 1), None, 1)],
        f"product_sk long, code string, {attributes}, effective_from date, effective_to date, is_current int",
    )
    events = spark.createDataFrame(
        [
            ("a", date(2024, 2, 2), "upsert", date(2024, 2, 1), "new", 1, 1, 1),
            ("never there", date(2024, 2, 2), "delete", None, None, None, None, None),
        ],
        f"code string, day date, op string, d date, {attributes}",
    )
    replayed = history.replay_daily(previous, events)
    rows = sorted((r.code, r.product_name, r.effective_from, r.effective_to) for r in replayed.collect())
    assert rows == [("a", "new", date(2024, 2, 1), None), ("a", "old", date(2024, 1, 1), date(2024, 2, 1))]
    assert plans[0].count("aggregate(") == 1
