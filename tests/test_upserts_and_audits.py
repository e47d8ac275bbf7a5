"""Dimension upserts keep ids, and the constraint audit finds seeded violations."""

from __future__ import annotations

from plans import plan_text
from pyspark.sql import functions as F

from shelfmart.operators.audits import audit_columns, audit_mart, audit_values
from shelfmart.operators.dims import upsert_dimension
from shelfmart.operators.history import dangling_references


def test_upsert_keeps_ids_and_reruns_to_nothing(spark):
    # Brand rows made up for the test.
    previous = spark.createDataFrame([(10, "Nestlé", "nestle"), (3, "Bio", "bio")], "brand_id long, brand_name string, brand_key string")
    current = spark.createDataFrame([("NESTLE", "nestle"), ("Zeta", "zeta"), ("Alpha", "alpha")], "brand_name string, brand_key string")
    merged = upsert_dimension(previous, current, "brand_key", "brand_id", ["brand_name"])
    rows = {r.brand_key: (r.brand_id, r.brand_name, r.is_new) for r in merged.collect()}
    assert rows == {
        "nestle": (10, "Nestlé", False),
        "bio": (3, "Bio", False),
        "alpha": (11, "Alpha", True),
        "zeta": (12, "Zeta", True),
    }
    again = upsert_dimension(merged.drop("is_new"), current, "brand_key", "brand_id", ["brand_name"])
    assert again.where("is_new").count() == 0 and again.count() == 4


def test_audit_finds_seeded_violations(spark):
    brand = spark.createDataFrame(
        [(1, "A", "a"), (1, "B", "b"), (2, "C" * 300, None)], "brand_id long, brand_name string, brand_key string"
    )
    country = spark.createDataFrame([(1, "en:france")], "country_id long, country_code string")
    category = spark.createDataFrame([(1, "en:snacks")], "category_id long, category_code string")
    time = spark.createDataFrame([(1,)], "time_id long").withColumn("date_value", F.current_date())
    product = spark.createDataFrame(
        [(1, "001", 1, 9, None, 1, "abcdefghijklmnopq"), (2, "001", 5, 1, 1, None, "a")],
        "product_id long, product_code string, brand_id long, country_id long, category_id long, time_id long, "
        "nutriscore_grade string",
    ).withColumn("ecoscore_grade", F.lit(None).cast("string")).withColumn("nova_group", F.lit("4"))
    tables = {"dim_brand": brand, "dim_country": country, "dim_category": category, "dim_time": time,
              "dim_product": product}
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in audit_mart(tables).collect()}
    assert got[("dim_brand", "brand_id", "unique")] == 1
    assert got[("dim_brand", "brand_key", "not_null")] == 1
    assert got[("dim_brand", "brand_name", "max_length")] == 1
    assert got[("dim_product", "product_code", "unique")] == 1
    assert got[("dim_product", "nutriscore_grade", "max_length")] == 1
    assert got[("dim_product", "brand_id", "foreign_key")] == 1
    assert got[("dim_product", "country_id", "foreign_key")] == 1
    assert got[("dim_product", "category_id", "foreign_key")] == 0
    assert len(got) == 27


def test_audit_reads_each_table_once_for_columns_and_once_for_values(spark, tmp_path):
    spark.range(3).select(
        F.col("id").alias("brand_id"), F.lit("x").alias("brand_name"), F.lit("x").alias("brand_key")
    ).write.parquet(str(tmp_path / "dim_brand"))
    brand = spark.read.parquet(str(tmp_path / "dim_brand"))
    assert plan_text(audit_columns(brand, "dim_brand"), "simple").count("FileScan") == 1
    values = audit_values(brand, "dim_brand", {})
    assert plan_text(values, "simple").count("FileScan") == 1
    assert {r.column_name: r.violations for r in values.collect()} == {"brand_key": 1, "brand_id": 0}


def test_dangling_references(spark):
    history = spark.createDataFrame([(1,), (1,), (7,), (None,), (8,)], "brand_sk long")
    parent = spark.createDataFrame([(1,)], "brand_id long")
    row = dangling_references(history, [("brand_sk", parent, "brand_id")]).first()
    assert (row.column_name, row.non_null, row.dangling, row.dangling_values) == ("brand_sk", 4, 2, 2)
