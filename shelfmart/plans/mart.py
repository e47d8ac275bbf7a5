"""The batch job: raw export → bronze → silver → star schema and quality report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shelfmart.layout import NUTRIENT_COLUMNS
from shelfmart.operators.dims import dim_brand, dim_category, dim_country, dim_time, keyed_once
from shelfmart.operators.product import dim_product
from shelfmart.operators.quality import quality_report
from shelfmart.plans.silver import bronze_feed, silver_from_bronze
from shelfmart.session import side_by_side, temporary_tables
from shelfmart.sources.sinks import read_back, write_json_report, write_table


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in pairs])


# Fixed layouts of the five mart tables; every field nullable (see nullable_schema).
MART_SCHEMAS: dict[str, StructType] = {
    "dim_brand": _fields(("brand_id", LongType()), ("brand_name", StringType()), ("brand_key", StringType())),
    "dim_country": _fields(("country_id", LongType()), ("country_code", StringType())),
    "dim_category": _fields(("category_id", LongType()), ("category_code", StringType())),
    "dim_time": _fields(
        ("time_id", LongType()),
        ("date_value", DateType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day", IntegerType()),
        ("week", IntegerType()),
    ),
    "dim_product": _fields(
        ("product_id", LongType()),
        ("product_code", StringType()),
        ("product_name", StringType()),
        ("brand_id", LongType()),
        ("country_id", LongType()),
        ("category_id", LongType()),
        ("time_id", LongType()),
        ("nutriscore_grade", StringType()),
        ("ecoscore_grade", StringType()),
        ("nova_group", StringType()),
        *[(c, DoubleType()) for c in NUTRIENT_COLUMNS],
        ("completeness_score", DoubleType()),
        ("quality_issues_json", StringType()),
    ),
}

MART_TABLES = ["dim_brand", "dim_country", "dim_category", "dim_time", "dim_product"]

# Layout of the run report document.
REPORT_SCHEMA = _fields(
    ("input_path", StringType()),
    ("bronze_count", LongType()),
    ("silver_count", LongType()),
    ("duplicates_after_dedup", LongType()),
    ("avg_completeness_score", DoubleType()),
    (
        "anomalies",
        _fields(
            ("sugars_out_of_bounds", LongType()),
            ("salt_out_of_bounds", LongType()),
            ("salt_sodium_inconsistent", LongType()),
        ),
    ),
)


@dataclass
class Mart:
    """The tables of one mart build, as read back from storage, and the records they come from."""

    bronze: DataFrame
    silver: DataFrame
    dim_brand: DataFrame
    dim_country: DataFrame
    dim_category: DataFrame
    dim_time: DataFrame
    dim_product: DataFrame
    report: DataFrame
    location: str

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MART_TABLES}


def write_silver(spark: SparkSession, bronze: DataFrame, path: str) -> DataFrame:
    """Compute silver once, write it, and return it as read back."""
    write_table(silver_from_bronze(bronze), path)
    return read_back(spark, path)


def write_dimensions(
    spark: SparkSession, rows: DataFrame, location: str, names: list[str] | None = None
) -> dict[str, DataFrame]:
    """Build, write and read back the lookup dimensions ``names`` (all four) from product rows.

    They are independent, so their Spark jobs are submitted side by side
    and share the cluster instead of waiting for one another.
    """
    builders = {"dim_brand": dim_brand, "dim_country": dim_country, "dim_category": dim_category, "dim_time": dim_time}

    def build(name: str) -> DataFrame:
        path = f"{location}/{name}"
        write_table(builders[name](rows), path, MART_SCHEMAS[name])
        return read_back(spark, path)

    return side_by_side({name: (lambda n=name: build(n)) for name in names or builders})


def write_products(spark: SparkSession, silver: DataFrame, dims: dict[str, DataFrame], location: str) -> DataFrame:
    path = f"{location}/dim_product"
    products = dim_product(silver, dims["dim_brand"], dims["dim_country"], dims["dim_category"], dims["dim_time"])
    write_table(products, path, MART_SCHEMAS["dim_product"])
    return read_back(spark, path)


def write_report(spark: SparkSession, silver: DataFrame, raw: DataFrame, location: str, input_path: str) -> DataFrame:
    """The quality report of ``silver``, saved as JSON in ``quality_report`` and read back."""
    write_json_report(quality_report(silver, raw.count(), input_path), f"{location}/quality_report")
    return spark.read.schema(REPORT_SCHEMA).json(f"{location}/quality_report")


def build_mart(spark: SparkSession, raw: DataFrame, location: str, input_path: str) -> Mart:
    """Run the whole batch job on one export and write the mart below ``location``.

    Silver is computed once from the export and reused by every later step; the
    typed ``bronze`` records are counted, not copied. Each table is
    replaced whole, so a rerun on the same input gives identical tables,
    ids included. The quality report is saved as ``quality_report`` (JSON).
    """
    with temporary_tables(spark):
        return build_keyed_mart(spark, raw, location, input_path)[0]


def build_keyed_mart(spark: SparkSession, raw: DataFrame, location: str, input_path: str) -> tuple[Mart, DataFrame]:
    """:func:`build_mart` for jobs that go on with silver: also returns its keys.

    Those are a temporary table, as :func:`keyed_once` writes it.
    """
    location = location.rstrip("/")
    bronze = bronze_feed(raw)
    silver = write_silver(spark, bronze, f"{location}/silver")
    keyed = keyed_once(silver)
    dims = write_dimensions(spark, keyed, location)
    products = write_products(spark, silver, dims, location)
    report = write_report(spark, silver, raw, location, input_path)
    mart = Mart(
        bronze=bronze,
        silver=silver,
        dim_brand=dims["dim_brand"],
        dim_country=dims["dim_country"],
        dim_category=dims["dim_category"],
        dim_time=dims["dim_time"],
        dim_product=products,
        report=report,
        location=location,
    )
    return mart, keyed


def refresh_mart(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Replace each mart table below ``location`` whole, under its fixed schema.

    Dimensions are written before the product table. A stop mid-way leaves the
    remaining tables to the rerun, which replaces every table again, so each
    ends as one complete copy. Returns the tables as read back.
    """
    location = location.rstrip("/")
    out = {}
    for name in MART_TABLES:
        if name in tables:
            write_table(tables[name], f"{location}/{name}", MART_SCHEMAS[name])
            out[name] = read_back(spark, f"{location}/{name}")
    return out


def refresh_counts(spark: SparkSession, mart: Mart) -> DataFrame:
    """(table_name, row_count) of each mart table as read back after the write."""
    frames = [
        read_back(spark, f"{mart.location}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in MART_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
