"""Writing tables and reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def nullable_schema(schema: StructType) -> StructType:
    """The same fields with every field nullable.

    ``DataFrame.to`` refuses a nullable column for a non-nullable field even
    when it holds no null, so target schemas declare every field nullable and
    required columns are checked by the constraint audit instead.
    """
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def write_table(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Replace the Parquet table at ``path`` whole with ``df``.

    The write never appends: a rerun, or a restart after a stop mid-write,
    leaves exactly one complete copy of the table. With ``schema`` the rows are
    first conformed to that fixed layout (names, order, types).
    """
    if schema is not None:
        df = df.to(nullable_schema(schema))
    df.write.mode("overwrite").parquet(path)


def open_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, created without rows when there is none yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and written first unless an earlier run has finished it."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        write_table(build(), path)
    return read_back(spark, path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.parquet(path)


def write_json_report(report: DataFrame, path: str) -> None:
    """Save a one-row report as a UTF-8 JSON document, keeping null fields.

    The report is a single row, so it is written from one partition as one
    JSON document (one line) in the folder ``path``.
    """
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .json(path)
    )
