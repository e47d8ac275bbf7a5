"""Relational database loads over JDBC.

Credentials and the URL always come from the caller; nothing is embedded.
The JDBC driver of the target database must be on the Spark classpath.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Rows per insert batch and the isolation level of the load transactions.
BATCH_SIZE = 2000
ISOLATION_LEVEL = "READ_COMMITTED"


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    num_partitions: int | None = None,
) -> None:
    """Append ``df`` to an existing database table in batches of 2,000 rows.

    This is a plain append: keys that the table already holds fail on its
    unique constraints. ``num_partitions`` caps the number of concurrent
    connections; rows are never funnelled through a single task.
    """
    writer = (
        df.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(BATCH_SIZE))
        .option("isolationLevel", ISOLATION_LEVEL)
        .options(**dict(properties))
    )
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    columns: Iterable[str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, optionally split into ranges of an integer column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**dict(properties))
    if partition_column is not None and bounds is not None and num_partitions is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*columns) if columns is not None else df


def load_mart_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    num_partitions: int | None = None,
) -> None:
    """Append each mart table to the database table of the same name.

    Lookup dimensions go first so that the product table's references exist
    when it loads.
    """
    order = ["dim_brand", "dim_country", "dim_category", "dim_time", "dim_product"]
    for name in order:
        if name in tables:
            jdbc_append(tables[name], url, name, properties, num_partitions)
