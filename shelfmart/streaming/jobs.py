"""Structured Streaming jobs over arriving export records and change deliveries.

Per-key state lives in Spark's checkpointed state store: a streaming
aggregation keeps the winning record of each product code (the greatest
struct of the ordering fields and the record), and deliveries are
deduplicated by id with stateful ``dropDuplicates``. Updated rows leave each
micro-batch through an idempotent ``foreachBatch`` write, so a restart from
the checkpoint neither loses nor repeats input. Late rows are always applied:
no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.layout import CLEAN_COLUMNS, RECORD_COLUMNS, SILVER_COLUMNS
from shelfmart.operators.cleaning import clean_records
from shelfmart.operators.deltas import (
    APPLIED_COLUMNS,
    converted_deliveries,
    is_late,
    rejection_reason,
    usable,
)
from shelfmart.functions.rules import any_anomaly
from shelfmart.operators.scoring import score
from shelfmart.plans.silver import bronze_feed
from shelfmart.session import checkpoint_dir, job_output
from shelfmart.streaming.upsert import UpsertTarget


#: Files that one micro-batch takes, so that the first one does not hold a whole large table.
FILES_PER_BATCH = 1000
#: A stream otherwise skips files much older than the newest one it has seen; every file counts here.
NO_FILE_TOO_OLD = "36500d"


def table_stream(spark: SparkSession, tables: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the Parquet files of table ``name``, with the table's schema.

    New files that arrive in the table's folder join the stream, whatever their age. A table
    stored as a single file is a stream of that file.
    """
    path = f"{tables.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    reader = reader.option("maxFilesPerTrigger", max_files).option("maxFileAge", NO_FILE_TOO_OLD)
    # As a pattern, which matches just this path, it may be a folder or a file.
    return reader.parquet(f"{path[:-1]}[t]")


def run_to_completion(stream_writer, checkpoint: str) -> None:
    """Process everything available now, checkpointed, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def keep_current(spark: SparkSession, updates: DataFrame, location: str, key: str, mode: str = "update") -> DataFrame:
    """Run a stream of updated rows into a table below ``location``; returns the newest row per key."""
    checkpoint_dir(spark)
    target = UpsertTarget(spark, f"{location}/rows", updates.schema, key)
    target.prepare()
    writer = updates.writeStream.outputMode(mode).foreachBatch(target.write)
    run_to_completion(writer, f"{location}/progress")
    return target.read()


def _winner_struct(order: list[str], payload: list[str]):
    return F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload]))


# ---------------------------------------------------------------- current silver from the export


def feed_silver_stream(records: DataFrame) -> DataFrame:
    """Per code, the newest clean record so far (greatest time, then row id)."""
    clean = clean_records(bronze_feed(records)).select(*CLEAN_COLUMNS)
    winners = clean.groupBy("code").agg(
        _winner_struct(["last_modified_t", "source_row_id"], [c for c in CLEAN_COLUMNS if c != "code"]).alias("_w")
    )
    return winners.select("code", *[F.col(f"_w.{c}").alias(c) for c in CLEAN_COLUMNS if c != "code"])


def keep_silver_current(spark: SparkSession, records: DataFrame, location: str) -> DataFrame:
    """Run the export stream into an upserted silver table below ``location``."""
    current = keep_current(spark, feed_silver_stream(records), location, "code")
    return score(current).select(*SILVER_COLUMNS)


def feed_stream_silver_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver kept current from the export read as a stream."""
    stream = table_stream(spark, tables, "product_feed")
    return keep_silver_current(spark, stream, job_output(spark, tables, "feed_stream_silver"))


# ---------------------------------------------------------------- latest state from deliveries


def delivery_winner_stream(deliveries: DataFrame) -> DataFrame:
    """Per code, the winning usable delivery so far, deletes included."""
    rows = converted_deliveries(deliveries).where(usable())
    payload = RECORD_COLUMNS[1:] + ["product_name_clean", "op"]
    winners = rows.groupBy("code").agg(
        _winner_struct(["last_modified_t", "received_at", "delivery_id"], payload).alias("_w")
    )
    return winners.select(
        "code",
        *[F.col(f"_w.{c}").alias(c) for c in payload],
        F.col("_w._o1").alias("received_at"),
        F.col("_w._o2").cast("bigint").alias("delivery_id"),
    )


def keep_delivery_state(spark: SparkSession, deliveries: DataFrame, location: str) -> DataFrame:
    """Upsert each code's winning delivery; deleted codes stay as tombstones."""
    state = keep_current(spark, delivery_winner_stream(deliveries), location, "code")
    return score(state.where(F.col("op") == F.lit("upsert"))).select(*APPLIED_COLUMNS)


def delta_stream_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Latest product state from the change deliveries read as a stream."""
    stream = table_stream(spark, tables, "feed_deltas")
    return keep_delivery_state(spark, stream, job_output(spark, tables, "delta_stream_upsert"))


# ---------------------------------------------------------------- monitors


def hourly_quality_stream(deliveries: DataFrame) -> DataFrame:
    """Per export hour: deliveries, deletes, late arrivals and anomalous upserts, each delivery once."""
    unique = deliveries.dropDuplicates(["delivery_id"])
    converted = converted_deliveries(unique)
    upsert = F.col("op") == F.lit("upsert")
    return converted.groupBy("export_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_if(F.col("op") == F.lit("delete")).cast("bigint").alias("deletes"),
        F.count_if(is_late()).cast("bigint").alias("late"),
        F.count_if(upsert & any_anomaly()).cast("bigint").alias("anomalous"),
    )


def delta_hourly_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming per-hour delivery monitor: deliveries, deletes, late and anomalous upserts."""
    location = job_output(spark, tables, "delta_hourly_quality")
    stream = table_stream(spark, tables, "feed_deltas")
    return keep_current(spark, hourly_quality_stream(stream), location, "export_hour")


def quarantine_stream(deliveries: DataFrame) -> DataFrame:
    """Deliveries that cannot be applied, once per delivery id, with the reason."""
    unique = deliveries.dropDuplicates(["delivery_id"])
    converted = converted_deliveries(unique, keep_raw_code=True).withColumn("reason", rejection_reason())
    return converted.where(F.col("reason").isNotNull()).select(
        F.col("delivery_id").cast("bigint").alias("delivery_id"),
        "received_at",
        "op",
        F.col("raw_code").alias("code"),
        "reason",
    )


def delta_stream_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming quarantine of unusable deliveries, appended exactly once to a Parquet table."""
    location = job_output(spark, tables, "delta_stream_quarantine")
    stream = table_stream(spark, tables, "feed_deltas")
    return keep_current(spark, quarantine_stream(stream), location, "delivery_id", mode="append")
