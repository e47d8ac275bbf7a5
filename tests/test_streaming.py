"""Streaming jobs: several micro-batches in any order, and restarts from the checkpoint."""

from __future__ import annotations

import tempfile

from compare import assert_same_frames
from pyspark.sql import functions as F

from shelfmart.plans.jobs import silver
from shelfmart.operators.deltas import apply_deliveries, dedup_deliveries
from shelfmart.streaming.jobs import keep_delivery_state, keep_silver_current, table_stream
from shelfmart.streaming.upsert import UpsertTarget
from shelfmart.sources.feed import read_table


def _split_table(spark, tables, name, parts, folder, column):
    """Write a table as ``parts`` files, each a slice in a shuffled order of ``column``."""
    df = read_table(spark, tables, name)
    path = f"{folder}/{name}.parquet"
    df.withColumn("_part", F.pmod(F.xxhash64(column, F.lit(7)), F.lit(parts))).repartition(parts, "_part").drop(
        "_part"
    ).write.parquet(path)
    return path


def test_feed_stream_over_many_batches_equals_silver(spark, tables):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    _split_table(spark, tables, "product_feed", 5, folder, "source_row_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream = table_stream(spark, folder, "product_feed", max_files=1)
    streamed = keep_silver_current(spark, stream, out)
    expected = silver(spark, tables, "test_stream_silver")
    assert_same_frames(streamed.select(*expected.columns), expected)
    # A restart from the same checkpoint finds nothing new and changes nothing.
    again = keep_silver_current(spark, table_stream(spark, folder, "product_feed", max_files=1), out)
    assert_same_frames(again.select(*expected.columns), expected)


def test_delivery_stream_counts_redeliveries_once(spark, tables):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    _split_table(spark, tables, "feed_deltas", 4, folder, "delivery_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    streamed = keep_delivery_state(spark, table_stream(spark, folder, "feed_deltas", max_files=1), out)
    deliveries = dedup_deliveries(read_table(spark, tables, "feed_deltas"))
    empty_silver = silver(spark, tables, "test_stream_empty").limit(0)
    expected = apply_deliveries(empty_silver, deliveries)
    assert_same_frames(streamed.select(*expected.columns), expected)


def test_stream_state_is_kept_per_input(spark, tables, tables_sf001):
    from shelfmart.streaming.jobs import feed_stream_silver_job

    small = feed_stream_silver_job(spark, tables).count()
    larger = feed_stream_silver_job(spark, tables_sf001).count()
    assert small == silver(spark, tables, "test_stream_small").count()
    assert larger == silver(spark, tables_sf001, "test_stream_larger").count()
    assert feed_stream_silver_job(spark, tables).count() == small


def test_old_files_join_and_an_unfinished_batch_is_replaced(spark, tables):
    import os
    import time

    folder, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    feed = read_table(spark, tables, "product_feed")
    path = f"{folder}/product_feed.parquet"
    feed.where("source_row_id % 2 = 0").coalesce(1).write.parquet(path)
    first = keep_silver_current(spark, table_stream(spark, folder, "product_feed"), out).count()
    known = set(os.listdir(path))
    feed.where("source_row_id % 2 = 1").coalesce(1).write.mode("append").parquet(path)
    month_ago = time.time() - 30 * 86_400
    for name in set(os.listdir(path)) - known:
        os.utime(f"{path}/{name}", (month_ago, month_ago))
    # What a stopped run may leave of the next batch: a folder with a part of its rows.
    done = spark.read.parquet(f"{out}/rows/period=0/_batch=0")
    done.limit(3).write.parquet(f"{out}/rows/period=0/_batch=1")
    streamed = keep_silver_current(spark, table_stream(spark, folder, "product_feed"), out)
    expected = silver(spark, tables, "test_stream_old_files")
    assert first < expected.count()
    assert_same_frames(streamed.select(*expected.columns), expected)


def test_an_empty_feed_gives_an_empty_table(spark, tables):
    folder, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    read_table(spark, tables, "product_feed").limit(0).write.parquet(f"{folder}/product_feed.parquet")
    assert keep_silver_current(spark, table_stream(spark, folder, "product_feed"), out).count() == 0


def test_a_long_stream_reads_one_snapshot_and_few_batches(spark):
    schema = spark.range(0).selectExpr("id", "id as value").schema
    target = UpsertTarget(spark, f"{tempfile.mkdtemp(prefix='target-')}/rows", schema, "id", batches_per_snapshot=3)
    target.prepare()
    expected = {}
    for batch in range(11):
        rows = spark.createDataFrame([(batch % 4, batch), (100 + batch, batch)], schema)
        expected |= {r.id: r.value for r in rows.collect()}
        target.write(rows, batch)
        assert {r.id: r.value for r in target.read().collect()} == expected
        folders = {name.rsplit("/", 1)[0] for name in target.read().inputFiles()}
        assert len(folders) <= 5
    assert any("/snapshots/" in folder for folder in folders)


def test_a_stop_while_a_snapshot_is_written_loses_nothing(spark, monkeypatch):
    schema = spark.range(0).selectExpr("id", "id as value").schema
    target = UpsertTarget(spark, f"{tempfile.mkdtemp(prefix='target-')}/rows", schema, "id", batches_per_snapshot=2)
    target.prepare()
    frame = lambda batch: spark.createDataFrame([(0, batch), (batch, batch)], schema)
    target.write(frame(1), 0)
    target.write(frame(2), 1)

    def stop(self, period):
        raise RuntimeError("stopped")

    # Stopped after the snapshot's rows are written, before the pointer to them.
    with monkeypatch.context() as patch:
        patch.setattr(UpsertTarget, "_open_period", stop)
        try:
            target.write(frame(3), 2)
        except RuntimeError:
            pass
    assert sorted(map(tuple, target.read().collect())) == [(0, 2), (1, 1), (2, 2)]
    # The restarted query runs the same batch again, here even twice.
    for _ in range(2):
        target.prepare()
        target.write(frame(3), 2)
        assert sorted(map(tuple, target.read().collect())) == [(0, 3), (1, 1), (2, 2), (3, 3)]
