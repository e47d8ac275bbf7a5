"""A keyed upsert target for ``foreachBatch``, compacted as it grows.

Every micro-batch adds a folder of its own, and readers take the newest row of each key. After a
number of batches the current rows are written as a snapshot, and a pointer to it is added last.
Readers start from the newest pointer, so they read one snapshot and the few batches since,
however long the stream has run. Nothing that readers use is ever changed: a stop at any moment
loses nothing, because the restarted query runs the same micro-batch again, replaces only that
batch's own folder, and ignores a snapshot that no pointer names.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shelfmart.operators.latest import latest_per_key

BATCH_COLUMN = "_batch"
#: Micro-batches between two snapshots.
BATCHES_PER_SNAPSHOT = 20


@dataclass(frozen=True)
class UpsertTarget:
    """The table below ``path`` with at most one current row per ``key``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def _pointers(self):
        """Hadoop's file system and the folder whose file names are the pointers."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/pointers")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _newest(self) -> tuple[int, str | None]:
        """The newest snapshot: the number of the period that follows it, and its folder."""
        files, folder = self._pointers()
        names = [status.getPath().getName().split("-", 1) for status in files.listStatus(folder)]
        return max(((int(period), name) for period, name in names), default=(0, None))

    def _write_batch(self, rows: DataFrame, period: int, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/period={period}/{BATCH_COLUMN}={batch_id}")

    def _open_period(self, period: int) -> None:
        """An empty batch before the first, so that a period without batches reads as empty."""
        self._write_batch(self.spark.createDataFrame([], self.schema), period, -1)

    def prepare(self) -> None:
        """Make a target that reads as empty; one that exists already stays as it is."""
        files, folder = self._pointers()
        files.mkdirs(folder)
        self._open_period(self._newest()[0])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch, at most one per key, in place of an unfinished try."""
        period = batch_id // self.batches_per_snapshot
        if self._newest()[0] < period:
            self._compact(period)
        self._write_batch(rows, period, batch_id)

    def _compact(self, period: int) -> None:
        """Store the current rows as the snapshot that ``period`` starts from."""
        name = uuid.uuid4().hex
        self.read().write.parquet(f"{self.path}/snapshots/{name}")
        self._open_period(period)
        files, folder = self._pointers()
        files.create(self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"{period}-{name}"), False).close()

    def read(self) -> DataFrame:
        """The newest row of each key."""
        period, snapshot = self._newest()
        with_batch = StructType([*self.schema.fields]).add(BATCH_COLUMN, LongType())
        rows = self.spark.read.schema(with_batch).parquet(f"{self.path}/period={period}")
        if snapshot:
            stored = self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/{snapshot}")
            rows = rows.unionByName(stored.withColumn(BATCH_COLUMN, F.lit(-1).cast("long")))
        return latest_per_key(rows, [self.key], [F.col(BATCH_COLUMN).desc()]).drop(BATCH_COLUMN)
