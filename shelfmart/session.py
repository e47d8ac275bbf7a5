"""Where jobs keep durable intermediate results and outputs.

Jobs never use a machine-local folder on a cluster: intermediate results are
cut from their lineage with reliable checkpoints, and outputs are written
below the shared folder that the session names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "shelfmart.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if local and unset."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder every executor can reach before running this job"
        )
    folder = tempfile.mkdtemp(prefix="shelfmart-checkpoints-")
    spark.conf.set(CHECKPOINT_SETTING, folder)
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write.

    ``shelfmart.output.dir`` when set, else an ``outputs`` folder below the
    shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/outputs"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def job_output(spark: SparkSession, tables: str, job: str, *parts: str) -> str:
    """Output folder of ``job`` run over the input folder ``tables``.

    Each (job, input) pair gets its own folder: a rerun over the same input
    replaces its own tables, and runs over different inputs never share one.
    """
    return output_path(spark, job, input_tag(tables), *parts)


def input_tag(location: str) -> str:
    """A short stable tag of an input location.

    Streaming jobs keep their checkpoint and target below a folder named by
    this tag, so a restart over the same input resumes where it stopped while
    a different input never inherits another stream's state.
    """
    return hashlib.sha1(location.rstrip("/").encode("utf-8")).hexdigest()[:16]


#: Folders of the intermediate tables that the current job has written.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize_table` writes inside, at the end.

    For jobs that write their results as tables of their own before they leave the block.
    """
    paths: list[str] = []
    outer = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(outer)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize_table(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where later steps must see exactly the same rows, for example ids
    derived from a sampled range partitioning, and where recomputing after a
    lost executor must not change results. The table is written by a single
    job; it is the durable equivalent of a reliable checkpoint.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def side_by_side(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent steps that each submit Spark jobs at the same time.

    Spark schedules jobs from several threads of one session concurrently, so
    independent tables (for example the lookup dimensions) share the cluster
    instead of queueing behind one another. Results keep the tasks' keys.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(copy_context().run, task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
