"""Helpers for Spark session setup, shared scratch storage, staging and caching."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Upper and lower bounds on rows per sort task. These affect performance only, never results.
MAX_TASK_ROWS = 300_000
MIN_TASK_ROWS = 20_000


def start_session(app_name: str = "launchlens") -> SparkSession:
    """Get or create the CLI session. Master, memory and parallelism come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # A micro-batch generates more classes than the default cache holds, and reuses them all.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of sort tasks for a row count, keeping rows per task bounded."""
    parallel_tasks = min(spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS)
    return max(1, parallel_tasks, math.ceil(rows / MAX_TASK_ROWS))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. A cluster must name one, because
    a folder on one machine is neither visible to the others nor safe from the loss of a node.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder shared by all executors"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="launchlens-")).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, prefix: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read them back.

    This truncates the lineage, so executor loss neither recomputes upstream stages nor changes
    values that depend on partitioning. The output is partitioned by `split_by`, which enables
    partition pruning for filters on those columns.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path, partitionBy=list(split_by))
    return spark.read.schema(rows.schema).parquet(path)


def stage_for_reuse(rows: DataFrame, prefix: str) -> DataFrame:
    """Stage `rows` for repeated scans, rebalancing first to avoid small files."""
    return stage(rows.hint("rebalance"), prefix)


def stage_with_shuffle_cleanup(rows: DataFrame, prefix: str) -> DataFrame:
    """Stage `rows` and have Spark delete the write's shuffle files as soon as it finishes."""
    conf = rows.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(rows, prefix)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the `with` block; lost partitions are recomputed from lineage."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
