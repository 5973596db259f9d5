"""Fault injection helpers for running jobs."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from launchlens.sources.tables import TableState


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at(table: str, after_publishing: bool = False, passing: int = 0):
    """Allow `passing` commits to `table`, then crash just before or after publishing the next."""
    original_publish = TableState.publish
    commit_counter = count()

    def publish_with_failure(state, folder):
        should_fail = (
            Path(folder.path).name == table and next(commit_counter) >= passing
        )
        if after_publishing or not should_fail:
            original_publish(state, folder)
        if should_fail:
            raise Stopped(table)

    with patch.object(TableState, "publish", publish_with_failure):
        yield


@contextmanager
def losing_executors(spark):
    """Simulate executor loss: drop all shuffle outputs and cached blocks before every write."""
    original_write = DataFrameWriter.parquet
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def write_after_executor_loss(writer, *args, **kwargs):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_after_executor_loss):
        yield


@contextmanager
def losing_some_outputs(spark):
    """On exit, drop every second map output of the shuffles run in the block.

    Collecting one of the block's DataFrames again then mixes recomputed and original outputs,
    which exposes nondeterminism across task attempts. Yields a function that counts the
    recomputed outputs.
    """
    sc = spark._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager_id = sc.env().blockManager().blockManagerId()
    first_shuffle_id, lost_outputs = sc.newShuffleId(), []
    yield lambda: sum(
        status.mapStatuses()[task] is not None for status, task in lost_outputs
    )
    for shuffle_id in range(first_shuffle_id, sc.newShuffleId()):
        status_option = tracker.shuffleStatuses().get(shuffle_id)
        if status_option.isDefined():
            status = status_option.get()
            lost_outputs += [
                (status, task) for task in range(0, len(status.mapStatuses()), 2)
            ]
    for status, task in lost_outputs:
        status.removeMapOutput(task, block_manager_id)
    tracker.incrementEpoch()


def list_parquet_files(root) -> set[Path]:
    return set(Path(root).rglob("*.parquet"))
