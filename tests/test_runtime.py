"""Test the shared staging directory and the file sizing and caching helpers."""

from types import SimpleNamespace

import pytest

from launchlens import runtime


def _make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_stage_writes_to_session_shared_directory(spark):
    staged_df = runtime.stage(spark.range(3), "numbers")
    shared_dir = runtime.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in staged_df.inputFiles())
    assert staged_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(_make_fake_session(master, {}))
    assert (
        runtime.get_shared_folder(
            _make_fake_session(master, {"spark.checkpoint.dir": "/mnt"})
        )
        == "/mnt"
    )


def test_stage_for_reuse_coalesces_small_partitions(spark):
    staged_df = runtime.stage_for_reuse(spark.range(100, numPartitions=20), "numbers")
    assert len(staged_df.inputFiles()) == 1 and staged_df.count() == 100


def test_nested_cached_block_does_not_unpersist_outer_cache(spark):
    with runtime.cached(spark.range(3)) as df:
        with runtime.cached(df):
            pass
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk
