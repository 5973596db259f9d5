"""Test data skew handling: rows for a hot key must be distributed across tasks."""

import json

import pytest

from launchlens.analytics.queries import (
    creative_families,
    launch_vs_campaign,
    top_ads_per_cohort,
)
from launchlens.models import wording
from launchlens.operators.queries import conform_audit_frames
from launchlens.quality.queries import audit_sample, conversion_lag
from tests.builders import report, make_daily_row
from tests.comparing import get_physical_plan

ROWS = 12000


@pytest.fixture
def like_a_large_cluster(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering AQE size thresholds."""
    configure(
        {
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.advisoryPartitionSizeInBytes": "4k",
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "adaptive.skewJoin.skewedPartitionFactor": "2",
            "adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize(
    "query", [conform_audit_frames, creative_families, launch_vs_campaign]
)
def test_joins_split_skewed_partitions(spark, inputs, like_a_large_cluster, query):
    join_keys = {n: n if n % 2 else 0 for n in range(ROWS)}
    record = json.dumps(report())
    audit_rows = [
        {"line_id": n, "frame_id": key, "record_json": record}
        for n, key in join_keys.items()
    ]
    daily_rows = [
        make_daily_row(str(n), 0, 1, ad_name=str(key), campaign_id=str(key))
        for n, key in join_keys.items()
    ]
    # AQE splits skewed partitions by map task output, so multiple input files are required.
    for part in range(5):
        inputs.land("audit_rows", audit_rows[part::5]).land(
            "ad_daily", daily_rows[part::5]
        )
    result = query(spark, inputs.dir)
    assert len(result.collect()) == ROWS
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("query", [top_ads_per_cohort, audit_sample, conversion_lag])
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, query):
    limits = [
        line
        for line in get_physical_plan(query(spark, odd_dir)).splitlines()
        if "GroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


def test_frequent_words_are_excluded_from_shuffle_join(
    spark, tmp_path, like_a_large_cluster
):
    ads = spark.range(ROWS).selectExpr(
        "string(id) AS ad_id",
        "DATE'2025-03-03' AS cohort_week",
        "int(id % 3 = 0) AS hit",
        "concat('video ', id % 300) AS ad_name_at_launch",
        "string(NULL) AS adset_name_at_launch",
        "'Testing' AS campaign_name_at_launch",
    )
    model_path = str(tmp_path / "model")
    wording.fit_word_model(ads, model_path)
    scored_df, broadcast_only_df = (
        wording.score_with_word_model(ads, model_path, top_n) for top_n in (2, 999)
    )
    assert sorted(scored_df.collect()) == sorted(broadcast_only_df.collect())
    shuffled_side = (
        get_physical_plan(scored_df)
        .split("SortMergeJoin")[1]
        .split("Exchange hashpartitioning")[1]
    )
    assert "BroadcastHashJoin" in shuffled_side and "LeftAnti" in shuffled_side


def test_single_date_partition_is_written_by_multiple_tasks(
    spark, warehouse, like_a_large_cluster
):
    ads = spark.range(ROWS, numPartitions=8)
    warehouse.ad_daily.overwrite(
        ads.selectExpr("id AS ad_id", "DATE'2025-03-03' AS date_start")
    )
    assert len(warehouse.ad_daily.read().inputFiles()) >= 8
