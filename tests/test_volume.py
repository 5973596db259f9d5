"""Scalability tests: wide rows are shuffled once and per-task sort size stays bounded."""

import re

import pytest

from launchlens.operators.rows import deduplicate_hot_keys
from launchlens.schemas import DATE, LONG, STRING, schema_of
from launchlens.sources.tables import TableSpec
from tests.builders import MONDAY, make_raw_row, date_at_offset, make_daily_row
from tests.comparing import QUERIES, executed_plans, collect_sorted_rows

SPEC = TableSpec(
    "clicks", schema_of(ad=STRING, day=DATE, clicks=LONG), ("ad", "day"), day="day"
)


@pytest.fixture(autouse=True)
def like_large_tables(configure, monkeypatch):
    """Disable auto-broadcast joins, size tasks at 20 rows and treat keys with 5+ rows as hot."""
    configure({"autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("launchlens.runtime.MAX_TASK_ROWS", 20)
    monkeypatch.setattr("launchlens.sources.tables.HOT_KEY_ROWS", 4)


@pytest.fixture
def restated(inputs):
    """Seed 40 ads with a spend of 1, then restate half of them to 2 and again to 3."""
    inputs.land("ad_daily", [make_daily_row(str(n), 0, 1) for n in range(40)])
    rows = [make_raw_row(n, str(n % 20), MONDAY, str(2 + n // 20)) for n in range(40)]
    return inputs.land("raw_insights", rows)


def count_shuffles_with_columns(plans, *columns):
    """Count the executed shuffles whose input includes all the given columns."""
    shuffle_inputs = []
    for plan in plans:
        final_plan = plan.split("== Initial Plan ==")[0]
        for node_id in re.findall(r"\bExchange \((\d+)\)", final_plan):
            shuffle_inputs += re.findall(
                rf"\({node_id}\) Exchange\s+Input \[\d+\]: (.*)", plan
            )
    return sum(
        all(f"{name}#" in input_columns for name in columns)
        for input_columns in shuffle_inputs
    )


def test_load_shuffles_wide_daily_rows_once(spark, restated):
    with executed_plans(spark) as plans:
        daily_df = QUERIES["upsert_ad_daily"](spark, restated.dir)
    assert count_shuffles_with_columns(plans, "raw_actions", "purchases") == 1
    assert (
        count_shuffles_with_columns(plans, "ad_name")
        - count_shuffles_with_columns(plans, "ad_name", "reason")
        == 1
    )
    assert collect_sorted_rows(daily_df, "spend") == [(1,)] * 20 + [(3,)] * 20
    assert len(daily_df.inputFiles()) == 4


def test_only_hot_keys_are_deduplicated(spark):
    df = spark.range(12).selectExpr("id < 10 AS hot", "id")
    deduplicated_df = deduplicate_hot_keys(df, ["hot"], ["id"], 4)
    assert collect_sorted_rows(deduplicated_df, "id") == [(9,), (10,), (11,)]


def test_upsert_applies_latest_update_and_preserves_unmatched_rows(spark, warehouse):
    def make_df(*rows):
        return spark.createDataFrame(rows, SPEC.schema)

    unmatched_rows = [
        (None, MONDAY, 1),
        ("a", None, 1),
        ("a", MONDAY, 1),
        ("a", MONDAY, 1),
    ]
    table = warehouse.table(
        SPEC, lambda: make_df(*unmatched_rows, *[("b", MONDAY, 99)] * 2)
    )
    first_batch_df = make_df(
        *(("b", MONDAY, n) for n in range(30)),
        ("c", date_at_offset(1), 7),
        (None, MONDAY, 0),
    )
    table.upsert_in_turn(
        [first_batch_df, make_df(("c", date_at_offset(1), None))], ["clicks"]
    )
    upserted_rows = [("b", MONDAY, 29), ("c", date_at_offset(1), None)]
    assert collect_sorted_rows(table.read()) == [
        (None, MONDAY, 0),
        *unmatched_rows,
        *upserted_rows,
    ]


def test_grid_history_avoids_shuffling_ad_names_and_scales_partitions_with_rows(
    spark, restated
):
    for num_partitions, ad_count in ((3, 40), (6, 100)):
        with executed_plans(spark) as plans:
            totals = collect_sorted_rows(
                QUERIES["cohort_grid_history"](spark, restated.dir), "total_ads"
            )
        assert totals == [(ad_count,)] * 16
        assert count_shuffles_with_columns(plans, "ad_name") == 0
        assert re.search(
            rf"hashpartitioning\(ad_id#\d+, {num_partitions}\), REPARTITION_BY_NUM",
            plans[0],
        )
        restated.land(
            "ad_daily", [make_daily_row(f"{ad_count}-{n}", 0, 1) for n in range(60)]
        )


def test_stream_shuffles_backlog_once(spark, restated):
    with executed_plans(spark) as plans:
        ad_weeks_df = QUERIES["stream_cohort_snapshot"](spark, restated.dir)
    assert count_shuffles_with_columns(plans, "raw_actions", "purchases") == 1
    assert collect_sorted_rows(ad_weeks_df, "spend") == [(1,)] * 20 + [(3,)] * 20
