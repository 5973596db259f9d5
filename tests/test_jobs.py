"""Test batch jobs against a persistent warehouse: side effects, idempotency and recovery."""

import json
import re
from pathlib import Path

import pytest

from launchlens.plans import loads, snapshots
from launchlens.plans.loads import LoadCounts
from launchlens.schemas import AD_WEEKS, FACT_COLUMNS
from launchlens.settings import DEFAULTS, DateRange
from launchlens.sources.exports import read_csv
from launchlens.sources.inputs import read_table
from launchlens.sources.views import read_reports
from launchlens.sources.warehouse import Warehouse
from tests.builders import (
    FETCHED_AT,
    MONDAY,
    YESTERDAY,
    actions,
    make_raw_row,
    date_at_offset,
    page,
    report,
    make_daily_row,
    make_snapshot_row,
)
from tests.comparing import (
    QUERIES,
    assert_matches_sql,
    executed_plans,
    collect_sorted_rows,
)
from tests.failures import Stopped, losing_executors, stop_at


def test_daily_load_upserts_quarantines_and_counts_idempotently(
    spark, inputs, warehouse
):
    inputs.land(
        "ad_daily",
        [make_daily_row("a", YESTERDAY, 10), make_daily_row("b", YESTERDAY, None)],
    )
    rows = [
        make_raw_row(1, "a", spend="15", actions=actions("2", None)),
        make_raw_row(2, "b", spend="junk", actions=actions("4")),
        make_raw_row(3, None),
        make_raw_row(4, "c", day="n/a"),
        make_raw_row(5, "c", day=date_at_offset(-1, YESTERDAY)),
        make_raw_row(6, "c", campaign_name="Scaling"),
        make_raw_row(7, "c", day="n/a", minute=-3 * 1440),
    ]
    reports = read_reports(spark, inputs.land("raw_insights", rows * 2).dir)
    for _ in range(2):
        counts = loads.load_recent(warehouse, reports, DEFAULTS)
        assert counts == LoadCounts(total=4, sent=1, skipped=1, rejected=2)
        assert collect_sorted_rows(
            warehouse.ad_daily.read(), "ad_id", "ad_name", "spend"
        ) == [
            ("a", None, 15),
            ("b", "b", None),
        ]
        assert collect_sorted_rows(
            warehouse.rejected_rows.read(), "source_id", "spend", "reason"
        ) == [
            (2, "junk", "bad_spend"),
            (3, "1", "missing_ad_id"),
            (4, "1", "bad_date"),
        ]
    quarantined = warehouse.rejected_rows.read().filter("source_id = 2").first()
    assert json.loads(quarantined.raw_actions) == actions("4")
    (loaded,) = warehouse.ad_daily.read().filter("ad_id = 'a'").toArrow().to_pylist()
    assert json.loads(loaded["raw_actions"]) == actions("2", None)
    assert loaded["updated_at"] == FETCHED_AT
    count_files = Path(warehouse.root).glob("outputs/loads/*/counts.json")
    assert [LoadCounts(**json.loads(path.read_text())) for path in count_files] == [
        counts
    ] * 2


def test_late_arriving_rows_do_not_change_rerun_counts(spark, inputs, warehouse):
    batches = [
        [make_raw_row(1), make_raw_row(2, day="n/a", minute=5)],
        [
            make_raw_row(3, day="n/a", minute=200 * 1440),
            make_raw_row(4, day=None, load_id=2),
        ],
    ]
    for rows in batches:
        reports = read_reports(spark, inputs.land("raw_insights", rows).dir)
        assert loads.load_recent(warehouse, reports, DEFAULTS) == LoadCounts(2, 1, 0, 1)


def test_load_counts_decimal_overflows(spark, inputs, warehouse):
    rows = [
        make_raw_row(1, "a", action_values=actions("6e11", "6e11")),
        make_raw_row(2, "b", spend="999999999999.9999999"),
        make_raw_row(3, "c", spend="nan"),
    ]
    reports = read_reports(spark, inputs.land("raw_insights", rows).dir)
    assert loads.load_reports(warehouse, reports, DEFAULTS) == LoadCounts(
        3, 3, 0, 0, overflowed=2
    )


def test_batched_backfill_scans_and_counts_each_row_once(spark, inputs, warehouse):
    rows = [make_raw_row(n, day=date_at_offset(n)) for n in range(3)] + [
        make_raw_row(9, day="n/a")
    ]
    reports = read_reports(spark, inputs.land("raw_insights", rows).dir)
    with executed_plans(spark) as plans:
        loads.backfill(
            warehouse, reports, DateRange(MONDAY, date_at_offset(2)), DEFAULTS, 1, 1
        ).collect()
    assert sum("raw_insights" in plan for plan in plans) == 1
    count_files = Path(warehouse.root).glob("outputs/loads/*/counts.json")
    assert sorted(json.loads(path.read_text())["total"] for path in count_files) == [
        1,
        1,
        2,
    ]


def test_page_bodies_are_read_once_and_never_shuffled(spark, odd_dir):
    with executed_plans(spark) as plans:
        QUERIES["ingest_insight_pages"](spark, odd_dir)
    (scan_plan,) = (plan for plan in plans if "insight_pages" in plan)
    assert not re.search("Exchange|Aggregate", scan_plan)


def test_loads_only_complete_pulls_and_preserves_extra_action_keys(
    spark, inputs, warehouse
):
    raw_actions = [
        {"action_type": "purchase", "value": "2", "7d_click": "1", "1d_view": 1},
        None,
    ]
    page_rows = [
        page(1, [report("early")], pull_id=1),
        page(
            2,
            [report("a"), report("a", actions=raw_actions), report("b", "")],
            pull_id=1,
            attempt=2,
        ),
        page(3, [report("broken")], pull_id=2),
        page(4, "<html></html>", pull_id=2, page_no=2),
    ]
    pages = read_table(
        spark, inputs.land("insight_pages", page_rows * 2).dir, "insight_pages"
    )
    for _ in range(2):
        assert loads.load_pages(warehouse, pages, DEFAULTS) == LoadCounts(3, 2, 1, 0)
    (row,) = warehouse.ad_daily.read().collect()
    assert (row.ad_id, row.purchases, json.loads(row.raw_actions)) == (
        "a",
        2,
        raw_actions,
    )
    assert collect_sorted_rows(
        warehouse.rejected_pages.read(), "page_id", "reason"
    ) == [(4, "malformed_body")]
    assert collect_sorted_rows(
        warehouse.rejected_rows.read(), "source_id", "source_position"
    ) == [(2, 3)]


def test_backfill_truncates_last_window_and_resumes_after_failure(
    spark, inputs, warehouse
):
    inputs.land("ad_daily", [make_daily_row("a", 0, 10), make_daily_row("b", 13, 1)])
    rows = [make_raw_row(n, "a", date_at_offset(n), "2") for n in (-1, 0, 29, 30)]
    reports = read_reports(spark, inputs.land("raw_insights", rows).dir)
    date_range = DateRange(MONDAY, date_at_offset(29))
    with stop_at("ad_daily"), pytest.raises(Stopped):
        loads.backfill(warehouse, reports, date_range, DEFAULTS, window_days=14)
    assert collect_sorted_rows(
        loads.backfill(warehouse, reports, date_range, DEFAULTS, window_days=14)
    ) == [
        (MONDAY, date_at_offset(13), 1, 0, 1, 2, 3, 0, 0),
        (date_at_offset(14), date_at_offset(27), 0, 0, 0, 0, 0, 0, 0),
        (date_at_offset(28), date_at_offset(29), 1, 1, 0, 1, 2, 0, 0),
    ]
    rows_before_rerun = collect_sorted_rows(warehouse.ad_daily.read())
    loads.backfill(warehouse, reports, date_range, DEFAULTS, window_days=1)
    assert collect_sorted_rows(warehouse.ad_daily.read()) == rows_before_rerun


def test_batched_backfill_keeps_committed_windows_after_failure(
    spark, inputs, warehouse
):
    rows = [make_raw_row(n, day=date_at_offset(n)) for n in range(6)]
    reports = read_reports(spark, inputs.land("raw_insights", rows).dir)
    args = (warehouse, reports, DateRange(MONDAY, date_at_offset(4)), DEFAULTS)
    with stop_at("ad_daily", passing=1), pytest.raises(Stopped):
        loads.backfill(*args, window_days=3, windows_per_write=1)
    assert collect_sorted_rows(warehouse.ad_daily.read(), "source_id") == [
        (0,),
        (1,),
        (2,),
    ]
    resumed = loads.backfill(*args, window_days=3, windows_per_write=1)
    assert collect_sorted_rows(resumed, "window_start", "stored_rows") == [
        (MONDAY, 3),
        (date_at_offset(3), 2),
    ]


def test_backfill_with_start_after_end_loads_nothing(spark, inputs, warehouse):
    reports = read_reports(
        spark, inputs.land("raw_insights", [make_raw_row(1, day=MONDAY)]).dir
    )
    assert loads.backfill(
        warehouse, reports, DateRange(date_at_offset(1), MONDAY), DEFAULTS
    ).isEmpty()
    assert warehouse.ad_daily.read().isEmpty()


def test_refresh_with_no_matching_rows_fails_before_writing(inputs, warehouse):
    inputs.land("ad_daily", [make_daily_row("a", 0, 1, campaign_name="Scaling")])
    with pytest.raises(snapshots.DataQualityError):
        snapshots.refresh(warehouse, DEFAULTS)
    assert not Path(warehouse.root).exists()


def test_out_of_range_week_offset_fails_validation(spark):
    with pytest.raises(snapshots.DataQualityError, match="2 of 6"):
        snapshots.validate_and_count_weeks(spark.range(6).toDF("week_offset"))


def test_daily_job_publishes_only_after_successful_load(spark, inputs, warehouse):
    reports = read_reports(
        spark, inputs.land("raw_insights", [make_raw_row(1, "new")]).dir
    )
    with stop_at("rejected_rows"), pytest.raises(Stopped):
        snapshots.run_daily(warehouse, reports, DEFAULTS)
    assert (
        not warehouse.ad_weeks.exists() and not Path(warehouse.root, "outputs").exists()
    )
    _, refreshed = snapshots.run_daily(warehouse, reports, DEFAULTS)
    assert collect_sorted_rows(
        read_csv(spark, refreshed.csv_path, AD_WEEKS), "ad_id"
    ) == [("new",)]


def test_daily_job_recovers_from_failure_at_each_write(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path, odd_dir, period="month")
    reports = read_reports(spark, odd_dir)
    warehouse.create_tables()
    for table in ("ad_daily", "ad_week_snapshots"):
        for after_publishing in (False, True):
            with stop_at(table, after_publishing), pytest.raises(Stopped):
                snapshots.run_daily(warehouse, reports, DEFAULTS)
    snapshots.run_daily(warehouse, reports, DEFAULTS)
    assert_matches_sql(warehouse.ad_weeks.read(), "daily_job", odd_dir)
    assert_matches_sql(
        warehouse.ad_daily.read().select(*FACT_COLUMNS), "daily_increment", odd_dir
    )


@pytest.mark.parametrize(
    "name", ["daily_job", "ingest_insight_pages", "stream_launches"]
)
def test_jobs_recover_from_executor_loss(spark, odd_dir, name):
    with losing_executors(spark):
        assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


def test_restatement_reassigns_or_deletes_affected_snapshot_rows(
    spark, inputs, warehouse
):
    sunday = date_at_offset(-6, YESTERDAY)
    old_cohort = date_at_offset(-12, YESTERDAY)
    daily_rows = [
        make_daily_row("moved", sunday, 5),
        make_daily_row("moved", YESTERDAY, 5),
    ]
    inputs.land("ad_daily", [*daily_rows, make_daily_row("lost", sunday, 5)])
    snapshot_rows = [
        make_snapshot_row(ad, cohort_week=old_cohort) for ad in ("moved", "lost")
    ]
    inputs.land("ad_week_snapshots", [*snapshot_rows, make_snapshot_row("other")])
    corrections = [
        make_raw_row(1, "moved", sunday, "0"),
        make_raw_row(2, "lost", sunday, ""),
    ]
    inputs.land("raw_insights", corrections)
    warehouse.create_tables()
    reports = read_reports(spark, inputs.dir)
    with stop_at("ad_week_snapshots"), pytest.raises(Stopped):
        snapshots.restate(warehouse, reports, DEFAULTS)
    snapshots.restate(warehouse, reports, DEFAULTS)
    assert collect_sorted_rows(warehouse.ad_weeks.read(), "ad_id", "cohort_week") == [
        ("moved", date_at_offset(1, sunday)),
        ("other", MONDAY),
    ]


def test_publish_grid_overwrites_entire_table(inputs, warehouse):
    inputs.land(
        "ad_daily",
        [make_daily_row("a", 0, 1), make_daily_row("b", 0, 1, campaign_id="c2")],
    )
    snapshots.publish_grid(warehouse, DEFAULTS, by_campaign=True)
    assert warehouse.cohort_grid.read().count() == 8
    snapshots.publish_grid(warehouse, DEFAULTS)
    assert (
        collect_sorted_rows(warehouse.cohort_grid.read(), "total_ads", "campaign_id")
        == [(2, None)] * 4
    )
