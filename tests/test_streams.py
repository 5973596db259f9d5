"""Streaming results must match batch results regardless of file arrival order or restarts."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from launchlens.schemas import FACT_COLUMNS
from launchlens.settings import DEFAULTS
from launchlens.sources.tables import Table
from launchlens.sources.warehouse import Warehouse
from launchlens.streaming.ingest import DailyStream, PageStream, SnapshotStream
from launchlens.streaming.launches import LaunchStream
from launchlens.streaming.monitor import LoadMonitorStream
from launchlens.streaming.restatements import RestatementStream
from launchlens.streaming.totals import CampaignTotalsStream
from tests.builders import (
    MONDAY,
    actions,
    make_raw_row,
    date_at_offset,
    page,
    report,
    make_daily_row,
)
from tests.comparing import assert_matches_sql, executed_plans, collect_sorted_rows
from tests.failures import stop_at

# Query name -> (stream class, whether to seed from existing tables, output columns).
STREAMS = {
    "stream_ad_daily": (DailyStream, True, FACT_COLUMNS),
    "stream_page_ingest": (PageStream, False, (*FACT_COLUMNS, "source_id AS page_id")),
    "stream_cohort_snapshot": (SnapshotStream, True, "*"),
    "stream_campaign_totals": (CampaignTotalsStream, False, "*"),
    "stream_load_monitor": (LoadMonitorStream, False, "*"),
    "stream_launches": (LaunchStream, False, "*"),
    "stream_restatements": (RestatementStream, False, "*"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_files_and_restarts(
    spark, odd_dir, tmp_path, name
):
    stream_cls, seeded, columns = STREAMS[name]
    job = stream_cls(
        Warehouse(spark, tmp_path, odd_dir if seeded else None, "month"),
        odd_dir,
        DEFAULTS,
    )
    for successes_before_failure, after_publishing in ((2, False), (0, True)):
        injected_failure = stop_at(
            job.output.spec.name, after_publishing, successes_before_failure
        )
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            job.drain(files_per_batch=1)
    assert_matches_sql(job.drain(files_per_batch=1).selectExpr(*columns), name, odd_dir)


@pytest.fixture
def deliver(inputs):
    """Return a helper that lands rows as one file, runs the job and returns its output."""

    def land_and_drain(job, *rows):
        inputs.land(job.source, list(rows))
        return job.drain()

    return land_and_drain


def test_late_arriving_report_does_not_overwrite_newer_report(
    inputs, warehouse, deliver
):
    job = DailyStream(warehouse, inputs.dir, DEFAULTS)
    first_df = deliver(
        job, make_raw_row(1, spend="7", minute=5), make_raw_row(3, spend="junk")
    )
    second_df = deliver(job, make_raw_row(2, spend="1"), make_raw_row(3, spend="junk"))
    assert collect_sorted_rows(second_df, "spend") == [(7,)]
    assert second_df.inputFiles() == first_df.inputFiles()
    assert collect_sorted_rows(
        warehouse.rejected_rows.read(), "source_id", "reason"
    ) == [(3, "bad_spend")]


def test_pages_are_quarantined_once_across_batches(inputs, warehouse, deliver):
    job = PageStream(warehouse, inputs.dir, DEFAULTS)
    pages = [
        page(1, None, status=None),
        page(2, [report("a"), report("b", spend="junk")]),
    ]
    deliver(job, *pages)
    assert collect_sorted_rows(deliver(job, *pages), "ad_id") == [("a",)]
    assert collect_sorted_rows(warehouse.rejected_pages.read(), "reason") == [
        ("no_response",)
    ]
    assert collect_sorted_rows(warehouse.rejected_rows.read(), "ad_id") == [("b",)]


def test_corrections_move_and_remove_ad_weeks(inputs, warehouse, deliver):
    inputs.land(
        "ad_daily", [make_daily_row("a", 6, 1, 10, 50), make_daily_row("a", 40, 1)]
    )
    job = SnapshotStream(warehouse, inputs.dir, DEFAULTS)
    columns = ("cohort_week", "week_offset", "hit_cum")
    assert collect_sorted_rows(job.drain(), *columns) == [(MONDAY, 1, 1)]
    last_tracked_day = make_raw_row(1, day=date_at_offset(33), spend="0")
    assert collect_sorted_rows(deliver(job, last_tracked_day), *columns) == [
        (MONDAY, 1, 1),
        (MONDAY, 4, 1),
    ]
    zeroed_first_spend = make_raw_row(2, day=date_at_offset(6), spend="0")
    assert collect_sorted_rows(deliver(job, zeroed_first_spend), *columns) == [
        (date_at_offset(35), 1, 0)
    ]
    assert deliver(job, make_raw_row(3, day=date_at_offset(40), spend="nan")).isEmpty()


def test_snapshot_stream_includes_new_dates_as_clock_advances(
    inputs, warehouse, deliver
):
    clock = [MONDAY]
    job = SnapshotStream(warehouse, inputs.dir, DEFAULTS, today=lambda: clock[-1])
    first_df = deliver(
        job, make_raw_row(1, "a", MONDAY), make_raw_row(2, "early", date_at_offset(1))
    )
    assert collect_sorted_rows(first_df, "ad_id") == [("a",)]
    clock.append(date_at_offset(1))
    second_df = deliver(job, make_raw_row(3, "b", date_at_offset(1)))
    assert collect_sorted_rows(second_df, "ad_id") == [("a",), ("b",), ("early",)]


@pytest.mark.parametrize("kind", [SnapshotStream, LaunchStream])
def test_incremental_batch_reads_full_output_once(inputs, warehouse, deliver, kind):
    job = kind(warehouse, inputs.dir, DEFAULTS)
    deliver(job, make_raw_row(1, day=date_at_offset(7)))
    inputs.land("raw_insights", [make_raw_row(2, day=MONDAY)])
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        job.start().awaitTermination()
    assert [call.args[0].spec for call in read_spy.call_args_list].count(
        job.output.spec
    ) == 1
    assert collect_sorted_rows(job.output.read(), "cohort_week")[-1] == (MONDAY,)


def test_batch_is_validated_once(spark, inputs, warehouse, deliver):
    with executed_plans(spark) as plans:
        deliver(DailyStream(warehouse, inputs.dir, DEFAULTS), make_raw_row(1))
    assert sum("THEN bad_spend" in plan for plan in plans) == 1


def test_launch_stream_emits_new_moved_and_withdrawn_events(inputs, warehouse, deliver):
    job = LaunchStream(warehouse, inputs.dir, DEFAULTS)
    reports = [(9, "5"), (2, "5"), (2, "0"), (9, "-1")]
    for row_id, ((offset, spend), expected_offsets) in enumerate(
        zip(reports, ([9], [2], [9], []))
    ):
        launches_df = deliver(
            job, make_raw_row(row_id, day=date_at_offset(offset), spend=spend)
        )
        assert collect_sorted_rows(launches_df, "first_spend_date") == [
            (date_at_offset(offset),) for offset in expected_offsets
        ]
    events = collect_sorted_rows(job.events.read(), "batch_id", "event")
    assert events == [(0, "new"), (1, "moved"), (2, "moved"), (3, "withdrawn")]


def test_restated_day_is_removed_from_previous_campaign(inputs, warehouse, deliver):
    job = CampaignTotalsStream(warehouse, inputs.dir, DEFAULTS)
    deliver(job, make_raw_row(1, spend="5", campaign_id=None))
    totals_df = deliver(job, make_raw_row(2, spend="2", action_values=actions("3")))
    assert collect_sorted_rows(
        totals_df, "campaign_id", "ad_count", "spend", "roas"
    ) == [("c1", 1, 2, 1.5)]


def test_reverting_to_original_value_removes_restatement(inputs, warehouse, deliver):
    job = RestatementStream(warehouse, inputs.dir, DEFAULTS)
    deliver(job, make_raw_row(2, spend="7"))
    restatements_df = deliver(
        job, make_raw_row(1, spend="5"), make_raw_row(2, spend="7")
    )
    assert collect_sorted_rows(restatements_df, "report_count", "spend_delta") == [
        (2, 2)
    ]
    assert deliver(job, make_raw_row(3, spend="5")).isEmpty()


def test_stream_with_trigger_interval_picks_up_new_files(inputs, warehouse):
    job = DailyStream(warehouse, inputs.dir, DEFAULTS)
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        inputs.land("raw_insights", [make_raw_row(1)])
        # Wait twice: the first call may return based on a listing taken before the file landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.output.read(), "ad_id") == [("a",)]


def test_missing_source_raises_file_not_found(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        DailyStream(warehouse, str(tmp_path), DEFAULTS).drain()
