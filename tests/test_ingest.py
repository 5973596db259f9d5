"""Tests for ingesting raw rows, API pages and audit inputs into typed daily facts."""

import json
from decimal import Decimal

import pytest

from launchlens.operators import audits, queries, reports
from launchlens.plans.extracts import export_frame_weeks
from launchlens.plans.queries import ingest_rejects
from launchlens.settings import DEFAULTS
from launchlens.sources.inputs import read_table
from launchlens.sources.views import read_reports
from tests.builders import (
    MONDAY,
    YESTERDAY,
    actions,
    make_raw_row,
    make_actions_json,
    date_at_offset,
    page,
    report,
)
from tests.comparing import get_physical_plan, collect_sorted_rows


def audit_lines(records):
    """Build `audit_rows` rows from (frame_id, record) pairs, with line IDs starting at 0."""
    return [
        {"line_id": line_id, "frame_id": frame_id, "record_json": json.dumps(record)}
        for line_id, (frame_id, record) in enumerate(records)
    ]


def test_blank_metrics_become_zero_and_non_finite_metrics_become_null(spark, inputs):
    rows = [
        make_raw_row(1, spend="", impressions="12.9", actions=actions("1.9", "1.9")),
        make_raw_row(
            2,
            spend=" -NaN ",
            ctr="inf",
            action_values=actions("0.0000005", "0.0000005"),
        ),
    ]
    facts_df = queries.project_ad_daily(
        spark, inputs.land("raw_insights", rows * 2).dir
    )
    assert collect_sorted_rows(
        facts_df, "row_id", "impressions", "spend", "ctr", "purchases", "revenue"
    ) == [
        (1, 12, 0, 0.0, 2, 0),
        (2, 0, None, None, 0, Decimal("0.000002")),
    ]


def test_invalid_row_gets_first_matching_reject_reason(spark, inputs):
    # Synthetic, deliberately malformed fields.
    rows = [
        make_raw_row(1, ad_id=None, day=None),
        make_raw_row(2, day="", spend="abc"),
        make_raw_row(3, day="2025-02-30", reach="abc"),
        make_raw_row(4, impressions="nan", reach="abc"),
        make_raw_row(5, reach="1,204", spend="abc"),
        make_raw_row(6, spend=" ", ctr="abc"),
        make_raw_row(7, ctr="1.2%"),
        make_raw_row(8, actions=actions("abc")),
    ]
    rejects_df = ingest_rejects(spark, inputs.land("raw_insights", rows * 2).dir)
    assert collect_sorted_rows(rejects_df, "row_id", "reason", "bad_value") == [
        (1, "missing_ad_id", None),
        (2, "missing_date", ""),
        (3, "bad_date", "2025-02-30"),
        (4, "bad_impressions", "nan"),
        (5, "bad_reach", "1,204"),
        (6, "bad_spend", " "),
        (7, "bad_ctr", "1.2%"),
    ]


def test_deduplicates_to_latest_valid_report_with_group_limit_before_shuffle(
    spark, inputs
):
    rows = [
        make_raw_row(9, spend="1", minute=0),
        make_raw_row(2, spend="2", minute=5),
        make_raw_row(3, spend="3", minute=5),
        make_raw_row(4, spend="junk", minute=9),
        make_raw_row(5, spend="5", minute=9, campaign_name="Scaling"),
    ]
    reports_df = read_reports(spark, inputs.land("raw_insights", rows).dir)
    latest_df = reports.get_latest_facts(
        reports.build_campaign_facts(reports_df, DEFAULTS)
    )
    assert collect_sorted_rows(latest_df, "spend") == [(3,)]
    assert "WindowGroupLimit" in get_physical_plan(latest_df).split("Exchange")[1]


def test_pull_status_uses_latest_attempt(spark, inputs):
    non_final_body = {"data": [{}], "paging": {"next": "more"}}
    final_body = {"data": [{}, 5], "paging": None}
    pages = [
        page(1, None, pull_id=1, status=None),
        page(2, non_final_body, pull_id=1, attempt=2),
        page(3, final_body, pull_id=1, attempt=2, page_no=2),
        page(4, json.dumps(final_body)[:-1], pull_id=2),
        page(5, final_body, pull_id=3, page_no=2),
        *(
            page(6 + n, final_body, pull_id=4, page_no=page_no)
            for n, page_no in enumerate((1, 1, 3))
        ),
        page(9, non_final_body, pull_id=5),
        page(10, {"paging": {"next": 5}}, pull_id=6),
    ]
    inputs.land("insight_pages", pages * 2)
    assert collect_sorted_rows(queries.check_page_pulls(spark, inputs.dir)) == [
        (1, 2, 1, 2, 3, "complete"),
        (2, 1, 0, 1, 0, "failed"),
        (3, 1, 0, 1, 2, "gap"),
        (4, 1, 0, 3, 6, "gap"),
        (5, 1, 0, 1, 1, "unfinished"),
        (6, 1, 0, 1, 0, "complete"),
    ]


def test_malformed_element_keeps_position_without_affecting_others(spark, inputs):
    data = [
        5,
        report(730000000000000001, actions=[None, 1]),
        report("b", actions={"value": "1"}),
    ]
    pages = [page(1, json.dumps({"data": data}, indent=2)), page(2, data, status=500)]
    reports_df = queries.scan_insight_pages(
        spark, inputs.land("insight_pages", pages).dir
    )
    assert collect_sorted_rows(reports_df, "position", "ad_id", "action_count") == [
        (1, None, 0),
        (2, "730000000000000001", 2),
        (3, "b", 0),
    ]


def test_multi_megabyte_page_is_read_without_truncation(spark, inputs):
    data = [report(f"ad{n}", ad_name="x" * 4000) for n in range(5000)]
    inputs.land("insight_pages", [page(1, data), page(2, [*data, 5])])
    assert queries.scan_insight_pages(spark, inputs.dir).count() == 10001


def test_metrics_are_derived_only_when_missing_from_entire_frame(spark, inputs):
    base_record = report(actions=actions("7"), action_values=actions("70"))
    records = [
        (1, base_record | {"purchases": 3}),
        (1, base_record | {"ad_id": "", "spend": "junk"}),
        (2, base_record | {"purchases": None}),
        (2, base_record | {"ad_id": None, "revenue": "1"}),
    ]
    lines = audit_lines(records)
    conformed_df = queries.conform_audit_frames(
        spark, inputs.land("audit_rows", lines).dir
    )
    assert collect_sorted_rows(
        conformed_df, "line_id", "spend", "purchases", "revenue"
    ) == [
        (0, 1, 3, 70),
        (1, 0, 0, 70),
        (2, 1, 7, 0),
    ]


def test_conform_table_accepts_arbitrary_schema(spark):
    raw_df = spark.createDataFrame(
        [(7, YESTERDAY, float("nan"), [("purchase", 2.5, "x")], "none", True)],
        """ad_id LONG, date_start DATE, purchases DOUBLE,
           actions ARRAY<STRUCT<action_type: STRING, value: DOUBLE, note: STRING>>,
           action_values STRING, `checked by` BOOLEAN""",
    )
    expected = ("7", None, None, None, None, None, YESTERDAY, 0, 0, 2, 0)
    assert collect_sorted_rows(audits.conform_table(raw_df, DEFAULTS)) == [expected]


def test_duplicate_json_key_does_not_drop_pages_pulls_or_audit_lines(answer):
    record = json.dumps(
        report(actions=actions("2") + [5], action_values=make_actions_json("9"))
    )
    record = record.replace('"value": "2"', '"value": "2", "1d_view": 1, "1d_view": 2')
    pages = [page(1, f'{{"data": [{record}, 5], "paging": {{"next": 1.5}}}}')]
    assert answer("check_page_pulls", insight_pages=pages) == [
        (1, 1, 0, 1, 2, "complete")
    ]
    assert [row[-2:] for row in answer("scan_insight_pages")] == [(2, 0), (0, 0)]
    assert [row[-2:] for row in answer("ingest_insight_pages")] == [(2, 0)]
    lines = [{"line_id": 1, "frame_id": 1, "record_json": record}]
    assert [row[-2:] for row in answer("conform_audit_frames", audit_rows=lines)] == [
        (2, 0)
    ]


def test_revenue_decimal_overflow_is_not_coerced_to_zero(answer):
    overflow_values = actions("6e11", "6e11")
    rows = [make_raw_row(1, day="2024-11-01", action_values=overflow_values)]
    assert [row[10] for row in answer("audit_ad_week", raw_insights=rows)] == [1.2e12]
    lines = audit_lines([(1, report(action_values=overflow_values))])
    assert [row[10] for row in answer("audit_frame_weeks", audit_rows=lines)] == [
        1.2e12
    ]
    assert [row[-1] for row in answer("conform_audit_frames")] == [None]


def test_frames_are_built_independently_and_deduplicated_to_last_line(answer):
    records = [
        (1, report(day=MONDAY, spend="99")),
        (1, report(day=MONDAY, spend="10", purchases=10, revenue=14)),
        (1, report(day=date_at_offset(27), spend="junk")),
        (1, report(day=date_at_offset(28))),
        (2, report(day=date_at_offset(7), campaign_name=None)),
    ]
    actual = answer("audit_frame_weeks", audit_rows=audit_lines(records))
    assert [(*row[:2], *row[8:]) for row in actual] == [
        (MONDAY, 1, 10, 10, 14, 1.4, 1, 1, 1),
        (MONDAY, 4, 0, 0, 0, 0, 0, 1, 1),
        (date_at_offset(7), 1, 1, 0, 0, 0, 0, 0, 2),
    ]


def test_strict_build_rejects_invalid_dates_but_allows_missing_dates(
    spark, inputs, answer, tmp_path
):
    records = [(1, report()), (1, report(day="")), (1, [5]), (1, report(None))]
    records += [
        (2, report()),
        (2, report(None, day=" 2025-03-03")),
        (2, {"date_start": 20250303}),
    ]
    assert answer("check_frame_dates", audit_rows=audit_lines(records)) == [
        (1, "passed", 4, 2, 0, None, None, 1),
        (2, "refused", 3, 0, 2, 5, " 2025-03-03", 0),
    ]
    audit_df = read_table(spark, inputs.dir, "audit_rows")
    path = tmp_path / "weeks"
    with pytest.raises(
        audits.InvalidDateError, match="Line 5 has the date ' 2025-03-03'"
    ):
        export_frame_weeks(audit_df, 2, str(path), DEFAULTS)
    assert not path.exists()
    lenient_rows = [row for row in answer("audit_frame_weeks") if row[-1] == 1]
    assert (
        collect_sorted_rows(export_frame_weeks(audit_df, 1, str(path), DEFAULTS))
        == lenient_rows
    )
    with pytest.raises(audits.InvalidDateError, match="n/a"):
        audits.conform_table(
            spark.sql("SELECT 'n/a' AS date_start"), DEFAULTS, strict=True
        )
