"""Tests for the cohort model's results on a hand-computed example and its physical plan."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from launchlens.operators.queries import cohort_ad_week, cohort_dashboard, launch_dims
from launchlens.plans.queries import cohort_grid
from launchlens.settings import DEFAULTS
from tests.builders import MONDAY, date_at_offset, make_daily_row
from tests.comparing import get_physical_plan, collect_sorted_rows

NEXT_MONDAY = date_at_offset(7)


@pytest.fixture
def worked(inputs):
    daily_rows = [
        make_daily_row("A", 1, 0, 5, 50, ad_name="A draft"),
        make_daily_row("A", 2, 60, 6, 80, ad_name="A launch"),
        make_daily_row("A", 8, 40, 4, 60, ad_name="A new"),
        make_daily_row("A", 9, 0, 12, 300, ad_name="A new"),
        make_daily_row("A", 29, 10, 0, 0, ad_name="A new"),
        make_daily_row("A", 30, 10, 20, 500, ad_name="A new"),
        make_daily_row("B", 6, 10, 9, 100),
        make_daily_row("B", 13, 100, 10, "139.99"),
        make_daily_row("B", 20, 10, 10, 20),
        make_daily_row("C", 7, 5, campaign_name="creative TESTING"),
        make_daily_row("D", 7, 0, 3, 30),
        make_daily_row("E", 7, 10, 20, 200, campaign_name="Scaling"),
        make_daily_row("F", 7, 10, 20, 200, campaign_name=None),
    ]
    return inputs.land("ad_daily", daily_rows).dir


def test_aggregates_metrics_by_ad_week(spark, worked):
    columns = (
        "ad_name_at_launch",
        "cohort_week",
        "week_offset",
        "spend",
        "purchases",
        "revenue",
    )
    assert collect_sorted_rows(
        cohort_ad_week(spark, worked), *columns, "roas", "hit_bucket", "hit_cum"
    ) == [
        ("A launch", MONDAY, 1, 100, 10, 140, 1.4, 1, 1),
        ("A launch", MONDAY, 2, 0, 12, 300, 0, 0, 1),
        ("A launch", MONDAY, 4, 10, 0, 0, 0, 0, 1),
        ("B", MONDAY, 1, 10, 9, 100, 10, 0, 0),
        ("B", MONDAY, 2, 100, 10, 139.99, pytest.approx(1.3999), 0, 0),
        ("B", MONDAY, 3, 10, 10, 20, 2, 1, 1),
        ("C", NEXT_MONDAY, 1, 5, 0, 0, 0, 0, 0),
    ]


def test_dashboard_excludes_zero_spend_days_and_appends_total_row(spark, worked):
    dashboard_df = cohort_dashboard(spark, worked)
    assert dashboard_df.columns[:4] == ["Date", "Assets", "Hits", "Week 1 (+7)"]
    assert [tuple(row) for row in dashboard_df.collect()] == [
        ("10-Mar-25", 1, 0, 0.0, 0.0, 0.0, 0.0),
        ("03-Mar-25", 2, 39, 100.0, 50.0, 50.0, 0.0),
        ("Total", 3, 39, 66.7, 33.3, 33.3, 0.0),
    ]


def test_grid_forward_fills_hits_across_missing_weeks(spark, worked):
    assert collect_sorted_rows(cohort_grid(spark, worked)) == [
        *(
            (MONDAY, week, hit_pct, 2)
            for week, hit_pct in enumerate((50, 50, 100, 100), 1)
        ),
        *((NEXT_MONDAY, week, 0, 1) for week in (1, 2, 3, 4)),
    ]


def test_settings_override_campaign_filter_and_hit_thresholds(spark, worked):
    settings = replace(
        DEFAULTS, campaign_filter="", min_purchases=9, min_roas=Decimal(10)
    )
    hits_df = cohort_ad_week(spark, worked, settings).filter("hit_bucket = 1")
    assert collect_sorted_rows(hits_df, "ad_id", "week_offset") == [
        ("B", 1),
        ("E", 1),
        ("F", 1),
    ]


def test_roas_equal_to_threshold_counts_as_hit(spark, inputs):
    daily_rows = [
        make_daily_row("on", 0, "4.15", 10, "5.81"),
        make_daily_row("under", 0, "4.15", 10, "5.809999"),
    ]
    ad_weeks_df = cohort_ad_week(spark, inputs.land("ad_daily", daily_rows).dir)
    assert 5.81 / 4.15 < 1.4
    assert collect_sorted_rows(ad_weeks_df, "ad_id", "hit_bucket") == [
        ("on", 1),
        ("under", 0),
    ]


def test_lookback_determines_launch_date_and_null_name_is_preserved(spark, inputs):
    before_lookback = date(2024, 11, 22)
    lookback_start = date(2024, 11, 23)
    inputs.land(
        "ad_daily",
        [
            make_daily_row("a", before_lookback, 1, ad_name=None),
            make_daily_row("a", lookback_start, 1),
        ],
    )
    columns = ("first_spend_date", "ad_name_at_launch")
    assert collect_sorted_rows(launch_dims(spark, inputs.dir), *columns) == [
        (lookback_start, "a")
    ]
    all_history = replace(DEFAULTS, lookback_days=None)
    assert collect_sorted_rows(
        launch_dims(spark, inputs.dir, all_history), *columns
    ) == [(before_lookback, None)]
    assert collect_sorted_rows(
        cohort_ad_week(spark, inputs.dir, all_history), columns[1]
    ) == [(None,)]


def test_plan_has_one_pruned_scan_and_one_shuffle(spark, worked, capsys):
    ad_weeks_df = cohort_ad_week(spark, worked)
    assert (
        get_physical_plan(ad_weeks_df).count("Exchange")
        == get_physical_plan(ad_weeks_df).count("FileScan")
        == 1
    )
    ad_weeks_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date_start,2024-11-23)" in plan
    assert "raw_actions" not in plan
