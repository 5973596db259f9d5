"""Tests for the analytics queries against hand-computed results. Day 0 is `MONDAY`."""

import json
from datetime import date
from decimal import Decimal

from pytest import approx

from tests.builders import (
    MONDAY,
    actions,
    make_hit_daily_row,
    make_actions_json,
    date_at_offset,
    make_daily_row,
)

RUN_DATE = date(2025, 11, 23)


def test_hit_threshold_sweep(answer):
    daily_rows = [
        make_daily_row("exact", 0, "4.15", 5, "5.81"),
        make_daily_row("split", 0, 1, 50, 1),
        make_daily_row("split", 7, 1, 1, 3),
        make_daily_row("unpaid", 0, 1),
        make_daily_row("unpaid", 7, 0, 50, 9),
        make_daily_row("miss", 0, 1),
    ]
    actual = answer("hit_threshold_sweep", ad_daily=daily_rows)
    assert actual[2] == (MONDAY, 1, Decimal("1.4"), 4, 2, 50)
    assert [[row[4] for row in actual[i : i + 5]] for i in range(0, 25, 5)] == [
        [2, 2, 2, 1, 1],
        [2, 1, 1, 0, 0],
        *[[1, 0, 0, 0, 0]] * 3,
    ]


def test_campaign_rollup(answer):
    assert answer("campaign_rollup") == [("total", None, None, 0, 0, 0, 0, 0, 0)]
    daily_rows = [
        make_hit_daily_row("a", 0, adset_id="s"),
        make_daily_row("b", 0, 10),
        make_daily_row("c", 0, 1, 1, 6, campaign_id=None),
        make_daily_row("c", 7, -1, adset_id="moved"),
    ]
    assert answer("campaign_rollup", ad_daily=daily_rows) == [
        ("adset", None, None, 1, 0, 0, 1, 6, 0),
        ("adset", "c1", None, 1, 0, 10, 0, 0, 0),
        ("adset", "c1", "s", 1, 1, 10, 10, 14, 1.4),
        ("campaign", None, None, 1, 0, 0, 1, 6, 0),
        ("campaign", "c1", None, 2, 1, 20, 10, 14, 0.7),
        ("total", None, None, 3, 1, 20, 11, 20, 1),
    ]


def test_top_ads_per_cohort(answer):
    daily_rows = [make_hit_daily_row(str(n), 0) for n in range(2, 12)]
    daily_rows += [
        make_daily_row("cheap", 0, 7, 10, 14),
        make_daily_row("rich", 0, 5, 0, 1),
        make_hit_daily_row("rich", 7),
    ]
    daily_rows += [make_daily_row("miss", 0, 1, 9, 99), make_daily_row("lonely", 7, 1)]
    actual = answer("top_ads_per_cohort", ad_daily=daily_rows)
    assert actual[0] == (MONDAY, 1, "rich", "rich", 2, 15, 10, 15, 1)
    assert [row[2] for row in actual] == [
        "rich",
        "cheap",
        "10",
        "11",
        "2",
        "3",
        "4",
        "5",
        "6",
        "7",
    ]


def test_week_transitions(answer):
    daily_rows = [
        make_hit_daily_row("a", 0),
        make_daily_row("a", 7, 1),
        make_hit_daily_row("b", 6),
        make_hit_daily_row("b", 33),
    ]
    assert answer("week_transitions", ad_daily=daily_rows) == [
        (MONDAY, 1, "hit", "absent", 1, 0.5),
        (MONDAY, 1, "hit", "miss", 1, 0.5),
        (MONDAY, 2, "absent", "absent", 1, 1),
        (MONDAY, 2, "miss", "absent", 1, 1),
        (MONDAY, 3, "absent", "absent", 1, 0.5),
        (MONDAY, 3, "absent", "hit", 1, 0.5),
    ]


def _make_mixed_age_ads():
    return [
        make_hit_daily_row("week 1", 0),
        make_daily_row("week 2", 0, 1),
        make_hit_daily_row("week 2", 7),
        make_daily_row("never", 0, 1),
        make_daily_row("one week done", date_at_offset(-7, RUN_DATE), 1),
        make_hit_daily_row(
            "unfinished", date_at_offset(-6, RUN_DATE), campaign_id=None
        ),
    ]


def test_time_to_first_hit(answer):
    assert answer("time_to_first_hit", ad_daily=_make_mixed_age_ads()) == [
        *((None, week, 0, 0, 0) for week in (1, 2, 3, 4)),
        ("c1", 1, 4, 1, approx(0.25)),
        ("c1", 2, 2, 1, approx(0.625)),
        ("c1", 3, 1, 0, approx(0.625)),
        ("c1", 4, 1, 0, approx(0.625)),
    ]


def test_project_open_cohorts(answer):
    assert answer("project_open_cohorts", ad_daily=_make_mixed_age_ads()) == [
        (MONDAY, 3, 0, 2, approx(200 / 3)),
        (date(2025, 11, 10), 1, 1, 0, approx(50)),
        (date(2025, 11, 17), 1, 1, 1, 100),
    ]


def test_days_to_payback(answer):
    daily_rows = [
        make_daily_row("at once", 0, 1, 0, 2),
        make_daily_row("even", 0, "0.1"),
        make_daily_row("even", 1, "0.2"),
        make_daily_row("even", 3, None, 0, "0.3"),
        make_daily_row("even", 27, "0.25"),
        make_daily_row("late", 0, 5),
        make_daily_row("late", 28, 0, 0, 9),
    ]
    assert answer("days_to_payback", ad_daily=daily_rows) == [
        ("at once", MONDAY, 0, False, 0, 1),
        ("even", MONDAY, 3, True, 0.3, -0.25),
        ("late", MONDAY, None, False, 5, -5),
    ]


def test_cohort_return_curve(answer):
    cohort = date(2025, 11, 17)
    daily_rows = [
        make_daily_row("a", cohort, 2, 0, 1),
        make_daily_row("a", date_at_offset(2, cohort), None, 0, 5),
        make_daily_row("a", date_at_offset(3, cohort), 9),
        make_daily_row("youngest", date_at_offset(3, cohort), 2),
    ]
    assert answer("cohort_return_curve", ad_daily=daily_rows) == [
        (cohort, 0, 4, 1, 0.25),
        (cohort, 1, 4, 1, 0.25),
        (cohort, 2, 4, 6, 1.5),
    ]


def test_ctr_fatigue(answer):
    def make_ctr_row(ad_id, day, ctr, spend=1, impressions=1):
        return make_daily_row(ad_id, day, spend, impressions=impressions, ctr=ctr)

    daily_rows = [make_ctr_row("falls", day, 20 - day / 2) for day in (0, 1, 2, 10, 27)]
    daily_rows += [
        make_ctr_row("falls", 3, None),
        make_ctr_row("falls", 4, float("nan")),
        make_ctr_row("falls", 28, 1.0),
    ]
    daily_rows += [
        make_ctr_row("falls", 5, 1.0, spend=0),
        make_ctr_row("falls", 6, 1.0, impressions=0),
    ]
    daily_rows += [make_ctr_row("flat", day, 2.0) for day in range(5)]
    daily_rows += [make_ctr_row("few", day, 2.0) for day in range(4)]
    assert answer("ctr_fatigue", ad_daily=daily_rows) == [
        ("falls", 5, approx(16), approx(-0.5), approx(20)),
        ("flat", 5, 2, 0, 2),
    ]


def test_stop_rule_backtest(answer):
    daily_rows = [
        make_daily_row("slow", 0, 25, None),
        make_daily_row("slow", 1, 25),
        make_hit_daily_row("slow", 7),
        make_daily_row("refunded", 0, 100, 1),
        make_daily_row("refunded", 1, 0, -1),
        make_daily_row("refunded", 27, 3, 0, 2),
        make_daily_row("refunded", 28, 500),
        make_daily_row("small", 0, "24.999999"),
    ]
    assert answer("stop_rule_backtest", ad_daily=daily_rows) == [
        (25, 3, 2, 1, 38, 16),
        (50, 3, 2, 1, 13, 16),
        (100, 3, 1, 0, 3, 2),
        (200, 3, 0, 0, 0, 0),
        (400, 3, 0, 0, 0, 0),
    ]


def test_post_window_performance(answer):
    daily_rows = [
        make_hit_daily_row("hit", 0),
        make_daily_row("hit", 27, 100),
        make_daily_row("hit", 28, 4, 2, 6, campaign_name="Scaling"),
        make_daily_row("hit", date_at_offset(1, RUN_DATE), 100),
        make_daily_row("miss", 0, 1),
        make_daily_row("miss", RUN_DATE, None, 1, 3),
        make_daily_row("stopped", 0, 1),
    ]
    assert answer("post_window_performance", ad_daily=daily_rows) == [
        (MONDAY, 0, 2, 0, 0, 1, 3, 0),
        (MONDAY, 1, 1, 1, 4, 2, 6, 1.5),
    ]


def test_launch_vs_campaign(answer):
    daily_rows = [
        make_daily_row("a", 0, 2, 0, 1),
        make_daily_row("a", 6, 2, 0, 5),
        make_daily_row("b", 6, 10, 0, 1),
        make_daily_row("b", 7, 10),
        make_daily_row("unlaunched", 1, 0, 0, 4),
        make_daily_row("x", 0, 1, campaign_id=None),
        make_daily_row("y", 0, 1, campaign_id=None),
    ]
    assert answer("launch_vs_campaign", ad_daily=daily_rows) == [
        ("a", "c1", MONDAY, 1.5, 1, 10, 5, 0.5),
        ("b", "c1", date_at_offset(6), 0.05, 1, 2, 5, 2.5),
        ("x", None, MONDAY, 0, 0, 0, 0, None),
        ("y", None, MONDAY, 0, 0, 0, 0, None),
    ]


def test_rolling_campaign_roas(answer):
    daily_rows = [
        make_daily_row("a", 0, 2, 0, 6),
        make_daily_row("a", 6, 2, 0, None, campaign_name="Renamed"),
        make_daily_row("a", 7, -2, 0, 1),
        make_daily_row("b", 7, 9, campaign_id=None),
    ]
    assert answer("rolling_campaign_roas", ad_daily=daily_rows) == [
        ("c1", MONDAY, 2, 6, 2, 6, 3, None),
        *(("c1", date_at_offset(day), 0, 0, 2, 6, 3, None) for day in range(1, 6)),
        ("c1", date_at_offset(6), 2, 0, 4, 6, 1.5, None),
        ("c1", date_at_offset(7), -2, 1, 0, 1, 0, 3),
    ]


def test_spend_flights(answer):
    spend_by_day = {0: 1, 1: 2, 2: 0, 3: 4, 4: None, 5: -1, 7: 8}
    daily_rows = [
        make_daily_row("a", day, spend, 1, None) for day, spend in spend_by_day.items()
    ]
    assert answer("spend_flights", ad_daily=daily_rows) == [
        ("a", 1, MONDAY, date_at_offset(1), 3, 2, 0, None),
        ("a", 2, date_at_offset(3), date_at_offset(3), 4, 1, 0, 1),
        ("a", 3, date_at_offset(7), date_at_offset(7), 8, 1, 0, 3),
    ]


def test_spend_spikes(answer):
    spend_history = list(enumerate((1, 1, 1, 2, 2, 2, 0)))
    daily_rows = [
        make_daily_row(ad_id, *entry)
        for ad_id in ("over", "equal", "short")
        for entry in spend_history
    ]
    daily_rows += [
        make_daily_row("over", 14, 6),
        make_daily_row("equal", 14, "4.5"),
        make_daily_row("short", 16, 99),
    ]
    assert answer("spend_spikes", ad_daily=daily_rows) == [
        ("over", date_at_offset(14), "c1", 6, 6, 1.5, 4)
    ]


def test_action_type_totals(answer):
    action_counts = [
        *actions("1.9", 1.9, kind="Purchase"),
        *actions("x", kind=""),
        None,
        {"value": 1},
    ]
    action_values = make_actions_json("2.0000005")
    daily_rows = [
        make_daily_row(
            "a",
            0,
            1,
            raw_actions=json.dumps(action_counts),
            raw_action_values=action_values,
        ),
        make_daily_row(
            "a", 1, 1, raw_action_values=make_actions_json("1", kind=" purchase")
        ),
        make_daily_row("a", 2, 1, raw_actions=make_actions_json("5")[:-1]),
    ]
    assert answer("action_type_totals", ad_daily=daily_rows) == [
        ("", False, 1, 0, 0),
        (" purchase", True, 1, 0, 1),
        ("purchase", True, 1, 2, 2.000001),
    ]


def test_action_funnel(answer):
    funnel_actions = actions("2.9", "2", kind="LINK_CLICK") + actions(
        "8", kind="add_to_cart"
    )
    funnel_actions += actions("3") + actions("3", kind="omni_purchase")
    daily_rows = [
        make_daily_row(
            "a", 0, 1, impressions=16, raw_actions=json.dumps(funnel_actions)
        ),
        make_daily_row("b", 0, 1, campaign_id=None),
    ]
    assert answer("action_funnel", ad_daily=daily_rows) == [
        (None, 0, 0, 0, 0, 0, None, None, None, None),
        ("c1", 16, 4, 8, 0, 3, 0.25, 2, 0, None),
    ]


def test_attribution_split(answer):
    action_values = """[7, {"action_type": "omni_Purchase", "value": 10, "7d_click": "6", "1d_view": "x"},
                 {"action_type": "purchase", "1d_view": 9, "1d_view": 1.5},
                 {"action_type": "lead", "value": 5, "7d_click": 5}]"""
    daily_rows = [
        make_daily_row("a", date(2025, 3, 31), 4, raw_action_values=action_values),
        make_daily_row(
            "a",
            date(2025, 4, 1),
            None,
            raw_action_values=action_values,
            campaign_id=None,
        ),
    ]
    assert answer("attribution_split", ad_daily=daily_rows) == [
        (None, date(2025, 4, 1), 0, 10, 6, 1.5, 0),
        ("c1", date(2025, 3, 1), 4, 10, 6, 1.5, 1.5),
    ]


def test_name_history(answer):
    names_by_day = {0: "x", 5: "x", 6: "X", 7: None, 8: None, 9: "x"}
    daily_rows = [
        make_daily_row("a", day, 1, ad_name=name) for day, name in names_by_day.items()
    ]
    assert answer("name_history", ad_daily=daily_rows) == [
        ("a", 1, "x", None, "Testing", MONDAY, date_at_offset(6), 2),
        ("a", 2, "X", None, "Testing", date_at_offset(6), date_at_offset(7), 1),
        ("a", 3, None, None, "Testing", date_at_offset(7), date_at_offset(9), 2),
        ("a", 4, "x", None, "Testing", date_at_offset(9), None, 1),
    ]


def test_creative_reuse(answer):
    daily_rows = [
        make_hit_daily_row("9", 0, ad_name="Video"),
        make_daily_row("10", 0, 1, ad_name=" VIDEO ", campaign_id=None),
        make_hit_daily_row("1", 7, ad_name="video", campaign_id="c2"),
        make_daily_row("tab", 0, 1, ad_name="video\t"),
    ]
    placeholder_names = (None, None, "", " ", "Untitled ad", "untitled ad")
    daily_rows += [
        make_daily_row(f"u{n}", 0, 1, ad_name=name)
        for n, name in enumerate(placeholder_names)
    ]
    assert answer("creative_reuse", ad_daily=daily_rows) == [
        ("video", 3, 2, 2, "10", 0, 2, 21, 28)
    ]


def test_spend_response(answer):
    daily_rows = [
        make_daily_row("a", n, 1 + n % 2, 0, 2 + 2 * (n % 2)) for n in range(29)
    ]
    daily_rows += [
        make_daily_row("single", 0, 57, 0, None),
        make_daily_row("a", 40, 0, 0, 99),
    ]
    daily_rows += [
        make_daily_row("steady", n, 2, 0, n % 2, campaign_id="c2") for n in range(30)
    ]
    daily_rows += [make_daily_row("few", n, n + 1, campaign_id="c3") for n in range(29)]
    assert answer("spend_response", ad_daily=daily_rows) == [
        ("c1", 30, 2, 0.86, approx(2)),
        ("c2", 30, 1, 0.25, None),
    ]
