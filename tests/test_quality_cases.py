"""Test the data quality reports against hand-computed results. Day 0 is `MONDAY`."""

import json
from datetime import date
from decimal import Decimal
from hashlib import sha256

from tests.builders import (
    MONDAY,
    YESTERDAY,
    actions,
    make_hit_daily_row,
    make_raw_row,
    make_actions_json,
    date_at_offset,
    make_daily_row,
    make_snapshot_row,
)

NEXT_MONDAY = date_at_offset(7)
MINUTES_PER_DAY = 24 * 60


def test_ingest_counts(answer):
    rows = [
        make_raw_row(1),
        make_raw_row(1),
        make_raw_row(2, spend=""),
        make_raw_row(3, "b", spend="nan"),
        make_raw_row(4, "", spend="junk"),
        make_raw_row(5, day=None),
        make_raw_row(6, day="2025-02-30"),
        make_raw_row(7, "c", reach="1e12", load_id=3),
    ]
    runs = [{"load_id": 1, "job_kind": "daily"}, {"load_id": 2, "job_kind": "rolling"}]
    assert answer("ingest_counts", raw_insights=rows, load_runs=runs) == [
        (1, "daily", 7, 6, 2, 1, 3, 2),
        (2, "rolling", 0, 0, 0, 0, 0, 0),
        (3, None, 1, 1, 0, 1, 0, 0),
    ]


def test_profile_raw_fields(answer):
    spends = ["1", "1 ", "", None, "nan"]
    rows = [
        make_raw_row(n, spend=spend, ad_name="🌱é") for n, spend in enumerate(spends)
    ]
    rows += [make_raw_row(9, day="2025-1-2")] * 2
    stats_by_field = {
        row[1]: row[2:] for row in answer("profile_raw_fields", raw_insights=rows)
    }
    assert len(stats_by_field) == 12
    assert stats_by_field["spend"] == (6, 1, 1, 4, 3, 1)
    assert stats_by_field["date_start"] == (6, 0, 0, 2, 10, 1)
    assert stats_by_field["ad_name"] == (6, 1, 0, 1, 2, 0)
    assert stats_by_field["reach"] == (6, 6, 0, 0, None, 0)


def test_load_coverage(answer):
    runs = [
        {"load_id": 1, "since_date": MONDAY, "until_date": date_at_offset(1)},
        {"load_id": 2, "since_date": None, "until_date": date_at_offset(1)},
    ]
    rows = [
        make_raw_row(n, ad, MONDAY, "junk")
        for n, ad in enumerate(["a", "a", "A", "", None])
    ]
    daily_rows = [
        make_daily_row("a", 0, 1),
        make_daily_row("b", 0, None),
        make_daily_row("b", 2, 1),
    ]
    actual = answer(
        "load_coverage", load_runs=runs, raw_insights=rows, ad_daily=daily_rows
    )
    assert (len(actual), actual[0][0], actual[-1][0]) == (
        365,
        date(2024, 11, 23),
        YESTERDAY,
    )
    assert [row for row in actual if any(row[1:])] == [
        (MONDAY, 1, 2, 2, 1, 1),
        (date_at_offset(1), 1, 0, 0, 0, 0),
        (date_at_offset(2), 0, 1, 0, 0, 1),
    ]


def test_conversion_lag(answer):
    # Minute 0 is 07:00 UTC on the day after the report date.
    rows = [
        make_raw_row(1, minute=-421, actions=actions("1")),
        make_raw_row(2, minute=-420, actions=actions("9")),
        make_raw_row(3, minute=-420, actions=actions("4")),
        make_raw_row(4, minute=3 * MINUTES_PER_DAY, actions=actions("4")),
        make_raw_row(5, "once", actions=actions("7")),
        make_raw_row(6, "refunded", minute=MINUTES_PER_DAY, actions=actions("2")),
        make_raw_row(7, "refunded", minute=2 * MINUTES_PER_DAY),
    ]
    assert answer("conversion_lag", raw_insights=rows) == [
        (0, 1, 1, 1, 4, 0.25),
        (1, 1, 0, 4, 4, 1.0),
        (2, 1, 1, 2, 0, None),
    ]


def test_reconcile_stored_metrics(answer):
    duplicate_key_json = '[5, {"action_type": "purchase", "value": "1", "value": "2"}]'
    daily_rows = [
        make_daily_row(
            "agrees", 0, 1, 2, 0, raw_actions=make_actions_json("1.9", 1.9, "junk")
        ),
        make_daily_row("repeated key", 0, 1, 2, 0, raw_actions=duplicate_key_json),
        make_daily_row("null", 0, 1, None, 0),
        make_daily_row("object", 0, 1, 3, 0, raw_actions=json.dumps(actions("3")[0])),
        make_daily_row(
            "rounded", 0, 1, 0, 1, raw_action_values=make_actions_json("1.0000005")
        ),
    ]
    assert answer("reconcile_stored_metrics", ad_daily=daily_rows) == [
        ("null", MONDAY, None, 0, 0, 0),
        ("object", MONDAY, 3, 0, 0, 0),
        ("rounded", MONDAY, 0, 0, 1, Decimal("1.000001")),
    ]


def test_check_ad_week(answer):
    assert [row for row in answer("check_ad_week") if row[2]] == [("empty_table", 0, 1)]
    snapshot_rows = [
        make_snapshot_row("range", 0),
        make_snapshot_row("range", 5),
        make_snapshot_row("twice", cohort_week=date_at_offset(1)),
        make_snapshot_row("twice"),
        make_snapshot_row("bad", roas=float("inf"), purchases=10),
        make_snapshot_row("unflagged", roas=1.4, purchases=10),
        make_snapshot_row("falls", 1, roas=1.4, purchases=10, hit_bucket=1, hit_cum=1),
        make_snapshot_row("falls", 2, hit_cum=None),
        make_snapshot_row("falls", 3),
        make_snapshot_row("falls", 4),
    ]
    assert answer("check_ad_week", ad_week_snapshots=snapshot_rows) == [
        ("bad_metric", 10, 2),
        ("empty_table", 10, 0),
        ("hit_cum_falls", 10, 2),
        ("not_monday", 10, 1),
        ("several_cohorts", 10, 2),
        ("week_range", 10, 2),
        ("wrong_hit", 10, 1),
    ]


def test_snapshot_drift(answer):
    daily_rows = [make_daily_row(ad, 0, 1) for ad in ("close", "far", "nan")] + [
        make_hit_daily_row("new", 0)
    ]
    snapshot_rows = [
        make_snapshot_row("close", spend=1.004, roas=9.0, ad_name_at_launch="other"),
        make_snapshot_row("far", spend=1.006),
        make_snapshot_row("nan", revenue=float("nan")),
        make_snapshot_row("gone", cohort_week=date(2024, 11, 18)),
        make_snapshot_row("retired", cohort_week=date(2024, 11, 11)),
    ]
    assert answer(
        "snapshot_drift", ad_daily=daily_rows, ad_week_snapshots=snapshot_rows
    ) == [
        (date(2024, 11, 18), 1, "gone", "orphan", 0, None, 0, None),
        (MONDAY, 1, "far", "changed", 0, 0, 0, 0),
        (MONDAY, 1, "nan", "changed", 0, 0, 0, 0),
        (MONDAY, 1, "new", "missing", None, 10, None, 1),
    ]


def test_upsert_change_feed(answer):
    ingest_defaults = {"ad_name": None, "impressions": 0, "reach": 0}
    daily_rows = [
        make_daily_row(ad, YESTERDAY, 1, **ingest_defaults)
        for ad in ("same", "renamed", "both")
    ]
    daily_rows += [make_daily_row("null", YESTERDAY, 1, None, **ingest_defaults)]
    rows = [
        make_raw_row(1, "same", ctr="5"),
        make_raw_row(2, "renamed", ad_name=""),
        make_raw_row(3, "both", spend="9"),
        make_raw_row(4, "both", spend="0.9", ad_name="x"),
        make_raw_row(5, "null"),
        make_raw_row(
            6, "fresh", spend="nan", actions=actions("2"), action_values=actions("3")
        ),
    ]
    assert answer("upsert_change_feed", ad_daily=daily_rows, raw_insights=rows) == [
        ("both", YESTERDAY, "metrics", -0.1, 0, 0),
        ("fresh", YESTERDAY, "insert", 0, 2, 3),
        ("null", YESTERDAY, "metrics", 0, 0, 0),
        ("renamed", YESTERDAY, "names", 0, 0, 0),
    ]


def test_launch_shifts(answer):
    daily_rows = [
        make_daily_row(ad, 7, 1) for ad in ("earlier", "later", "lost", "same")
    ]
    daily_rows += [make_daily_row("later", 9, 1)]
    rows = [
        make_raw_row(1, "earlier", date_at_offset(6)),
        make_raw_row(2, "later", date_at_offset(7), "0"),
        make_raw_row(3, "lost", date_at_offset(7), "nan"),
        make_raw_row(4, "new", date_at_offset(8)),
        make_raw_row(5, "same", date_at_offset(7), "junk"),
        make_raw_row(6, "same", date(2024, 11, 22)),
    ]
    assert answer("launch_shifts", ad_daily=daily_rows, raw_insights=rows) == [
        ("earlier", NEXT_MONDAY, date_at_offset(6), "earlier", -1, NEXT_MONDAY, MONDAY),
        ("later", NEXT_MONDAY, date_at_offset(9), "later", 2, NEXT_MONDAY, NEXT_MONDAY),
        ("lost", NEXT_MONDAY, None, "lost", None, NEXT_MONDAY, None),
        ("new", None, date_at_offset(8), "new", None, None, NEXT_MONDAY),
    ]


def test_cohort_grid_history(answer):
    start_of_november_17 = -6 * MINUTES_PER_DAY - 420
    purchase_fields = {"actions": actions("10"), "action_values": actions("2")}
    rows = [
        make_raw_row(
            1, "a", date_at_offset(7), minute=start_of_november_17, **purchase_fields
        ),
        make_raw_row(2, "b", date_at_offset(0), minute=start_of_november_17 - 1),
    ]
    actual = answer(
        "cohort_grid_history", ad_daily=[make_daily_row("a", 0, 1)], raw_insights=rows
    )
    assert len(actual) == 16 and [row[4] for row in actual[-4:]] == [0, 1, 1, 1]
    assert [(row[0].day, *row[3:]) for row in actual if row[2] == 2] == [
        (3, 1, 0, 0, None),
        (10, 1, 0, 0, 0),
        (17, 2, 0, 0, 0),
        (24, 2, 1, 50, 1),
    ]


def test_false_launches(answer):
    before_lookback = date(2024, 11, 22)
    lookback_start = date(2024, 11, 23)
    daily_rows = [
        make_daily_row("old", before_lookback, 2),
        make_daily_row("old", lookback_start, 1),
        make_daily_row("renamed", lookback_start, 3, campaign_name=None),
        make_daily_row("renamed", 0, 4, campaign_name="Scaling"),
        make_daily_row("renamed", 1, -1),
        make_daily_row("renamed", 2, 1),
        make_daily_row("true", before_lookback, 0),
        make_daily_row("true", 0, 1),
    ]
    assert answer("false_launches", ad_daily=daily_rows) == [
        ("old", date(2024, 11, 18), lookback_start, before_lookback, "lookback", 1, 2),
        ("renamed", MONDAY, date_at_offset(2), lookback_start, "campaign_name", 2, 7),
    ]


def test_recount_single_purchase_type(answer):
    def make_purchase_row(ad, day, revenue):
        raw_fields = {
            "raw_actions": make_actions_json("10"),
            "raw_action_values": make_actions_json(revenue),
        }
        return make_daily_row(ad, day, "100.000001", 10, revenue, **raw_fields)

    aliased_json = json.dumps(
        actions("5", kind="PURCHASE") + actions("5", kind="omni_purchase")
    )
    daily_rows = [
        make_purchase_row("miss", 0, "140.000001"),
        make_purchase_row("hit", 7, "140.000002"),
        make_daily_row(
            "aliased",
            14,
            1,
            10,
            10,
            raw_actions=aliased_json,
            raw_action_values=aliased_json,
        ),
    ]
    assert answer("recount_single_purchase_type", ad_daily=daily_rows) == [
        (MONDAY, 1, 10, 140.000001, 0, 10, 140.000001, 0),
        (NEXT_MONDAY, 1, 10, 140.000002, 1, 10, 140.000002, 1),
        (date_at_offset(14), 1, 10, 10, 1, 5, 5, 0),
    ]


def test_compare_hit_definitions(answer):
    old_launch_date = date(2024, 9, 2)
    daily_rows = [
        make_daily_row("unpaid sales", 0, 1, None),
        make_daily_row("unpaid sales", 1, 0, 10, 5),
        make_daily_row("old", old_launch_date, 1, 2),
        make_daily_row("old", 0, 1, 3),
        make_daily_row("refunded", 0, 1, 1),
        make_daily_row("refunded", 6, 1, -1),
    ]
    assert answer("compare_hit_definitions", ad_daily=daily_rows) == [
        (old_launch_date, 0, 1, 0, 0, 2, 0, 1),
        (MONDAY, 3, 2, 2, 13, 0, 1, 0),
    ]


def test_audit_sample(answer):
    daily_rows = [make_daily_row(ad, day, 1) for ad in "abcdefg" for day in (0, 27)] + [
        make_hit_daily_row("h", 0)
    ]
    sampled_ids = sorted(
        sorted("abcdefg", key=lambda ad: sha256(ad.encode()).digest())[:5]
    )
    assert answer("audit_sample", ad_daily=daily_rows) == [
        *((ad, MONDAY, 0, 7, 1.4, 2, 0, 0) for ad in sampled_ids),
        ("h", MONDAY, 1, 1, 1, 10, 10, 14),
    ]


def test_triage_rejects(answer):
    rows = [
        make_raw_row(1, "recovered", spend="junk"),
        make_raw_row(2, "recovered"),
        make_raw_row(3, "older"),
        make_raw_row(4, "older", spend="junk"),
        make_raw_row(5, "stored", spend="junk"),
        make_raw_row(6, "missing", reach="junk", minute=1),
        make_raw_row(7, "missing", spend="junk"),
        make_raw_row(8, "missing", minute=2, campaign_name="Scaling"),
        make_raw_row(9, "undated", day="n/a", spend="junk"),
        make_raw_row(10, "unnamed", spend="junk", campaign_name=None),
    ]
    daily_rows = [make_daily_row("stored", YESTERDAY, 1, campaign_name="Scaling")]
    assert answer("triage_rejects", raw_insights=rows * 2, ad_daily=daily_rows) == [
        ("missing", YESTERDAY, 2, 6, "bad_reach", "missing"),
        ("older", YESTERDAY, 1, 4, "bad_spend", "stale"),
        ("recovered", YESTERDAY, 1, 1, "bad_spend", "recovered"),
        ("stored", YESTERDAY, 1, 5, "bad_spend", "stale"),
    ]
