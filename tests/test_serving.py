"""Test snapshot filtering, pagination and row numbering without a single-partition shuffle."""

from decimal import Decimal
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from launchlens.operators.queries import query_ad_weeks
from launchlens.operators.ranking import number_rows
from launchlens.operators.serving import SERVED_COLUMNS, ReadFilter, fetch_page
from launchlens.sources.inputs import read_table
from launchlens.steps.publishing import page_rows
from tests.builders import MONDAY, date_at_offset, make_snapshot_row
from tests.comparing import (
    QUERIES,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    configure({"adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_and_running_totals_span_partitions(spark, many_slices):
    rows = [(n, Decimal(1 if n % 3 else n % 97) / 8) for n in range(3000)]
    df = spark.createDataFrame(rows, "id LONG, value DECIMAL(18, 6)")
    numbered_df = number_rows(df, [F.desc("value"), "id"], amount="value")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = accumulate(value for _, value in sorted_rows)
    expected = [
        (n, row[0], total)
        for n, (row, total) in enumerate(zip(sorted_rows, running_totals), 1)
    ]
    assert (
        collect_sorted_rows(numbered_df, "position", "id", "running_amount") == expected
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_pagination_has_no_duplicate_or_missing_rows(spark, inputs, many_slices):
    ads = sorted(str(n) for n in range(2500))
    inputs.land("ad_week_snapshots", [make_snapshot_row(ad) for ad in reversed(ads)])
    expected = [(n // 1000 + 1, ad) for n, ad in enumerate(ads)]
    assert (
        collect_sorted_rows(page_rows(spark, inputs.dir), "page_no", "ad_id")
        == expected
    )
    snapshot = read_table(spark, inputs.dir, "ad_week_snapshots")
    assert [
        row.ad_id for row in fetch_page(snapshot, ReadFilter(), 3).collect()
    ] == ads[2000:]


def test_filtered_page_sorts_only_overlapping_groups(spark, inputs):
    keys = list(
        product([date_at_offset(7 * n) for n in range(3)], (1, 2), ("v10", "v2", "v3"))
    )
    snapshot_rows = [
        make_snapshot_row(ad, week, cohort, roas=float("nan"))
        for cohort, week, ad in keys
    ]
    excluded_rows = [
        make_snapshot_row("other"),
        make_snapshot_row("v0", 1, date_at_offset(-7)),
    ]
    inputs.land("ad_week_snapshots", snapshot_rows[::-1] + excluded_rows)
    snapshot = read_table(spark, inputs.dir, "ad_week_snapshots")
    read_filter = ReadFilter(since=str(MONDAY), ad="V*")
    for page_no in range(1, 7):
        page = fetch_page(snapshot, read_filter, page_no, page_size=4)
        rows = page.collect()
        assert [row[:3] for row in rows] == keys[4 * page_no - 4 : 4 * page_no]
        assert page.columns == list(SERVED_COLUMNS) and all(
            row.roas is None for row in rows
        )
        assert not rows or spark.read.parquet(*page.inputFiles()).count() <= 6
    with pytest.raises(ValueError):
        fetch_page(snapshot, ReadFilter(until="2025-02-30"), 1)


def test_read_requests_are_served_and_paginated(answer):
    snapshot_rows = [
        make_snapshot_row(f"{n:03}", ad_name_at_launch="50% off") for n in range(1000)
    ]
    overrides = {"spend": float("inf"), "hit_bucket": 1, "ad_name_at_launch": None}
    snapshot_rows += [make_snapshot_row("000", 2, date_at_offset(7), **overrides)]
    filters = [
        {"since_iso": "", "campaign_like": "T_ST*g"},
        {"ad_like": "0\\% OFF", "until_iso": "2025-03-10"},
        {"since_iso": "2025-03-10", "until_iso": "2025-03-03"},
        {"since_iso": "2025-3-3"},
    ]
    requests = [{"request_id": n, **params} for n, params in enumerate(filters)]
    assert answer(
        "serve_read_requests", ad_week_snapshots=snapshot_rows, read_requests=requests
    ) == [
        (0, "ok", 1001, 1000, 1, 1000),
        (1, "ok", 1000, 1000, 0, 1000),
        (2, "ok", 0, 0, 0, 0),
        (3, "bad_date", None, None, None, None),
    ]
    full_page = (1000, MONDAY, 1, "000", MONDAY, 1, "999", 1000)
    empty_page = (0, *[None] * 6, 0)
    assert answer("page_read_requests") == [
        (0, 1, 1001, *full_page),
        (0, 2, 1001, 1, date_at_offset(7), 2, "000", date_at_offset(7), 2, "000", 0),
        (1, 1, 1000, *full_page),
        (1, 2, 1000, *empty_page),
        (2, 1, 0, *empty_page),
    ]


@pytest.mark.parametrize(
    ("wanted", "ads"),
    [
        (ReadFilter("", "", "", ""), ["late", "nameless", "sale"]),
        (ReadFilter(ad="*"), ["late", "sale"]),
        (ReadFilter(ad="20\\% OFF"), ["sale"]),
        (ReadFilter(until=str(MONDAY), campaign="t_sting"), ["nameless", "sale"]),
        (ReadFilter(since=str(date_at_offset(7)), until=str(MONDAY)), []),
    ],
)
def test_filters(spark, inputs, wanted, ads):
    snapshot_rows = [
        make_snapshot_row("sale", ad_name_at_launch="Now 20% off"),
        make_snapshot_row(
            "late", cohort_week=date_at_offset(7), ad_name_at_launch="200 off"
        ),
        make_snapshot_row("nameless", ad_name_at_launch=None),
    ]
    actual = query_ad_weeks(
        spark, inputs.land("ad_week_snapshots", snapshot_rows).dir, wanted
    )
    assert collect_sorted_rows(actual, "ad_id") == [(ad,) for ad in ads]


@pytest.mark.parametrize("text", ["last week", "2025-02-30", "20250203"])
def test_rejects_invalid_date_bound(spark, inputs, text):
    with pytest.raises(ValueError):
        query_ad_weeks(spark, inputs.dir, ReadFilter(since=text))


@pytest.mark.parametrize(
    "name", ["sort_daily", "sort_ad_history", "sort_snapshot", "cohorts_newest_first"]
)
def test_sort_order_matches_reference_sql(spark, odd_dir, name):
    actual = QUERIES[name](spark, odd_dir).toArrow()
    expected = run_sql(get_reference_sql(name), odd_dir)
    assert actual.to_pylist() == expected.to_pylist()
