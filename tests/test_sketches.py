"""Test sketch estimates against exact results."""

import math
import random
from collections import Counter, defaultdict

import pytest

from launchlens.analytics import queries, sketches
from tests.builders import MONDAY, date_at_offset, make_daily_row
from tests.comparing import collect_sorted_rows


def test_active_ad_estimates_are_within_five_percent(spark, inputs):
    rng = random.Random(4)
    daily_rows = [
        make_daily_row(str(ad or ""), day, rng.choice([1, 1, 0, None]), adset_id=adset)
        for ad in range(9000)
        for adset in [rng.choice([None, "", str(ad % 700)])]
        for day in rng.sample(range(-130, -60), 2)
    ]
    daily_rows.append(make_daily_row("", 100, 1, adset_id=""))
    actual = queries.approx_active_ads(
        spark, inputs.land("ad_daily", daily_rows).dir
    ).collect()
    assert len(actual) == 366
    active_rows = [record for record in daily_rows if record["spend"]]
    for row in actual:
        window = [
            record
            for record in active_rows
            if 0 <= (row.date_start - record["date_start"]).days < 28
        ]
        assert row.ad_days == len(window)
        for estimate, column in (
            (row.active_ads, "ad_id"),
            (row.active_adsets, "adset_id"),
        ):
            exact = len({record[column] for record in window} - {None})
            assert estimate == pytest.approx(exact, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(5)
    weekly_rows = [(MONDAY, 1, 1, rng.lognormvariate(0, 2)) for _ in range(20000)]
    weekly_rows += [
        (date_at_offset(7), week, 1, float(n))
        for week in (1, 2)
        for n in range(week * 3 - 2)
    ]
    roas_by_group = defaultdict(list)
    for cohort, week, _, roas in weekly_rows:
        roas_by_group[cohort, week].append(roas)
        roas_by_group[None, week].append(roas)
    schema = "cohort_week DATE, week_offset INT, spend INT, roas DOUBLE"
    df = spark.createDataFrame([*weekly_rows, (MONDAY, 3, 0, 0.0)], schema)
    actual = collect_sorted_rows(sketches.estimate_roas_quantiles(df))
    assert {row[:2] for row in actual} == set(roas_by_group)
    for cohort, week, count, *estimates in actual:
        values = sorted(roas_by_group[cohort, week])
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_finds_frequent_creatives_when_cardinality_exceeds_sketch_capacity(
    spark, inputs
):
    names = (
        [f"rare {n}" for n in range(60000)]
        + [" Hot ", "hOT"] * 15000
        + [None, " "] * 500
    )
    names += [f"near {size}" for size in range(60, 300, 20) for _ in range(size)]
    random.Random(6).shuffle(names)
    daily_rows = [
        make_daily_row(str(n), 0, 1, ad_name=name) for n, name in enumerate(names)
    ]
    for part in range(3):
        inputs.land("ad_daily", daily_rows[part::3])
    exact = Counter(name.strip().lower() for name in names if name and name.strip())
    total = exact.total()
    actual = queries.approx_top_creatives(spark, inputs.dir).collect()
    assert {row.creative for row in actual} >= {
        n for n in exact if exact[n] >= 0.002 * total
    }
    for row in actual:
        assert row.total_ad_days == total and exact[row.creative] >= 0.001 * total
        assert abs(row.ad_days - exact[row.creative]) <= 0.001 * total


def test_empty_input_returns_zero_counts_or_no_rows(spark, empty_dir):
    assert {
        row[1:] for row in queries.approx_active_ads(spark, empty_dir).collect()
    } == {(0, 0, 0)}
    assert queries.approx_roas_quantiles(spark, empty_dir).isEmpty()
    assert queries.approx_top_creatives(spark, empty_dir).isEmpty()
