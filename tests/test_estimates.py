"""Tests for the statistical models against brute-force NumPy reference implementations."""

import math
import random
from datetime import date

import numpy as np
import pytest

from launchlens.models import bootstrap, curves, queries, shrinkage
from launchlens.models.split import LaunchSplit
from launchlens.operators.sql import COHORTS
from launchlens.settings import DateRange, Settings
from tests.builders import (
    make_hit_daily_row,
    to_decimal,
    date_at_offset,
    make_daily_row,
)
from tests.comparing import collect_sorted_rows, run_sql


def _make_cohort_df(spark, cohorts):
    rows = [
        (
            date_at_offset(7 * week),
            f"{week}-{n}",
            to_decimal(spend),
            to_decimal(revenue),
        )
        for week, ads in enumerate(cohorts)
        for n, (spend, revenue) in enumerate([*ads, (0, 50), (-1, 50)])
    ]
    schema = (
        "cohort_week DATE, ad_id STRING, spend DECIMAL(18, 6), revenue DECIMAL(18, 6)"
    )
    return spark.createDataFrame(rows, schema)


def test_intervals_match_reference_bootstrap_for_single_and_multiple_blocks(spark):
    rng = np.random.default_rng(7)
    sizes = (1, 2, 3, 4, 30, 1500)
    cohorts = [
        (rng.lognormal((3, 3), (1, 1.5), (size, 2)) + 1).round(2) for size in sizes
    ]
    ads_df = _make_cohort_df(spark, cohorts)
    actual = collect_sorted_rows(
        bootstrap.bootstrap_roas_intervals(ads_df, block_ads=256)
    )
    for values, (_, ad_count, roas, low, high) in zip(cohorts, actual, strict=True):
        assert ad_count == len(values)
        assert roas == pytest.approx(values[:, 1].sum() / values[:, 0].sum())
        sums = (
            rng.multinomial(ad_count, np.full(ad_count, 1 / ad_count), 20000) @ values
        )
        bounds = (
            np.percentile(sums[:, 1] / sums[:, 0], [0.5, 6, 94, 99.5])
            + [-1e-9, 1e-9] * 2
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert actual[0][2] == actual[0][3] == actual[0][4]
    assert (
        collect_sorted_rows(
            bootstrap.bootstrap_roas_intervals(ads_df.repartition(5), block_ads=256)
        )
        == actual
    )


def test_block_draws_follow_multinomial_distribution(spark):
    block_assignments_df = spark.range(400).selectExpr(
        "DATE'2025-03-03' AS cohort_week", "least(id DIV 100, 1) AS block"
    )
    draws = np.array(
        [
            draws
            for _, _, draws in collect_sorted_rows(
                bootstrap.allocate_block_draws(block_assignments_df, 4000)
            )
        ]
    )
    assert set(draws.sum(axis=0)) == {400}
    assert (draws[0].mean(), draws[0].var()) == pytest.approx((100, 75), rel=0.1)


def test_training_split_is_relative_to_run_date(spark, inputs):
    assert LaunchSplit.for_run(date(2025, 11, 23)) == LaunchSplit(
        date(2025, 6, 1), DateRange(date(2025, 6, 29), date(2025, 10, 7))
    )
    training_date = date(2025, 12, 1)
    scoring_date = date(2026, 3, 2)
    daily_rows = [
        make_hit_daily_row("a", training_date),
        make_daily_row("b", training_date, 1),
        make_daily_row("new", scoring_date, 1),
    ]
    settings = Settings(run_date=date(2026, 6, 15))
    predictions_df = queries.predict_hit_from_names(
        spark, inputs.land("ad_daily", daily_rows).dir, settings
    )
    assert collect_sorted_rows(predictions_df, "ad_id", "hit_probability") == [
        ("new", 0.5)
    ]


def test_age_factors_match_iterative_proportional_fitting(spark, odd_dir):
    daily_pdf = run_sql(
        f"""WITH {COHORTS} SELECT ad_id, age_days, spend::DOUBLE AS spend,
            greatest(purchases, 0) AS purchases FROM kept WHERE spend > 0""",
        odd_dir,
    ).to_pandas()

    def fit_factor(group_key, other_factor):
        exposure = (
            (daily_pdf.spend * other_factor)
            .groupby(daily_pdf[group_key])
            .transform("sum")
        )
        return (
            daily_pdf.groupby(group_key).purchases.transform("sum") / exposure
        ).where(exposure > 0, 0)

    daily_pdf["factor"] = 1.0
    for _ in range(20):
        daily_pdf["factor"] = fit_factor(
            "age_days", fit_factor("ad_id", daily_pdf.factor)
        )
    expected_pdf = daily_pdf.groupby("age_days").agg(
        {"ad_id": "size", "purchases": "sum", "factor": "first"}
    )
    expected_pdf["factor"] /= expected_pdf.factor[0]
    actual = collect_sorted_rows(queries.age_decay_factors(spark, odd_dir))
    np.testing.assert_allclose(
        actual, expected_pdf.reset_index().to_numpy(), rtol=1e-10
    )


def test_age_factors_are_null_without_launch_day_purchases(spark, inputs):
    inputs.land(
        "ad_daily", [make_daily_row("a", 0, 1, -2), make_daily_row("a", 3, 1, 2)]
    )
    actual = collect_sorted_rows(queries.age_decay_factors(spark, inputs.dir))
    assert actual == [(0, 1, 0, None), (3, 1, 2, None)]


def _compute_shrunk_hit_rates(spark, campaigns):
    ads = [
        (str(campaign_index) if campaign_index else None, int(n < hits))
        for campaign_index, (hits, total) in enumerate(campaigns)
        for n in range(total)
    ]
    return shrinkage.shrink_hit_rates(
        spark.createDataFrame(ads, "campaign_id STRING, hit INT")
    )


def test_prior_strength_maximises_likelihood(spark):
    campaigns = [(0, 1), (1, 1), (1, 12), (9, 20), (3, 40), (60, 300), (2, 9), (0, 15)]
    pooled_rate = sum(hits for hits, _ in campaigns) / sum(
        total for _, total in campaigns
    )

    def log_likelihood(strength):
        def log_rising_factorial(start, steps):
            return math.fsum(math.log(start + step) for step in range(steps))

        alpha = strength * pooled_rate
        beta = strength * (1 - pooled_rate)
        return sum(
            log_rising_factorial(alpha, hits)
            + log_rising_factorial(beta, total - hits)
            - log_rising_factorial(strength, total)
            for hits, total in campaigns
        )

    actual = _compute_shrunk_hit_rates(spark, campaigns).collect()
    (strength,) = {row.prior_strength for row in actual}
    candidate_strengths = [
        *np.geomspace(1, 1000, 300),
        strength * 0.9999,
        strength * 1.0001,
    ]
    assert log_likelihood(strength) >= max(map(log_likelihood, candidate_strengths))
    assert sorted((row.hit_ads, row.total_ads) for row in actual) == sorted(campaigns)
    for row in actual:
        expected = (row.hit_ads + strength * pooled_rate) / (row.total_ads + strength)
        assert row.shrunk_rate == pytest.approx(expected)


@pytest.mark.parametrize(
    ("campaigns", "strength"),
    [
        ([(0, 3), (0, 2)], 1000),
        ([(3, 3)], 1000),
        ([(1, 1), (0, 1)], 1000),
        ([(5, 10), (5, 10)], 1000),
        ([(0, 30), (30, 30)], 1),
    ],
)
def test_prior_strength_is_clamped_to_bounds(spark, campaigns, strength):
    assert {
        row.prior_strength
        for row in _compute_shrunk_hit_rates(spark, campaigns).collect()
    } == {strength}


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    clusters_pdf = (
        queries.cluster_launch_curves(spark, sample_dir).toPandas().set_index("ad_id")
    )
    shares_pdf = clusters_pdf[list(curves.SHARE_COLUMNS)].sort_index()
    spend_pdf = run_sql(
        f"""WITH {COHORTS} SELECT ad_id, week_offset, spend::DOUBLE AS spend FROM kept
            WHERE spend > 0 AND first_spend_date <= DATE '2025-10-07'""",
        sample_dir,
    ).to_pandas()
    weekly_pdf = spend_pdf.pivot_table(
        "spend", "ad_id", "week_offset", "sum", fill_value=0
    )
    np.testing.assert_allclose(
        shares_pdf, weekly_pdf.div(weekly_pdf.sum(axis=1), axis=0)
    )
    residuals_pdf = shares_pdf - shares_pdf.groupby(clusters_pdf.cluster_no).transform(
        "mean"
    )
    assert (residuals_pdf**2).to_numpy().sum() <= 0.3 * (
        (shares_pdf - shares_pdf.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("distinct", [1, 3, 4, 9])
def test_near_identical_points_use_all_possible_clusters_regardless_of_partitioning(
    spark, distinct
):
    points = [
        (1 - n * 1e-9, n * 1e-9, 0.0, 0.0) for n in [*range(distinct), *[0] * 200]
    ]
    random.Random(8).shuffle(points)
    rows = [(str(n), *point) for n, point in enumerate(points)]
    shares_df = spark.createDataFrame(rows, ["ad_id", *curves.SHARE_COLUMNS])
    actual = collect_sorted_rows(curves.cluster_shares(shares_df))
    assert len({row[-1] for row in actual}) == min(distinct, 4)
    assert len({row[1:] for row in actual}) == distinct
    assert (
        collect_sorted_rows(curves.cluster_shares(shares_df.repartition(3))) == actual
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.cohort_roas_interval,
        queries.age_decay_factors,
        queries.campaign_hit_shrinkage,
        queries.cluster_launch_curves,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
