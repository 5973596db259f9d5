"""Test the ML models for holdout accuracy, data leakage and degenerate training sets."""

import random
from datetime import date

import numpy as np
import pytest

from launchlens.models import calibration, queries
from launchlens.models.split import LaunchSplit
from launchlens.operators.sql import COHORTS
from launchlens.settings import DateRange
from tests.builders import MONDAY, Inputs, date_at_offset, make_daily_row
from tests.comparing import collect_sorted_rows, run_sql

SCORED_LAUNCH = date(2025, 7, 7)
HIT_MODELS = [queries.predict_hit, queries.predict_hit_from_names]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def training_means(large_dir):
    return run_sql(
        f"""WITH {COHORTS}
            SELECT avg(hit) AS hit, avg(ln(1 + greatest(a.revenue - w.revenue, 0))) AS log_revenue
            FROM ads a JOIN weeks w USING (ad_id)
            WHERE week_offset = 1 AND a.first_spend_date < DATE '2025-06-01'""",
        large_dir,
    ).to_pylist()[0]


def test_hit_model_beats_base_rate_brier_score(spark, large_dir, training_means):
    ads = queries.predict_hit(spark, large_dir).toPandas()
    assert ads.hit_probability.between(0, 1).all()
    brier_score = ((ads.hit_probability - ads.hit) ** 2).mean()
    assert brier_score <= 0.85 * ((training_means["hit"] - ads.hit) ** 2).mean()


def test_name_model_meets_minimum_auc(spark, large_dir):
    ads = queries.predict_hit_from_names(spark, large_dir).toPandas()
    hit_scores, miss_scores = (
        ads.hit_probability[ads.hit == hit].to_numpy() for hit in (1, 0)
    )
    roc_auc = (np.sign(hit_scores[:, None] - miss_scores).mean() + 1) / 2
    assert roc_auc >= 0.62


def test_revenue_forecast_beats_mean_baseline(spark, large_dir, training_means):
    ads = queries.forecast_revenue(spark, large_dir).toPandas()
    actual = np.log1p(ads.later_revenue)
    error = np.linalg.norm(np.log1p(ads.predicted_revenue) - actual)
    assert error <= 0.95 * np.linalg.norm(training_means["log_revenue"] - actual)


def _make_training_rows(hit_share):
    rng = random.Random(9)
    for ad in range(40):
        is_hit = rng.random() < hit_share
        name = "Video" if is_hit else "Still"
        for day in range(10):
            revenue = rng.randint(20, 40) * is_hit
            yield make_daily_row(f"t{ad}", day, 5, 3 * is_hit, revenue, ad_name=name)


def _make_edge_case_scoring_rows():
    return [
        make_daily_row("nulls", SCORED_LAUNCH, 1, None, None, ad_name=None),
        make_daily_row(
            "negative", SCORED_LAUNCH, "0.000001", -5, -5, ad_name=" VIDEO "
        ),
        make_daily_row("negative", date_at_offset(1, SCORED_LAUNCH), -9),
        make_daily_row("huge", SCORED_LAUNCH, 1, 10**11, 10**11, ad_name="video"),
        make_daily_row("unseen", SCORED_LAUNCH, 5, ad_name="水筒 🌱"),
    ]


@pytest.mark.parametrize(
    ("query", "days_seen"),
    [
        (queries.predict_hit, 3),
        (queries.forecast_revenue, 7),
        (queries.predict_hit_from_names, 1),
    ],
)
def test_scores_edge_case_ads_without_future_data_leakage(
    spark, tmp_path, query, days_seen
):
    daily_rows = [*_make_training_rows(0.5), *_make_edge_case_scoring_rows()]
    cutoff_date = date_at_offset(days_seen, SCORED_LAUNCH)
    future_rows = [
        make_daily_row(ad, cutoff_date, 9, 50, 900) for ad in ("nulls", "unseen")
    ]
    scores = []
    for name, rows in (
        ("without", daily_rows),
        ("with", (daily_rows + future_rows)[::-1]),
    ):
        data_dir = Inputs(tmp_path / name).land("ad_daily", rows).dir
        scored_df = query(spark, data_dir, model_path=str(tmp_path / f"{name}-model"))
        scores.append(
            dict(collect_sorted_rows(scored_df, "ad_id", scored_df.columns[-1]))
        )
        assert any((tmp_path / f"{name}-model").rglob("*.parquet"))
    assert scores[0] == scores[1]
    assert len(scores[0]) == 4 and all(
        0 <= score < np.inf for score in scores[0].values()
    )


def test_name_model_ignores_case_and_whitespace(spark, inputs):
    inputs.land(
        "ad_daily", [*_make_training_rows(0.5), *_make_edge_case_scoring_rows()]
    )
    scored_df = queries.predict_hit_from_names(spark, inputs.dir)
    scores = dict(collect_sorted_rows(scored_df, "ad_id", "hit_probability"))
    assert scores["negative"] == scores["huge"] > scores["unseen"] == scores["nulls"]


@pytest.mark.parametrize(
    ("query", "hit_share"),
    [
        *((query, share) for query in HIT_MODELS for share in (0, 1)),
        (queries.forecast_revenue, 0),
    ],
)
def test_constant_training_label_is_predicted_for_all_ads(
    spark, inputs, query, hit_share
):
    inputs.land(
        "ad_daily", [*_make_training_rows(hit_share), *_make_edge_case_scoring_rows()]
    )
    assert [row[-1] for row in query(spark, inputs.dir).collect()] == [hit_share] * 4


def test_revenue_forecast_handles_single_training_ad(spark, inputs):
    training_rows = [make_daily_row("t", 0, 1), make_daily_row("t", 7, 1, 1, 30)]
    inputs.land("ad_daily", training_rows + _make_edge_case_scoring_rows())
    forecast = queries.forecast_revenue(spark, inputs.dir)
    assert [row[-1] for row in forecast.collect()] == pytest.approx([30] * 4)


@pytest.mark.parametrize("query", [*HIT_MODELS, queries.forecast_revenue])
def test_empty_training_set_predicts_zero(spark, inputs, query):
    inputs.land("ad_daily", _make_edge_case_scoring_rows())
    assert [row[-1] for row in query(spark, inputs.dir).collect()] == [0] * 4


def test_reliability_curve_compares_predictions_with_outcomes_per_bin(spark):
    predictions = [(0, 0.0), (0, 0.05), (1, 0.1), (0, 0.1), (1, 0.9), (1, 1.0)]
    df = spark.createDataFrame(predictions, "hit INT, hit_probability DOUBLE")
    expected = [
        (0.0, 2, 0.025, 0, 0.00125),
        (0.1, 2, 0.1, 0.5, 0.41),
        (0.9, 2, 0.95, 1, 0.005),
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(calibration.compute_reliability_curve(df)), expected
    )


def test_hit_model_is_calibrated_on_holdout_set(spark, large_dir):
    bins = queries.hit_model_calibration(spark, large_dir).toPandas()
    calibration_errors = (bins.mean_probability - bins.hit_rate).abs()
    assert np.average(calibration_errors, weights=bins.total_ads) <= 0.05


def test_split_rejects_scoring_before_training_labels_are_available():
    with pytest.raises(ValueError):
        LaunchSplit(MONDAY, DateRange(date_at_offset(7), date_at_offset(70)))
