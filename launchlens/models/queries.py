"""Named model queries. Each reads the daily table in `data_dir`.

Fitted models are saved to `model_path` (by default, the cluster's shared scratch directory), and
ads are scored with the saved model. The train/test split is derived from the run date unless
`split` is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from launchlens.functions.sqltext import literal
from launchlens.models import (
    bootstrap,
    calibration,
    curves,
    decay,
    early,
    projection,
    response,
    shrinkage,
    wording,
)
from launchlens.models.split import LaunchSplit
from launchlens.runtime import new_scratch_path, stage
from launchlens.settings import DEFAULTS, Settings
from launchlens.sources.inputs import read_table
from launchlens.sources.views import read_ad_outcomes, read_window_days


def predict_hit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    split: LaunchSplit | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each ad's hit probability from its first three days."""
    window_days = read_window_days(spark, data_dir, settings)
    ads = stage(
        early.build_early_features(window_days, early.HIT_OBSERVATION_DAYS, settings),
        "signals",
    )
    split = split or LaunchSplit.for_run(settings.run_date)
    path = model_path or new_scratch_path(spark, "hit-model")
    saved_path = early.fit_hit_model(split.training_ads(ads), path)
    scored = early.score_hits(split.scored_ads(ads), saved_path)
    return scored.select("ad_id", "cohort_week", "hit", "hit_probability")


def hit_model_calibration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    split: LaunchSplit | None = None,
) -> DataFrame:
    """Evaluate the calibration of predicted hit probabilities on held-out ads."""
    return calibration.compute_reliability_curve(
        predict_hit(spark, data_dir, settings, split)
    )


def forecast_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    split: LaunchSplit | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast each ad's revenue in weeks 2 to 4 from its first week."""
    window_days = read_window_days(spark, data_dir, settings)
    ads = stage(
        early.build_early_features(
            window_days, early.REVENUE_OBSERVATION_DAYS, settings
        ),
        "signals",
    )
    split = split or LaunchSplit.for_run(settings.run_date)
    path = model_path or new_scratch_path(spark, "revenue-model")
    saved_path = early.fit_revenue_model(split.training_ads(ads), path)
    scored = early.score_revenue(split.scored_ads(ads), saved_path)
    return scored.select("ad_id", "cohort_week", "later_revenue", "predicted_revenue")


def predict_hit_from_names(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    split: LaunchSplit | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each ad's hit probability from name tokens, before it has performance data."""
    ads = stage(read_ad_outcomes(spark, data_dir, settings), "outcomes")
    split = split or LaunchSplit.for_run(settings.run_date)
    path = model_path or new_scratch_path(spark, "word-model")
    wording.fit_word_model(split.training_ads(ads), path)
    return wording.score_with_word_model(split.scored_ads(ads), path)


def cluster_launch_curves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    launched_by: date | None = None,
) -> DataFrame:
    """Group finished launches into four clusters by weekly spend distribution."""
    window_days = read_window_days(spark, data_dir, settings)
    launched_by = launched_by or LaunchSplit.for_run(settings.run_date).scored.last
    finished = window_days.filter(f"first_spend_date <= {literal(launched_by)}")
    return curves.cluster_shares(curves.spend_shares(finished))


def cohort_roas_interval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each cohort's four-week ROAS."""
    return bootstrap.bootstrap_roas_intervals(
        read_ad_outcomes(spark, data_dir, settings)
    )


def age_decay_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ad fatigue as a purchase factor per day since launch, controlling for ad quality."""
    return decay.fit_age_factors(read_window_days(spark, data_dir, settings))


def campaign_hit_shrinkage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Shrink campaign hit rates toward the overall rate so small samples don't distort rankings."""
    return shrinkage.shrink_hit_rates(read_ad_outcomes(spark, data_dir, settings))


def project_open_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the week-4 hit percentage of cohorts that have not finished."""
    ads = read_ad_outcomes(spark, data_dir, settings)
    return projection.project_hit_rates(ads, settings.run_date)


def spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's marginal ROAS by regressing daily ad revenue on daily spend."""
    return response.estimate_marginal_roas(read_table(spark, data_dir, "ad_daily"))
