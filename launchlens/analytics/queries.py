"""Named analytical queries. Each reads the daily table in `data_dir`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from launchlens.analytics import actions, creatives, hits, lifecycle, sketches, spending
from launchlens.settings import DEFAULTS, Settings
from launchlens.sources.inputs import read_table
from launchlens.sources.views import (
    read_ad_outcomes,
    read_ad_weeks,
    read_scanned_days,
    read_window_days,
)

ACTIVITY_DAYS = 365


def hit_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how each cohort's hit rate depends on the purchase and ROAS thresholds."""
    return hits.sweep_hit_thresholds(read_ad_weeks(spark, data_dir, settings))


def campaign_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up launch results from ad set to campaign to a grand total."""
    return hits.rollup_ad_results(read_ad_outcomes(spark, data_dir, settings))


def top_ads_per_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each cohort's top ten hits by revenue in their first four weeks."""
    return hits.get_top_hits(read_ad_outcomes(spark, data_dir, settings))


def week_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count week-to-week ad transitions between the hit, miss and absent states."""
    return hits.count_state_transitions(read_ad_weeks(spark, data_dir, settings))


def time_to_first_hit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate time to first hit for each campaign's ads."""
    return hits.compute_first_hit_curves(
        read_ad_outcomes(spark, data_dir, settings), settings.run_date
    )


def cost_per_hit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cohort's cost per hit, spend on misses and trailing four-week cost per hit."""
    return hits.compute_cost_per_hit(read_ad_outcomes(spark, data_dir, settings))


def revenue_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank launched ads by four-week revenue to measure revenue concentration."""
    return hits.rank_ads_by_revenue(read_ad_outcomes(spark, data_dir, settings))


def days_to_payback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each ad's first break-even day and its peak shortfall."""
    return lifecycle.compute_payback(read_window_days(spark, data_dir, settings))


def cohort_return_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cohort's cumulative ROAS by day, to compare cohorts at the same age."""
    return lifecycle.compute_roas_curves(
        read_window_days(spark, data_dir, settings), settings.run_date
    )


def ctr_fatigue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how fast each ad's click-through rate declines in its first four weeks."""
    return lifecycle.fit_ctr_trends(read_window_days(spark, data_dir, settings))


def stop_rule_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest rules that stop an ad once it reaches a spend limit without a purchase."""
    return lifecycle.evaluate_stop_rules(
        read_window_days(spark, data_dir, settings), settings
    )


def post_window_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the performance of hits and misses after the four-week tracking window."""
    ads = read_ad_outcomes(spark, data_dir, settings)
    return lifecycle.compute_post_window_metrics(
        ads, read_table(spark, data_dir, "ad_daily"), settings
    )


def launch_vs_campaign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each ad's first week with the other ads in its campaign on the same days."""
    return lifecycle.compare_first_week_to_peers(
        read_scanned_days(spark, data_dir, settings)
    )


def rolling_campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's daily totals and rolling seven-day ROAS, filling date gaps."""
    return spending.compute_rolling_campaign_roas(
        read_table(spark, data_dir, "ad_daily")
    )


def spend_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ad's history into flights of consecutive spending days."""
    return spending.find_spend_flights(read_table(spark, data_dir, "ad_daily"))


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an ad's spend far exceeds its trailing median."""
    return spending.detect_spend_spikes(read_table(spark, data_dir, "ad_daily"))


def action_type_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate totals by action type, showing which aliases are counted as purchases."""
    return actions.aggregate_by_action_type(
        read_table(spark, data_dir, "ad_daily"), settings
    )


def action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each campaign's funnel from impressions through clicks and carts to purchases."""
    return actions.compute_campaign_funnels(read_table(spark, data_dir, "ad_daily"))


def attribution_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each campaign's monthly purchase revenue into click and view attribution."""
    return actions.compute_attributed_revenue(
        read_table(spark, data_dir, "ad_daily"), settings
    )


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned name history for each ad from the daily rows."""
    return creatives.build_name_history(read_table(spark, data_dir, "ad_daily"))


def creative_reuse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find creatives launched as several ads and compare the first launch with the relaunches."""
    return creatives.summarize_relaunches(read_ad_outcomes(spark, data_dir, settings))


def creative_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ads into families linked by any name they ever shared."""
    return creatives.build_creative_families(read_table(spark, data_dir, "ad_daily"))


def approx_active_ads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate rolling 28-day counts of spending ads and ad sets for each day of the last year."""
    date_range = replace(settings, lookback_days=ACTIVITY_DAYS).scan_range
    return sketches.estimate_rolling_activity(
        read_table(spark, data_dir, "ad_daily"), date_range
    )


def approx_roas_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ROAS quantiles per cohort and week, for comparison with the hit threshold."""
    return sketches.estimate_roas_quantiles(read_ad_weeks(spark, data_dir, settings))


def approx_top_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the creatives with the largest share of all spending ad-days."""
    return sketches.find_frequent_creatives(read_table(spark, data_dir, "ad_daily"))
