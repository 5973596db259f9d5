"""Sensitivity checks showing how launch, purchase and hit definitions affect cohort metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.actions import (
    action_list,
    total_count,
    sum_action_values,
    type_equals,
)
from launchlens.functions.dates import cohort_week_start
from launchlens.functions.metrics import METRIC_OUTPUT_EXPRS, METRICS, is_hit, sums
from launchlens.functions.sqltext import to_columns, literal
from launchlens.operators import cohorts, dashboard
from launchlens.operators.rows import top_n_per_key
from launchlens.runtime import stage
from launchlens.settings import WEEKS, Settings


def find_false_launches(daily: DataFrame, settings: Settings) -> DataFrame:
    """Find ads that appear new because the lookback or campaign filter excludes earlier spend."""
    scanned_day = f"IF({cohorts.cohort_input_predicate(settings)}, date_start, NULL)"
    before_lookback = f"true_launch < {literal(settings.scan_range.first)}"
    return (
        daily.filter("spend > 0")
        .selectExpr("ad_id", "date_start", "spend", f"{scanned_day} AS scanned_day")
        .selectExpr("*", "min(scanned_day) OVER (PARTITION BY ad_id) AS seen_launch")
        .filter("date_start < seen_launch")
        .groupBy("ad_id", "seen_launch")
        .agg(
            *to_columns(
                "min(date_start) AS true_launch",
                "count(*) AS hidden_days",
                *sums("spend"),
            )
        )
        .selectExpr(
            "ad_id",
            f"{cohort_week_start('seen_launch')} AS cohort_week",
            "seen_launch",
            "true_launch",
            f"IF({before_lookback}, 'lookback', 'campaign_name') AS cause",
            "hidden_days",
            "double(spend) AS hidden_spend",
        )
    )


def recount_by_action_type(
    daily: DataFrame, settings: Settings, action_type: str = "purchase"
) -> DataFrame:
    """Compare each cohort's stored metrics with metrics recomputed from a single action type."""
    purchases_expr = total_count(action_list("raw_actions"), type_equals(action_type))
    revenue_expr = sum_action_values(
        action_list("raw_action_values"), type_equals(action_type)
    )
    # Sum the action lists first so that two numeric columns are shuffled instead of the JSON.
    recomputed = daily.selectExpr(
        "*",
        f"{purchases_expr} AS single_purchases",
        f"{revenue_expr} AS single_revenue",
    )
    metric_sums = sums("purchases", "revenue", "single_purchases", "single_revenue")
    single_hit_expr = is_hit(
        settings, purchases="single_purchases", revenue="single_revenue"
    )
    weeks = (
        cohorts.window_days(recomputed)
        .groupBy("ad_id", "cohort_week", "week_offset")
        .agg(*to_columns(*sums("spend"), *metric_sums))
        .selectExpr(
            "*", f"{is_hit(settings)} AS hit", f"{single_hit_expr} AS single_hit"
        )
    )
    ads = weeks.groupBy("ad_id", "cohort_week").agg(
        *to_columns(
            *metric_sums, "bool_or(hit) AS hit", "bool_or(single_hit) AS single_hit"
        )
    )
    return ads.groupBy("cohort_week").agg(
        *to_columns(
            "count(*) AS total_ads",
            "sum(purchases) AS purchases",
            "double(sum(revenue)) AS revenue",
            "count_if(hit) AS hit_ads",
            "sum(single_purchases) AS single_purchases",
            "double(sum(single_revenue)) AS single_revenue",
            "count_if(single_hit) AS single_hit_ads",
        )
    )


def compare_snapshot_to_dashboard(daily: DataFrame, settings: Settings) -> DataFrame:
    """Compare each cohort's metrics under the snapshot and conversion dashboard definitions."""
    snapshot_ads = cohorts.aggregate_ad_outcomes(
        cohorts.ad_weeks(daily, settings)
    ).selectExpr("ad_id", "cohort_week", "purchases AS core_purchases", "hit")
    dashboard_ads = dashboard.aggregate_ad_conversions(
        dashboard.spending_days(daily, settings)
    ).selectExpr(
        "ad_id",
        "cohort_week",
        "purchases AS dashboard_purchases",
        f"{' OR '.join(f'converted_{week}' for week in WEEKS)} AS converted",
    )
    return (
        snapshot_ads.join(dashboard_ads, ["ad_id", "cohort_week"], "full")
        .groupBy("cohort_week")
        .agg(
            *to_columns(
                "count(hit) AS core_ads",
                "count(converted) AS dashboard_ads",
                "count(hit, converted) AS shared_ads",
                *sums("core_purchases", "dashboard_purchases"),
                "count_if(hit = 1) AS threshold_hit_ads",
                "count_if(converted) AS converting_ads",
            )
        )
    )


def stratified_sample(ads: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Sample hits and misses per cohort for manual review, weighted to represent all ads.

    Ads are ranked by a hash of `ad_id`, so the sample is deterministic.
    """
    stratum_columns = ["cohort_week", "hit"]
    population = stage(ads.select("ad_id", *stratum_columns, *METRICS), "population")
    stratum_sizes = population.groupBy(*stratum_columns).agg(
        *to_columns("count(*) AS stratum_ads")
    )
    return (
        top_n_per_key(population, stratum_columns, "sha2(ad_id, 256)", per_stratum)
        .join(stratum_sizes, stratum_columns)
        .selectExpr(
            "ad_id",
            *stratum_columns,
            "stratum_ads",
            f"stratum_ads / least(stratum_ads, {literal(per_stratum)}) AS weight",
            *METRIC_OUTPUT_EXPRS,
        )
    )
