"""Time-series spend reports built from the full daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.metrics import (
    METRIC_OUTPUT_EXPRS,
    METRICS,
    cast_to_doubles,
    ratio,
    roas,
    sums,
)
from launchlens.functions.sqltext import to_columns, literal


def compute_rolling_campaign_roas(daily: DataFrame) -> DataFrame:
    """Compute each campaign's daily and rolling seven-day metrics, zero-filling date gaps.

    Ads are pre-aggregated, so each window partition has one row per day for any campaign size.
    """
    campaign_window = "PARTITION BY campaign_id ORDER BY date_start"
    window_7d = f"OVER ({campaign_window} ROWS 6 PRECEDING)"
    roas_7d = roas("revenue_7d", "spend_7d")
    return (
        daily.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id", "date_start")
        .agg(*to_columns(*sums("spend", "revenue")))
        .selectExpr(
            "*",
            f"datediff(lead(date_start) OVER ({campaign_window}), date_start) AS days_to_next",
        )
        .selectExpr(
            "*", "explode(sequence(0, coalesce(days_to_next, 1) - 1)) AS days_on"
        )
        .selectExpr(
            "campaign_id",
            "date_add(date_start, days_on) AS date_start",
            "IF(days_on = 0, spend, 0) AS spend",
            "IF(days_on = 0, revenue, 0) AS revenue",
        )
        .selectExpr(
            "*",
            f"sum(spend) {window_7d} AS spend_7d",
            f"sum(revenue) {window_7d} AS revenue_7d",
        )
        .selectExpr(
            "campaign_id",
            "date_start",
            *cast_to_doubles("spend", "revenue", "spend_7d", "revenue_7d"),
            f"{roas_7d} AS roas_7d",
            f"lag({roas_7d}, 7) OVER ({campaign_window}) AS previous_roas_7d",
        )
    )


def find_spend_flights(daily: DataFrame) -> DataFrame:
    """Group each ad's consecutive spending days into flights, with the gap before each flight."""
    ad_window = "OVER (PARTITION BY ad_id ORDER BY date_start)"
    return (
        daily.filter("spend > 0")
        .selectExpr(
            "*", f"datediff(date_start, lag(date_start) {ad_window}) - 1 AS pause"
        )
        .selectExpr("*", f"int(1 + count_if(pause > 0) {ad_window}) AS flight_no")
        .groupBy("ad_id", "flight_no")
        .agg(
            *to_columns(
                "min(date_start) AS first_day",
                "max(date_start) AS last_day",
                *sums(*METRICS),
                "max(nullif(pause, 0)) AS pause_days",
            )
        )
        .selectExpr(
            "ad_id",
            "flight_no",
            "first_day",
            "last_day",
            *METRIC_OUTPUT_EXPRS,
            "pause_days",
        )
    )


def detect_spend_spikes(
    daily: DataFrame, lookback_days: int = 14, min_history: int = 5, factor: int = 3
) -> DataFrame:
    """Find days when an ad's spend exceeds `factor` times its median over recent spending days."""
    lookback_window = f"""OVER (PARTITION BY ad_id ORDER BY unix_date(date_start)
                       RANGE BETWEEN {literal(lookback_days)} PRECEDING AND 1 PRECEDING)"""
    # Use twice the median (the sum of the two middle values) to keep the comparison exact.
    twice_median = """get(history, int((size(history) - 1) div 2))
                      + get(history, int(size(history) div 2))"""
    return (
        daily.filter("spend > 0")
        .selectExpr(
            "*", f"sort_array(collect_list(spend) {lookback_window}) AS history"
        )
        .selectExpr(
            "*", "size(history) AS history_days", f"{twice_median} AS twice_median"
        )
        .filter(f"history_days >= {literal(min_history)}")
        .filter(f"2 * spend > {literal(factor)} * twice_median")
        .selectExpr(
            "ad_id",
            "date_start",
            "campaign_id",
            "double(spend) AS spend",
            "history_days",
            "double(twice_median) / 2 AS median_spend",
            f"{ratio('2 * spend', 'twice_median')} AS spike_ratio",
        )
    )
