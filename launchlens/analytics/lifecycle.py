"""Ad lifecycle reports: payback, fatigue, peer comparison, stop rules and post-window performance.

`tracked_days` is the output of `cohorts.window_days`, which is already partitioned by ad.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.metrics import (
    METRICS,
    cast_to_doubles,
    finite,
    hits_in_any_week,
    ratio,
    roas,
    sums,
)
from launchlens.functions.sqltext import array_literal, to_columns, literal
from launchlens.operators.cohorts import window_days
from launchlens.operators.rows import join_totals, union_by_name
from launchlens.settings import WINDOW_DAYS, Settings

SPEND_LIMITS = (25, 50, 100, 200, 400)

_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY ad_id ORDER BY age_days ROWS UNBOUNDED PRECEDING)"
)


def compute_payback(tracked_days: DataFrame) -> DataFrame:
    """Find the first day each ad's cumulative revenue covers its spend, and its peak shortfall."""
    payback_day = "min(age_days) FILTER (WHERE balance >= 0)"
    last_shortfall_day = "max(age_days) FILTER (WHERE balance < 0)"
    return (
        tracked_days.selectExpr(
            "*", f"sum(revenue - spend) {_CUMULATIVE_WINDOW} AS balance"
        )
        .groupBy("ad_id", "first_spend_date")
        .agg(
            *to_columns(
                f"{payback_day} AS payback_day",
                f"coalesce({last_shortfall_day} > {payback_day}, false) AS lost_again",
                "double(greatest(-min(balance), 0)) AS max_shortfall",
                "double(sum(revenue - spend)) AS net_return",
            )
        )
    )


def compute_roas_curves(tracked_days: DataFrame, run_date: date) -> DataFrame:
    """Compute each cohort's cumulative spend, revenue and ROAS for every day since launch.

    Each curve ends at the last day completed by the cohort's most recently launched ad, so every
    point includes all ads and cohorts can be compared at the same age.
    """
    cohort_window = "OVER (PARTITION BY cohort_week ORDER BY age_days)"
    completed_days = f"datediff({literal(run_date)}, max(last_launch) OVER (PARTITION BY cohort_week))"
    totals_by_age = tracked_days.groupBy("cohort_week", "age_days").agg(
        *to_columns("max(first_spend_date) AS last_launch", *sums("spend", "revenue"))
    )
    return (
        totals_by_age.selectExpr(
            "cohort_week",
            f"sequence(age_days, lead(age_days, 1, {WINDOW_DAYS}) {cohort_window} - 1) AS until_next",
            f"{completed_days} AS completed_days",
            f"sum(spend) {cohort_window} AS spend",
            f"sum(revenue) {cohort_window} AS revenue",
        )
        .selectExpr("*", "explode(until_next) AS age_days")
        .filter("age_days < completed_days")
        .selectExpr(
            "cohort_week",
            "age_days",
            *cast_to_doubles("spend", "revenue"),
            f"{roas()} AS roas",
        )
    )


def fit_ctr_trends(tracked_days: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit a least-squares regression of click-through rate on days since launch for each ad."""
    return (
        tracked_days.filter(
            f"spend > 0 AND impressions > 0 AND {finite('ctr')} IS NOT NULL"
        )
        .groupBy("ad_id")
        .agg(
            *to_columns(
                "int(count(*)) AS point_count",
                "avg(ctr) AS mean_ctr",
                "regr_slope(ctr, age_days) AS slope",
                "regr_intercept(ctr, age_days) AS intercept",
            )
        )
        .filter(f"point_count >= {literal(min_points)}")
    )


def evaluate_stop_rules(
    tracked_days: DataFrame, settings: Settings, limits: Sequence[int] = SPEND_LIMITS
) -> DataFrame:
    """For each spend limit, backtest stopping ads that reach it without a purchase."""

    def stop_rule_expr(limit: int) -> str:
        """Build a struct of spend and revenue after an ad stops; both are null if it never does."""
        stop_filter = f"FILTER (WHERE running_spend >= {literal(limit)} AND running_purchases <= 0)"
        return f"""struct({literal(limit)} AS spend_limit,
                          sum(spend) - min_by(running_spend, age_days) {stop_filter} AS saved,
                          sum(revenue) - min_by(running_revenue, age_days) {stop_filter} AS lost)"""

    rules_expr = f"array({', '.join(map(stop_rule_expr, limits))}) AS rules"
    ads = (
        tracked_days.selectExpr(
            "*",
            *(
                f"sum({name}) {_CUMULATIVE_WINDOW} AS running_{name}"
                for name in METRICS
            ),
        )
        .groupBy("ad_id")
        .agg(*to_columns(f"{hits_in_any_week(settings)} AS hit", rules_expr))
        .selectExpr("ad_id", "hit", "inline(rules)")
    )
    all_limits = tracked_days.sparkSession.sql(
        f"SELECT explode({array_literal(limits)}) AS spend_limit"
    )
    return (
        union_by_name(all_limits, ads)
        .groupBy("spend_limit")
        .agg(
            *to_columns(
                "count(ad_id) AS total_ads",
                "count(saved) AS stopped_ads",
                "count(saved) FILTER (WHERE hit) AS stopped_hits",
                "double(coalesce(sum(saved), 0)) AS saved_spend",
                "double(coalesce(sum(lost), 0)) AS lost_revenue",
            )
        )
    )


def compute_post_window_metrics(
    ads: DataFrame, daily: DataFrame, settings: Settings
) -> DataFrame:
    """Compute post-window spend and ROAS for hits and misses, regardless of campaign name."""
    daily_metrics = daily.filter(settings.scan_range.covers("date_start")).selectExpr(
        "ad_id AS later_ad",
        "date_start",
        *(f"{name} AS later_{name}" for name in METRICS),
    )
    join_condition = (
        f"ad_id = later_ad AND datediff(date_start, first_spend_date) >= {WINDOW_DAYS}"
    )
    sum_exprs = sums("later_spend", "later_purchases", "later_revenue")
    return (
        ads.join(daily_metrics, F.expr(join_condition), "left")
        .groupBy("ad_id", "cohort_week", "hit")
        .agg(*to_columns("bool_or(later_spend > 0) AS survived", *sum_exprs))
        .groupBy("cohort_week", "hit")
        .agg(
            *to_columns(
                "count(*) AS total_ads",
                "count_if(survived) AS surviving_ads",
                *sum_exprs,
            )
        )
        .selectExpr(
            "cohort_week",
            "hit",
            "total_ads",
            "surviving_ads",
            "double(later_spend) AS later_spend",
            "later_purchases",
            "double(later_revenue) AS later_revenue",
            f"{roas('later_revenue', 'later_spend')} AS later_roas",
        )
    )


def _aggregate_campaign_weeks(daily: DataFrame) -> DataFrame:
    """Aggregate campaign spend, revenue and distinct spending ads over rolling seven-day windows.

    Each date falls in seven windows, keyed by `week_start`. A spending day `gap` days after the
    ad's previous one is its first in only the last `gap` of those windows. This turns distinct
    counts into sums and avoids a self-join on ads.
    """
    spend_date = "IF(spend > 0, date_start, NULL)"
    preceding_window = """OVER (PARTITION BY ad_id, campaign_id ORDER BY date_start
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    gap = f"least(datediff(date_start, max({spend_date}) {preceding_window}), 7)"
    return (
        daily.filter("campaign_id IS NOT NULL")
        .selectExpr("*", f"IF(spend > 0, {gap}, 0) AS gap")
        .groupBy("campaign_id", "date_start", "gap")
        .agg(*to_columns("count(*) AS ads", *sums("spend", "revenue")))
        .selectExpr("*", "explode(sequence(0, 6)) AS days_in")
        .groupBy(
            *to_columns("campaign_id", "date_sub(date_start, days_in) AS week_start")
        )
        .agg(
            *to_columns(
                "sum(IF(days_in < gap, ads, 0)) AS all_ads",
                "sum(spend) AS all_spend",
                "sum(revenue) AS all_revenue",
            )
        )
    )


def compare_first_week_to_peers(daily: DataFrame) -> DataFrame:
    """Compare each ad's first week with the other ads in its campaign over the same seven days."""
    campaign_totals = _aggregate_campaign_weeks(daily).withColumnRenamed(
        "week_start", "first_spend_date"
    )
    ad_totals = (
        window_days(daily.selectExpr("*", "campaign_id AS day_campaign_id"))
        .filter("week_offset = 1")
        .groupBy("ad_id", "campaign_id", "first_spend_date")
        .agg(
            *to_columns(
                f"{roas('sum(revenue)', 'sum(spend)')} AS roas",
                "sum(IF(day_campaign_id = campaign_id, spend, 0)) AS own_spend",
                "sum(IF(day_campaign_id = campaign_id, revenue, 0)) AS own_revenue",
            )
        )
    )
    peer_spend = "coalesce(all_spend - own_spend, 0)"
    peer_revenue = "coalesce(all_revenue - own_revenue, 0)"
    return join_totals(
        ad_totals, campaign_totals, ["campaign_id", "first_spend_date"]
    ).selectExpr(
        "ad_id",
        "campaign_id",
        "first_spend_date",
        "roas",
        "coalesce(all_ads - 1, 0) AS peer_ads",
        f"double({peer_spend}) AS peer_spend",
        f"double({peer_revenue}) AS peer_revenue",
        f"{ratio(peer_revenue, peer_spend)} AS peer_roas",
    )
