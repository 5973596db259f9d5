"""Conversion dashboard: the percentage of each cohort's ads with a purchase in each week.

This view intentionally differs from the ad-week snapshot. It covers all dates, keeps only days
with spend, and requires a single purchase instead of applying the hit thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.dates import format_date_label
from launchlens.functions.metrics import display_percent, ratio, sums
from launchlens.functions.sqltext import to_columns
from launchlens.operators.cohorts import filter_to_launch_window, with_launch
from launchlens.operators.reports import filter_campaigns
from launchlens.schemas import DIMENSIONS
from launchlens.settings import WEEKS, Settings

_COUNT_COLUMNS = ("assets", "purchases", *(f"converting_{week}" for week in WEEKS))


def spending_days(daily_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the days with spend in each ad's first 28, with that day's dimensions and ROAS."""
    spend_df = filter_campaigns(daily_df, settings).filter("spend > 0")
    return filter_to_launch_window(with_launch(spend_df)).selectExpr(
        "ad_id",
        *DIMENSIONS,
        "date_start",
        "impressions",
        "double(spend) AS spend",
        "purchases",
        "double(revenue) AS revenue",
        "first_spend_date",
        "week_offset",
        "cohort_week",
        f"{ratio('revenue', 'spend')} AS roas",
    )


def aggregate_ad_conversions(daily_df: DataFrame) -> DataFrame:
    """Aggregate `spending_days` per ad into total purchases and `converted_<week>` flags."""
    return daily_df.groupBy("ad_id", "cohort_week").agg(
        *to_columns(
            *sums("purchases"),
            *(
                f"sum(IF(week_offset = {week}, coalesce(purchases, 0), 0)) > 0 AS converted_{week}"
                for week in WEEKS
            ),
        )
    )


def aggregate_cohort_counts(daily_df: DataFrame) -> DataFrame:
    """Count each cohort's ads (`assets`), purchases, and converting ads per week."""
    return (
        aggregate_ad_conversions(daily_df)
        .groupBy("cohort_week")
        .agg(
            *to_columns(
                "count(*) AS assets",
                *sums("purchases"),
                *(f"count_if(converted_{week}) AS converting_{week}" for week in WEEKS),
            )
        )
    )


def aggregate_total_counts(counts_df: DataFrame) -> DataFrame:
    """Sum `aggregate_cohort_counts` into one row with a null cohort; empty input gives zeros."""
    return counts_df.selectExpr(
        "CAST(NULL AS DATE) AS cohort_week", *sums(*_COUNT_COLUMNS)
    )


def format_dashboard(counts_df: DataFrame) -> DataFrame:
    """Format counts as the dashboard's display columns. `Hits` is the number of purchases."""
    return counts_df.selectExpr(
        f"coalesce({format_date_label('cohort_week')}, 'Total') AS Date",
        "assets AS Assets",
        "purchases AS Hits",
        *(
            f"{display_percent(f'converting_{week}', 'assets')} AS `Week {week} (+{7 * week})`"
            for week in WEEKS
        ),
    )


def build_conversion_dashboard(daily_df: DataFrame) -> DataFrame:
    """Return cohorts from newest to oldest, then a total row with rates computed over all ads."""
    counts_df = aggregate_cohort_counts(daily_df)
    combined_df = counts_df.unionByName(aggregate_total_counts(counts_df))
    return format_dashboard(combined_df.orderBy(F.desc_nulls_last("cohort_week")))
