"""Pipeline steps that build the conversion dashboard from the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.functions.dates import format_date_label
from launchlens.functions.metrics import display_percent
from launchlens.operators import dashboard
from launchlens.schemas import DAY_KEY
from launchlens.settings import DEFAULTS, WEEK_COUNT, WEEKS, Settings
from launchlens.sources.inputs import read_table


def _read_spending_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return dashboard.spending_days(read_table(spark, data_dir, "ad_daily"), settings)


def _read_cohort_counts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return dashboard.aggregate_cohort_counts(
        _read_spending_days(spark, data_dir, settings)
    )


def daily_roas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute return on ad spend (ROAS) for each ad-day with spend."""
    return _read_spending_days(spark, data_dir, settings).select(*DAY_KEY, "roas")


def cohort_assets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the ads in each cohort."""
    return _read_cohort_counts(spark, data_dir, settings).select(
        "cohort_week", "assets"
    )


def cohort_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum purchases per cohort over ad-days with spend."""
    return _read_cohort_counts(spark, data_dir, settings).select(
        "cohort_week", "purchases"
    )


def converting_ads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count converting ads per cohort and week offset."""
    stack_args = ", ".join(f"{week}, converting_{week}" for week in WEEKS)
    return _read_cohort_counts(spark, data_dir, settings).selectExpr(
        "cohort_week",
        "assets",
        f"stack({WEEK_COUNT}, {stack_args}) AS (week_offset, converting_ads)",
    )


def hit_rate_pct(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the percentage of converting ads per cohort and week, rounded for display."""
    return converting_ads(spark, data_dir, settings).selectExpr(
        "cohort_week",
        "week_offset",
        f"{display_percent('converting_ads', 'assets')} AS rate_pct",
    )


def pivot_week_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dashboard's cohort rows, pivoted to one column per week."""
    return dashboard.format_dashboard(_read_cohort_counts(spark, data_dir, settings))


def dashboard_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dashboard's total row."""
    return dashboard.format_dashboard(
        dashboard.aggregate_total_counts(_read_cohort_counts(spark, data_dir, settings))
    )


def cohorts_newest_first(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cohort weeks in descending order, as shown on the dashboard."""
    cohort_weeks_df = _read_cohort_counts(spark, data_dir, settings).select(
        "cohort_week"
    )
    return cohort_weeks_df.orderBy("cohort_week", ascending=False)


def format_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format each cohort week as a dashboard label and as an ISO date for exports."""
    return _read_cohort_counts(spark, data_dir, settings).selectExpr(
        f"{format_date_label('cohort_week')} AS label",
        "string(cohort_week) AS iso_date",
    )
