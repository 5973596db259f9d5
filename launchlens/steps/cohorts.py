"""Intermediate steps in building ad-weeks from the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.functions.metrics import METRIC_OUTPUT_EXPRS
from launchlens.functions.sqltext import literal
from launchlens.operators import cohorts, reports
from launchlens.operators.serving import SERVED_COLUMNS
from launchlens.schemas import (
    LAUNCH_DIMENSIONS,
    COHORT_INPUT_COLUMNS,
    DAY_KEY,
    INPUT_TABLES,
    WEEK_KEY,
)
from launchlens.settings import DEFAULTS, WEEK_COUNT, Settings
from launchlens.sources.inputs import read_table
from launchlens.sources.views import read_ad_weeks, read_scanned_days, read_window_days
from launchlens.sources.warehouse import Warehouse


def _read_launched_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    with_launch_df = cohorts.with_launch(read_scanned_days(spark, data_dir, settings))
    return with_launch_df.filter("first_spend_date IS NOT NULL")


def scan_table(spark: SparkSession, data_dir: str, name: str = "ad_daily") -> DataFrame:
    """Read an input table or a warehouse table from `data_dir` without transforming it."""
    if name in INPUT_TABLES:
        return read_table(spark, data_dir, name)
    return Warehouse(spark, data_dir).read(name)


def lookback_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lookback window's bounds and the row counts before, within and after it."""
    since = literal(settings.scan_range.first)
    until = literal(settings.scan_range.last)
    return read_table(spark, data_dir, "ad_daily").selectExpr(
        f"{since} AS since_date",
        f"{until} AS until_date",
        f"count_if(date_start < {since}) AS rows_before",
        f"count_if({settings.scan_range.covers('date_start')}) AS rows_inside",
        f"count_if(date_start > {until}) AS rows_after",
    )


def filter_date_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily rows within the lookback window."""
    daily_df = read_table(spark, data_dir, "ad_daily")
    return daily_df.filter(settings.scan_range.covers("date_start")).select(
        *COHORT_INPUT_COLUMNS
    )


def filter_name_contains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily rows that match the campaign name filter."""
    daily_df = read_table(spark, data_dir, "ad_daily")
    return reports.filter_campaigns(daily_df, settings).select(*COHORT_INPUT_COLUMNS)


def scan_ad_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohort input: daily rows that pass both the date and campaign filters."""
    return read_scanned_days(spark, data_dir, settings).select(*COHORT_INPUT_COLUMNS)


def filter_positive_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohort input rows with positive spend, which are the candidate launch dates."""
    return scan_ad_daily(spark, data_dir, settings).filter("spend > 0")


def first_spend_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's launch date."""
    launches_df = cohorts.launches(read_scanned_days(spark, data_dir, settings))
    return launches_df.select("ad_id", "first_spend_date")


def cohort_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's cohort week."""
    launches_df = cohorts.launches(read_scanned_days(spark, data_dir, settings))
    return launches_df.select("ad_id", "cohort_week")


def join_launch_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohort input rows for launched ads, with each ad's launch date added."""
    return _read_launched_days(spark, data_dir, settings).select(
        *COHORT_INPUT_COLUMNS, "first_spend_date"
    )


def days_since_launch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days since launch for each daily row; values are negative before launch."""
    return _read_launched_days(spark, data_dir, settings).select(*DAY_KEY, "age_days")


def week_offset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each daily row's week number relative to launch, including untracked weeks."""
    return _read_launched_days(spark, data_dir, settings).select(
        *DAY_KEY, "week_offset"
    )


def filter_week_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily rows within the tracked weeks."""
    return week_offset(spark, data_dir, settings).filter(
        f"week_offset BETWEEN 1 AND {WEEK_COUNT}"
    )


def filter_launch_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily metrics within each ad's 28-day launch window, before aggregation."""
    return read_window_days(spark, data_dir, settings).selectExpr(
        *DAY_KEY, "age_days", *METRIC_OUTPUT_EXPRS
    )


def ad_week_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the metric totals for each ad-week."""
    return read_ad_weeks(spark, data_dir, settings).selectExpr(
        *WEEK_KEY, *METRIC_OUTPUT_EXPRS
    )


def weekly_roas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ROAS (return on ad spend) for each ad-week."""
    return read_ad_weeks(spark, data_dir, settings).select(*WEEK_KEY, "roas")


def hit_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad-week's hit flag with the purchases and ROAS that determine it."""
    ad_weeks_df = read_ad_weeks(spark, data_dir, settings)
    return ad_weeks_df.select(*WEEK_KEY, "purchases", "roas", "hit_bucket")


def sticky_hit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weekly and cumulative hit flags for each ad-week."""
    return read_ad_weeks(spark, data_dir, settings).select(
        *WEEK_KEY, "hit_bucket", "hit_cum"
    )


def join_launch_dims(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad-week's dimensions (names and parent IDs) as of the launch date."""
    return read_ad_weeks(spark, data_dir, settings).select(
        *WEEK_KEY, *LAUNCH_DIMENSIONS.values()
    )


def project_outputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the ad-weeks and select the columns served to snapshot consumers."""
    snapshot_df = cohorts.to_snapshot(read_ad_weeks(spark, data_dir, settings))
    return snapshot_df.select(*SERVED_COLUMNS)
