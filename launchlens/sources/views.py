"""Base views over the input tables, shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.operators import cohorts, reports
from launchlens.settings import Settings
from launchlens.sources.inputs import read_table


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_insights` and convert it to report rows."""
    return reports.raw_insights_to_reports(read_table(spark, data_dir, "raw_insights"))


def read_scanned_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the `ad_daily` rows used to build cohorts."""
    return cohorts.filter_cohort_input(
        read_table(spark, data_dir, "ad_daily", settings.scan_range), settings
    )


def read_window_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the daily rows within each ad's 28-day launch window."""
    return cohorts.window_days(read_scanned_days(spark, data_dir, settings))


def read_ad_weeks(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build ad-weeks from `ad_daily`, keeping monetary values as exact decimals."""
    return cohorts.build_ad_weeks(
        read_scanned_days(spark, data_dir, settings), settings
    )


def read_ad_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return one row per launched ad with its four-week totals and hit flag."""
    return cohorts.aggregate_ad_outcomes(read_ad_weeks(spark, data_dir, settings))
