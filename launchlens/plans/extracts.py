"""Jobs that export files for users and downstream systems without modifying any table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from launchlens.operators import audits, cohorts, dashboard, serving
from launchlens.runtime import cached
from launchlens.schemas import COHORT_INPUT_COLUMNS, DATE_ORDER, HISTORY_ORDER, WEEK_KEY
from launchlens.settings import DateRange, Settings
from launchlens.sources.exports import (
    read_csv,
    read_manifest,
    read_records,
    write_csv,
    write_json,
)


def audit_period(
    raw_reports: DataFrame, period: DateRange, path: str, settings: Settings
) -> DataFrame:
    """Build ad-weeks from the raw reports in `period` for manual reconciliation with stored data.

    Writes the input to `<path>/days` and the result to `<path>/ad_weeks`, and returns the result.
    """
    with cached(audits.build_audit_days(raw_reports, period, settings)) as ad_days:
        ad_weeks = cohorts.to_snapshot(cohorts.build_ad_weeks(ad_days, settings))
        write_csv(ad_days, f"{path}/days", DATE_ORDER)
        write_csv(ad_weeks, f"{path}/ad_weeks", HISTORY_ORDER)
    return read_csv(raw_reports.sparkSession, f"{path}/ad_weeks", ad_weeks.schema)


def export_frame_weeks(
    audit_rows: DataFrame, frame_id: int, path: str, settings: Settings
) -> DataFrame:
    """Export one audit frame's ad-weeks as CSV; an invalid date raises before any write."""
    ad_weeks = audits.build_frame_weeks_strict(audit_rows, frame_id, settings)
    write_csv(ad_weeks, path, HISTORY_ORDER)
    return read_csv(audit_rows.sparkSession, path, ad_weeks.schema)


def export_launch_days(daily: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Export each ad's days with spend since launch as CSV, and read the export back."""
    ad_days = dashboard.spending_days(daily, settings)
    write_csv(ad_days, path)
    return read_csv(daily.sparkSession, path, ad_days.schema)


def export_cohort_input(daily: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Export the cohort build's input as CSV in date order, and read the export back."""
    ad_days = cohorts.filter_cohort_input(daily, settings).select(*COHORT_INPUT_COLUMNS)
    write_csv(ad_days, path, DATE_ORDER)
    return read_csv(daily.sparkSession, path, ad_days.schema)


def export_snapshot(
    snapshot: DataFrame,
    read_filter: serving.ReadFilter,
    path: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Export the filtered snapshot as JSON records with a manifest.

    Returns the records read back from the export, with the manifest's count as `manifest_count`.
    """
    spark = snapshot.sparkSession
    ad_weeks = serving.select_weeks(snapshot, read_filter)
    write_json(ad_weeks, path, WEEK_KEY, generated_at)
    return read_records(spark, path, ad_weeks.schema).selectExpr(
        "*", f"bigint({read_manifest(spark, path).count}) AS manifest_count"
    )
