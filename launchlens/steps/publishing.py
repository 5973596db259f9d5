"""Pipeline steps that store, sort and export results. Writes go to the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.functions.sqltext import to_columns
from launchlens.operators import reports, rows, serving
from launchlens.operators.queries import cohort_ad_week
from launchlens.plans.loads import BACKFILL_WINDOW_DAYS, window_bounds
from launchlens.plans.queries import BACKFILL_DAYS
from launchlens.runtime import new_scratch_path
from launchlens.schemas import (
    AD_WEEKS,
    COHORT_INPUT_COLUMNS,
    DATE_ORDER,
    HISTORY_ORDER,
    WEEK_KEY,
)
from launchlens.settings import DEFAULTS, Settings
from launchlens.sources import exports
from launchlens.sources.inputs import read_table
from launchlens.sources.views import read_reports, read_scanned_days
from launchlens.sources.warehouse import Warehouse


def _read_served_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot_df = read_table(spark, data_dir, "ad_week_snapshots")
    return serving.select_weeks(snapshot_df, serving.ReadFilter())


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a scratch warehouse from the stored tables and return each table's initial row count."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.create_tables()
    return warehouse.row_counts()


def backfill_windows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    window_days: int = BACKFILL_WINDOW_DAYS,
) -> DataFrame:
    """Count the raw rows in each window of a one-year backfill, without loading them."""
    date_range = settings.past_days(BACKFILL_DAYS)
    pending_df = reports.filter_by_date(
        reports.filter_campaigns(read_reports(spark, data_dir), settings), date_range
    )
    row_dates_df = pending_df.selectExpr(
        "row_id", "try_cast(date_start AS DATE) AS date_start"
    )
    return (
        rows.union_by_name(rows.build_date_spine(spark, date_range), row_dates_df)
        .groupBy(*to_columns(*window_bounds("date_start", date_range, window_days)))
        .agg(*to_columns("count(DISTINCT row_id) AS fetched_rows"))
    )


def upsert_ad_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert recomputed ad-weeks and return the snapshot, skipping validation and export."""
    snapshot_table = Warehouse.scratch(spark, data_dir).ad_weeks
    snapshot_table.upsert(cohort_ad_week(spark, data_dir, settings))
    return snapshot_table.read()


def null_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored snapshot with NaN and infinite values replaced by null."""
    return rows.null_non_finite(read_table(spark, data_dir, "ad_week_snapshots"))


def sort_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sort the cohort input rows by date."""
    return (
        read_scanned_days(spark, data_dir, settings)
        .select(*COHORT_INPUT_COLUMNS)
        .orderBy(*DATE_ORDER)
    )


def sort_ad_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sort ad-weeks by cohort, ad and week for export."""
    return cohort_ad_week(spark, data_dir, settings).orderBy(*HISTORY_ORDER)


def sort_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full snapshot by cohort, week and ad for serving."""
    return _read_served_weeks(spark, data_dir).orderBy(*WEEK_KEY)


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full snapshot. Use `serving.fetch_page` to fetch a single page."""
    return serving.paginate(_read_served_weeks(spark, data_dir))


def sink_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export recomputed ad-weeks to CSV and read them back."""
    path = new_scratch_path(spark, "ad-weeks")
    exports.write_csv(cohort_ad_week(spark, data_dir, settings), path, HISTORY_ORDER)
    return exports.read_csv(spark, path, AD_WEEKS)


def sink_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full snapshot to JSON and read it back."""
    path = new_scratch_path(spark, "snapshot")
    exports.write_json(read_table(spark, data_dir, "ad_week_snapshots"), path, WEEK_KEY)
    return exports.read_records(spark, path, AD_WEEKS)
