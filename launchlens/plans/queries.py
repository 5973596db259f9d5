"""Entry points that run the batch jobs against a scratch warehouse.

Each runs a job against a new warehouse in the cluster's shared directory, seeded from the input
tables in `data_dir`, and returns the job's output. The input tables are never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from launchlens.functions.metrics import METRICS
from launchlens.functions.sqltext import any_column_differs
from launchlens.operators import reports
from launchlens.operators.rows import upsert_rows
from launchlens.operators.serving import ReadFilter
from launchlens.plans import extracts, loads, snapshots
from launchlens.runtime import cached, new_scratch_path
from launchlens.schemas import COHORT_INPUT_COLUMNS, DAY_KEY, FACT_COLUMNS
from launchlens.settings import DEFAULTS, DateRange, Settings
from launchlens.sources.inputs import read_table
from launchlens.sources.views import read_reports
from launchlens.sources.warehouse import Warehouse

BACKFILL_DAYS = 365
AUDIT_PERIOD = DateRange(date(2024, 10, 28), date(2024, 11, 8))
EXPORTED_READ = ReadFilter("2024-06-03", "2025-10-27", campaign="testing", ad="")


def ingest_insight_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load complete pulls into the daily table, and return that table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loads.load_pages(warehouse, read_table(spark, data_dir, "insight_pages"), settings)
    return warehouse.ad_daily.read().select(*FACT_COLUMNS)


def daily_increment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load yesterday's reports into the daily table, and return that table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loads.load_recent(warehouse, read_reports(spark, data_dir), settings)
    return warehouse.ad_daily.read().select(*FACT_COLUMNS)


def upsert_ad_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the raw reports from all loads into the daily table, and return that table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loads.load_reports(warehouse, read_reports(spark, data_dir), settings)
    return warehouse.ad_daily.read().select(*FACT_COLUMNS)


def restate_late_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rolling_days: int = loads.ROLLING_DAYS,
) -> DataFrame:
    """Reload the last `rolling_days` and return the daily table, flagging restated rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    old_metrics = warehouse.ad_daily.read(settings.past_days(rolling_days)).selectExpr(
        *DAY_KEY, f"struct({', '.join(METRICS)}) AS old"
    )
    loads.load_recent(warehouse, read_reports(spark, data_dir), settings, rolling_days)
    joined = (
        warehouse.ad_daily.read().alias("new").join(old_metrics, list(DAY_KEY), "left")
    )
    return joined.selectExpr(
        *FACT_COLUMNS,
        f"old IS NOT NULL AND {any_column_differs('new', 'old', METRICS)} AS restated",
    )


def backfill_ad_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill a year of history into the daily table and return statistics per 30-day window."""
    warehouse = Warehouse.scratch(spark, data_dir)
    date_range = settings.past_days(BACKFILL_DAYS)
    return loads.backfill(
        warehouse, read_reports(spark, data_dir), date_range, settings
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw reports that fail validation, with the rejection reason and invalid value."""
    quarantine = Warehouse.scratch(spark).rejected_rows
    quarantine.insert_new(
        reports.rejected(reports.validate_reports(read_reports(spark, data_dir)))
    )
    return quarantine.read().selectExpr(
        "source_id AS row_id", "load_id", "reason", "bad_value"
    )


def refresh_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild, validate, export and upsert the trailing year's ad-weeks; return the snapshot."""
    warehouse = Warehouse.scratch(spark, data_dir)
    snapshots.refresh(warehouse, settings)
    return warehouse.ad_weeks.read()


def daily_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load yesterday's reports, then refresh the snapshot from them; return the snapshot."""
    warehouse = Warehouse.scratch(spark, data_dir)
    snapshots.run_daily(warehouse, read_reports(spark, data_dir), settings)
    return warehouse.ad_weeks.read()


def rebuild_changed_ads(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rolling_days: int = loads.ROLLING_DAYS,
) -> DataFrame:
    """Rebuild only the ads affected by a rolling reload, and return the snapshot."""
    warehouse = Warehouse.scratch(spark, data_dir)
    date_range = settings.past_days(rolling_days)
    facts = reports.build_campaign_facts(
        read_reports(spark, data_dir), settings, date_range
    )
    with cached(
        reports.get_latest_facts(facts).select(*COHORT_INPUT_COLUMNS)
    ) as updates:
        daily = upsert_rows(
            warehouse.ad_daily.read().select(*COHORT_INPUT_COLUMNS), updates, DAY_KEY
        )
        snapshots.rebuild_ads(warehouse.ad_weeks, daily, updates, settings)
    return warehouse.ad_weeks.read()


def cohort_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite and return the table of each cohort's cumulative hit percentage by week."""
    warehouse = Warehouse.scratch(spark, data_dir)
    snapshots.publish_grid(warehouse, settings)
    return warehouse.cohort_grid.read().drop("campaign_id", "campaign_name")


def audit_ad_week(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: DateRange = AUDIT_PERIOD,
) -> DataFrame:
    """Rebuild a period's ad-weeks from leniently parsed reports; write input and output as CSV."""
    path = new_scratch_path(spark, "audit")
    return extracts.audit_period(read_reports(spark, data_dir), period, path, settings)


def launch_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export days with spend in each ad's first 28 days, with launch date, week, cohort and ROAS."""
    daily = read_table(spark, data_dir, "ad_daily")
    return extracts.export_launch_days(
        daily, new_scratch_path(spark, "launch-days"), settings
    )


def export_daily_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the cohort build's daily input as date-ordered CSV that round-trips losslessly."""
    daily = read_table(spark, data_dir, "ad_daily")
    return extracts.export_cohort_input(
        daily, new_scratch_path(spark, "cohort-input"), settings
    )


def export_ad_weeks(
    spark: SparkSession, data_dir: str, wanted: ReadFilter = EXPORTED_READ
) -> DataFrame:
    """Export the filtered snapshot as JSON records with a manifest of row count and timestamp."""
    snapshot = read_table(spark, data_dir, "ad_week_snapshots")
    return extracts.export_snapshot(
        snapshot, wanted, new_scratch_path(spark, "ad-weeks")
    )
