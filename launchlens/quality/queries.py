"""Named, read-only data quality queries over the input tables in `data_dir`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from launchlens.operators import reports
from launchlens.quality import definitions, landing, revisions, stored
from launchlens.settings import DEFAULTS, Settings
from launchlens.sources.inputs import read_table
from launchlens.sources.views import (
    read_ad_outcomes,
    read_ad_weeks,
    read_reports,
    read_scanned_days,
)

COVERAGE_DAYS = 365
HISTORY_WEEKS = 4


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed, skipped, rejected and sent rows for each load."""
    return landing.count_load_outcomes(
        read_table(spark, data_dir, "raw_insights"),
        read_table(spark, data_dir, "load_runs"),
    )


def triage_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify quarantined ad-days as recovered by a later report or needing a refetch."""
    campaign_reports = reports.filter_campaigns(read_reports(spark, data_dir), settings)
    return landing.classify_reject_outcomes(
        campaign_reports, read_table(spark, data_dir, "ad_daily")
    )


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text field per load to detect malformed source data."""
    return landing.profile_fields(read_table(spark, data_dir, "raw_insights"))


def load_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare requested, landed and stored data by date to find gaps to backfill."""
    return landing.compute_daily_coverage(
        read_table(spark, data_dir, "raw_insights"),
        read_table(spark, data_dir, "ad_daily"),
        read_table(spark, data_dir, "load_runs"),
        settings.past_days(COVERAGE_DAYS),
    )


def conversion_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure purchase completeness by reporting lag to size the rolling reload window."""
    return landing.compute_completeness_by_lag(
        reports.to_facts(read_reports(spark, data_dir), settings)
    )


def reconcile_stored_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stored ad-days whose purchases or revenue do not match their raw action lists."""
    return stored.find_action_list_mismatches(
        read_table(spark, data_dir, "ad_daily"), settings
    )


def check_ad_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count violations of each ad-week validation rule in the stored snapshot."""
    return stored.count_snapshot_violations(
        read_table(spark, data_dir, "ad_week_snapshots"), settings
    )


def snapshot_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the differences between the stored snapshot and a fresh rebuild."""
    snapshot = read_table(spark, data_dir, "ad_week_snapshots")
    return stored.diff_snapshot(
        snapshot, read_ad_weeks(spark, data_dir, settings), settings
    )


def upsert_change_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the inserts, updates and metric deltas from upserting all landed loads."""
    facts = reports.build_campaign_facts(read_reports(spark, data_dir), settings)
    return revisions.find_pending_changes(
        facts, read_table(spark, data_dir, "ad_daily")
    )


def launch_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ads whose launch date or cohort changes once late and corrected reports are merged."""
    facts = reports.build_campaign_facts(
        read_reports(spark, data_dir), settings, settings.scan_range
    )
    return revisions.find_launch_shifts(
        facts, read_table(spark, data_dir, "ad_daily"), settings
    )


def cohort_grid_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the cohort grid as of the end of the run date and three prior weekly cutoffs."""
    cutoffs = [
        settings.run_date + timedelta(days=1, weeks=-n) for n in range(HISTORY_WEEKS)
    ]
    facts = reports.to_facts(read_reports(spark, data_dir), settings)
    return revisions.build_grid_history(
        facts, read_table(spark, data_dir, "ad_daily"), cutoffs, settings
    )


def false_launches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ads that appear new only because a filter excludes their earlier spend."""
    return definitions.find_false_launches(
        read_table(spark, data_dir, "ad_daily"), settings
    )


def recount_single_purchase_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild cohorts from one purchase type to show hits caused by double-counted aliases."""
    return definitions.recount_by_action_type(
        read_scanned_days(spark, data_dir, settings), settings
    )


def compare_hit_definitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare cohort metrics under the snapshot and dashboard definitions."""
    return definitions.compare_snapshot_to_dashboard(
        read_table(spark, data_dir, "ad_daily"), settings
    )


def audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a deterministic sample of hits and misses from every cohort for manual review."""
    return definitions.stratified_sample(read_ad_outcomes(spark, data_dir, settings))
