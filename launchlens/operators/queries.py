"""Named queries over the core transformations. Each reads the input tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.operators import (
    audits,
    cohorts,
    dashboard,
    grid,
    pages,
    reports,
    serving,
)
from launchlens.schemas import FACT_COLUMNS, REPORT_FIELDS
from launchlens.settings import DEFAULTS, Settings
from launchlens.sources.inputs import read_table
from launchlens.sources.views import (
    read_ad_outcomes,
    read_ad_weeks,
    read_reports,
    read_scanned_days,
)

PAGED_READ = serving.ReadFilter(
    "2024-03-04", "2025-10-27", campaign="t_sting", ad="VIDEO*k"
)


def scan_insight_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the readable response pages into report rows, preserving raw string values."""
    return pages.extract_page_reports(
        read_table(spark, data_dir, "insight_pages")
    ).selectExpr(
        "source_id AS page_id",
        "source_position AS position",
        *REPORT_FIELDS,
        "coalesce(array_size(actions), 0) AS action_count",
        "coalesce(array_size(action_values), 0) AS value_count",
    )


def check_page_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which paginated pulls are complete and which must be retried."""
    exploded_df = pages.explode_pages(read_table(spark, data_dir, "insight_pages"))
    return pages.compute_pull_statuses(pages.summarize_pages(exploded_df))


def project_ad_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each valid raw row to a typed fact, with purchases and revenue summed."""
    facts_df = reports.to_facts(read_reports(spark, data_dir), settings)
    return facts_df.selectExpr(
        "source_id AS row_id", "load_id", "updated_at AS loaded_at", *FACT_COLUMNS
    ).distinct()


def conform_audit_frames(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Conform loosely structured audit inputs to the eleven-column cohort input schema."""
    conformed_df = audits.conform_frames(
        read_table(spark, data_dir, "audit_rows"), settings
    )
    return audits.cast_revenue_to_money(conformed_df)


def check_frame_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject audit inputs with an invalid date, reporting the line instead of dropping it."""
    return audits.validate_frame_dates(read_table(spark, data_dir, "audit_rows"))


def audit_frame_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the cohort build on all audit inputs in one batch, treating each independently."""
    conformed_df = audits.conform_frames(
        read_table(spark, data_dir, "audit_rows"), settings
    )
    return audits.build_frame_weeks(conformed_df, settings)


def launch_dims(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's launch date, cohort, and names and parent IDs as of launch."""
    return cohorts.launches(read_scanned_days(spark, data_dir, settings))


def cohort_ad_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return spend, purchases, revenue, ROAS and hit status for each ad's first weeks."""
    return cohorts.to_snapshot(read_ad_weeks(spark, data_dir, settings))


def cohort_grid_by_campaign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cumulative hit percentage per cohort and week for each campaign."""
    return grid.build_hit_grid(
        read_ad_outcomes(spark, data_dir, settings), by_campaign=True
    )


def cohort_dashboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the percentage of ads with a purchase in each week, per cohort and in total."""
    spend_df = dashboard.spending_days(
        read_table(spark, data_dir, "ad_daily"), settings
    )
    return dashboard.build_conversion_dashboard(spend_df)


def query_ad_weeks(
    spark: SparkSession, data_dir: str, wanted: serving.ReadFilter = PAGED_READ
) -> DataFrame:
    """Apply a caller's filters to the snapshot, then number and paginate it in serving order."""
    snapshot_df = read_table(spark, data_dir, "ad_week_snapshots")
    return serving.paginate(serving.select_weeks(snapshot_df, wanted))


def serve_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and spend for each request in a batch of filtered snapshot reads."""
    return serving.summarize_requests(
        read_table(spark, data_dir, "read_requests"),
        read_table(spark, data_dir, "ad_week_snapshots"),
    )


def page_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each request's filtered snapshot read and list the contents of each page."""
    return serving.paginate_requests(
        read_table(spark, data_dir, "read_requests"),
        read_table(spark, data_dir, "ad_week_snapshots"),
    )
