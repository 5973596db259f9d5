"""Pipeline steps that parse raw strings into typed facts, in strict and lenient modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.functions.actions import action_list, actions_to_json
from launchlens.functions.parsing import parse_iso_date
from launchlens.operators import audits, pages, reports
from launchlens.operators.rows import union_by_name
from launchlens.schemas import DAY_KEY, REPORT_FIELDS, REPORT_METRICS
from launchlens.settings import DEFAULTS, DateRange, Settings
from launchlens.sources.inputs import read_table
from launchlens.sources.views import read_reports


def _read_page_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_page_reports(read_table(spark, data_dir, "insight_pages"))


def scan_insights_range(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: DateRange | None = None,
) -> DataFrame:
    """Read response page rows for the configured campaigns in `days` (default: lookback window)."""
    reports_df = reports.filter_campaigns(_read_page_reports(spark, data_dir), settings)
    return reports.filter_by_date(reports_df, days or settings.scan_range).selectExpr(
        *reports.SOURCE_COLUMNS,
        *REPORT_FIELDS,
        f"{actions_to_json('actions')} AS actions",
        f"{actions_to_json('action_values')} AS action_values",
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw report rows with the rows extracted from response pages."""
    combined_df = union_by_name(
        read_reports(spark, data_dir), _read_page_reports(spark, data_dir)
    )
    return combined_df.select("source_kind", *reports.SOURCE_COLUMNS, *REPORT_FIELDS)


def filter_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-empty `ad_id` and `date_start`."""
    valid_df = read_reports(spark, data_dir).filter(f"NOT {reports.IS_MISSING_KEY}")
    return valid_df.select("row_id", *DAY_KEY)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's date string and its parsed date, which is null if invalid."""
    return read_reports(spark, data_dir).selectExpr(
        "row_id",
        "date_start AS date_text",
        f"{parse_iso_date('date_start')} AS report_day",
    )


def cast_metrics_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the metrics of the raw rows that pass load validation."""
    facts_df = reports.to_facts(read_reports(spark, data_dir), DEFAULTS)
    return facts_df.selectExpr("source_id AS row_id", *REPORT_METRICS)


def cast_metrics_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the metrics of every raw row using the audit rules, defaulting invalid values to 0."""
    return read_reports(spark, data_dir).selectExpr("row_id", *audits.LENIENT_METRICS)


def purchase_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the purchase count from each raw row's `actions` array."""
    purchases_expr = f"{reports.purchase_count_expr(settings)} AS purchases"
    return read_reports(spark, data_dir).selectExpr("row_id", purchases_expr)


def purchase_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the revenue from each raw row's `action_values` array."""
    revenue_expr = f"{reports.purchase_value_expr(settings)} AS revenue"
    return read_reports(spark, data_dir).selectExpr("row_id", revenue_expr)


def retain_raw_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw row's `actions` and `action_values` to JSON, as stored by a load."""
    return read_reports(spark, data_dir).selectExpr("row_id", *reports.RAW_ACTION_EXPRS)


def coerce_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each ad-day's `raw_actions` to a JSON array, empty if it is not a valid array."""
    actions_expr = f"{actions_to_json(action_list('raw_actions'))} AS actions"
    return read_table(spark, data_dir, "ad_daily").selectExpr(*DAY_KEY, actions_expr)


def derive_missing_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each audit row's purchases and revenue, flagging whether its frame provides them."""
    resolved_df = audits.resolve_metrics(
        read_table(spark, data_dir, "audit_rows"), settings
    )
    return audits.cast_revenue_to_money(resolved_df).select(
        "line_id", "frame_id", "has_purchases", "purchases", "has_revenue", "revenue"
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit rows with a non-null `ad_id` and a valid date."""
    audit_df = audits.parse_audit_lines(read_table(spark, data_dir, "audit_rows"))
    return audits.filter_usable_keys(audit_df).select("line_id", *DAY_KEY)


def conform_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Conform all raw rows to the 11-column cohort input schema, as a single audit frame."""
    raw_df = read_table(spark, data_dir, "raw_insights")
    return audits.cast_revenue_to_money(audits.conform_table(raw_df, settings))
