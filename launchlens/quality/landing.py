"""Quality checks for landed data: row counts, field profiles, coverage and conversion lag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.dates import to_utc_date
from launchlens.functions.metrics import ratio, sums
from launchlens.functions.parsing import is_blank, is_number, parse_iso_date
from launchlens.functions.sqltext import to_columns, literal
from launchlens.operators import reports
from launchlens.operators.rows import build_date_spine, latest_per_key, union_by_name
from launchlens.schemas import DAY_KEY, REPORT_DATES, REPORT_FIELDS, REPORT_METRICS
from launchlens.settings import DateRange


def count_load_outcomes(raw_insights: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Count landed, skipped, rejected and sent rows per load, even if absent from `load_runs`."""
    deduplicated = (
        reports.validate_reports(raw_insights)
        .groupBy(
            *to_columns(
                "row_id", "load_id", *DAY_KEY, f"{reports.OUTCOME_EXPR} AS outcome"
            )
        )
        .agg(*to_columns("count(*) AS copies"))
    )
    counts = deduplicated.groupBy("load_id").agg(
        *to_columns(
            "sum(copies) AS landed_rows",
            "count(*) AS total_rows",
            *(
                f"count_if(outcome = '{outcome}') AS {outcome}"
                for outcome in reports.OUTCOMES
            ),
            "count(DISTINCT IF(outcome = 'sent', ad_id, NULL), date_start) AS distinct_keys",
        )
    )
    return load_runs.join(counts, "load_id", "full").selectExpr(
        "load_id",
        "job_kind",
        *(f"coalesce({name}, 0) AS {name}" for name in counts.columns[1:]),
    )


def classify_reject_outcomes(raw_reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Classify the recovery status of each ad-day with a report rejected for an invalid metric.

    The outcome is 'recovered' if a later report was accepted, 'stale' if only an earlier report
    was accepted or the day is stored, and 'missing' otherwise. The last two must be refetched.
    """
    validated = reports.validate_reports(
        raw_reports.filter(
            f"ad_id <> '' AND {parse_iso_date('date_start')} IS NOT NULL"
        )
    )
    rejected_filter = "FILTER (WHERE reason IS NOT NULL)"
    ad_days = (
        validated.groupBy(
            *to_columns("ad_id", "try_cast(date_start AS DATE) AS date_start")
        )
        .agg(
            *to_columns(
                "count(DISTINCT IF(reason IS NULL, NULL, row_id)) AS rejected_rows",
                f"max(struct(struct(loaded_at, row_id) AS version, reason)) {rejected_filter} AS bad",
                "max(struct(loaded_at, row_id)) FILTER (WHERE reason IS NULL) AS good",
            )
        )
        .filter("rejected_rows > 0")
    )
    stored_keys = daily.selectExpr(*DAY_KEY, "true AS held")
    return ad_days.join(stored_keys, list(DAY_KEY), "left").selectExpr(
        *DAY_KEY,
        "rejected_rows",
        "bad.version.row_id AS last_row_id",
        "bad.reason",
        """CASE WHEN good > bad.version THEN 'recovered'
                WHEN good IS NOT NULL OR held THEN 'stale' ELSE 'missing' END AS outcome""",
    )


def profile_fields(raw_insights: DataFrame) -> DataFrame:
    """Compute null, empty, distinct and invalid counts and max length per load and text field.

    Rows are grouped by value first, so each distinct value is measured and validated only once.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in REPORT_FIELDS)
    is_invalid = f"""value <> '' AND CASE
        WHEN field_name IN {REPORT_DATES} THEN {parse_iso_date("value")} IS NULL
        WHEN field_name IN {REPORT_METRICS} THEN NOT {is_number("value")} END"""
    return (
        raw_insights.select("row_id", "load_id", *REPORT_FIELDS)
        .distinct()
        .selectExpr(
            "load_id",
            f"stack({len(REPORT_FIELDS)}, {stack_args}) AS (field_name, value)",
        )
        .groupBy("load_id", "field_name", "value")
        .agg(*to_columns("count(*) AS uses"))
        .groupBy("load_id", "field_name")
        .agg(
            *to_columns(
                "sum(uses) AS row_count",
                "sum(IF(value IS NULL, uses, 0)) AS null_count",
                "sum(IF(value = '', uses, 0)) AS empty_count",
                "count(value) AS distinct_count",
                "max(length(value)) AS max_length",
                f"sum(IF({is_invalid}, uses, 0)) AS invalid_count",
            )
        )
    )


def compute_daily_coverage(
    raw_insights: DataFrame,
    daily: DataFrame,
    load_runs: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """For each date, count the loads that requested it and reconcile landed and stored ads."""
    landed_keys = (
        reports.filter_by_date(raw_insights, date_range)
        .filter(f"NOT {is_blank('ad_id')}")
        .selectExpr(
            "ad_id", "try_cast(date_start AS DATE) AS date_start", "false AS stored"
        )
    )
    stored_keys = daily.filter(date_range.covers("date_start")).selectExpr(
        *DAY_KEY, "true AS stored"
    )
    ad_days = (
        landed_keys.unionByName(stored_keys)
        .groupBy(*DAY_KEY)
        .agg(*to_columns("bool_or(stored) AS stored", "bool_or(NOT stored) AS landed"))
    )
    overlap_start = f"greatest(since_date, {literal(date_range.first)})"
    overlap_end = f"least(until_date, {literal(date_range.last)})"
    requested_dates = load_runs.filter(
        f"since_date <= until_date AND {overlap_start} <= {overlap_end}"
    ).selectExpr(
        f"explode(sequence({overlap_start}, {overlap_end})) AS date_start",
        "1 AS loads_asked",
    )
    return (
        union_by_name(
            build_date_spine(daily.sparkSession, date_range), requested_dates, ad_days
        )
        .groupBy("date_start")
        .agg(
            *to_columns(
                *sums("loads_asked"),
                "count_if(stored) AS stored_ads",
                "count_if(landed) AS landed_ads",
                "count_if(landed AND NOT stored) AS landed_only",
                "count_if(stored AND NOT landed) AS stored_only",
            )
        )
    )


def compute_completeness_by_lag(facts: DataFrame) -> DataFrame:
    """Compare purchases at each reporting lag, in days, with those in the latest report."""
    facts_with_lag = facts.selectExpr(
        "*", f"datediff({to_utc_date('updated_at')}, date_start) AS lag_days"
    )
    # Deduplicate to one row per ad-day and fetch date to keep the window partitions small.
    latest_per_lag = latest_per_key(
        facts_with_lag, (*DAY_KEY, "lag_days"), reports.FACT_VERSION_COLUMNS
    )
    latest_first_window = "OVER (PARTITION BY ad_id, date_start ORDER BY lag_days DESC)"
    return (
        latest_per_lag.selectExpr(
            "lag_days",
            "purchases AS early_purchases",
            f"first(purchases) {latest_first_window} AS final_purchases",
            f"first(lag_days) {latest_first_window} AS final_lag",
        )
        .filter("lag_days < final_lag")
        .groupBy("lag_days")
        .agg(
            *to_columns(
                "count(*) AS ad_days",
                "count_if(early_purchases <> final_purchases) AS restated",
                *sums("early_purchases", "final_purchases"),
            )
        )
        .selectExpr(
            "*", f"{ratio('early_purchases', 'final_purchases')} AS completeness"
        )
    )
