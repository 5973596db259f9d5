"""Validate raw report rows and convert them to typed daily facts.

Raw insight rows and response page rows share one report schema: the twelve string fields, both
action lists, `loaded_at`, and the identifying columns `source_kind`, `source_id` and
`source_position`. Rows that match on those three are duplicates. Lists parsed from JSON also keep
the original text in `raw_actions` and `raw_action_values`, since it may contain extra keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions import parsing
from launchlens.functions.actions import (
    actions_to_json,
    total_count,
    sum_action_values,
    type_contains,
)
from launchlens.functions.metrics import as_money
from launchlens.functions.names import name_matches
from launchlens.functions.parsing import (
    is_blank,
    is_number,
    is_non_finite,
    parse_iso_date,
)
from launchlens.functions.sqltext import to_columns
from launchlens.operators.rows import join_totals, latest_per_key
from launchlens.schemas import ACTION_FIELDS, DAY_KEY, DIMENSIONS
from launchlens.settings import DateRange, Settings

SOURCE_COLUMNS = ("source_id", "source_position")

# Ordering columns used to select the latest report or fact for each ad and day.
REPORT_VERSION_COLUMNS = ("loaded_at", *SOURCE_COLUMNS)
FACT_VERSION_COLUMNS = ("updated_at", *SOURCE_COLUMNS)

# Both action lists as JSON for storage.
RAW_ACTION_EXPRS = tuple(
    f"coalesce(raw_{n}, {actions_to_json(n)}) AS raw_{n}" for n in ACTION_FIELDS
)

IS_MISSING_KEY = f"({is_blank('ad_id')} OR {is_blank('date_start')})"


def _is_invalid_count(field: str) -> str:
    return f"NOT ({is_blank(field)} OR {is_number(field)})"


def _is_invalid_amount(field: str) -> str:
    return f"NOT ({is_blank(field)} OR {is_number(field)} OR {is_non_finite(field)})"


# Rules in order of precedence, as (reject reason, field, failure condition).
_VALIDATION_RULES = (
    ("missing_ad_id", "ad_id", is_blank("ad_id")),
    ("missing_date", "date_start", is_blank("date_start")),
    ("bad_date", "date_start", f"{parse_iso_date('date_start')} IS NULL"),
    ("bad_impressions", "impressions", _is_invalid_count("impressions")),
    ("bad_reach", "reach", _is_invalid_count("reach")),
    ("bad_spend", "spend", _is_invalid_amount("spend")),
    ("bad_ctr", "ctr", _is_invalid_amount("ctr")),
)

# Null for a valid row.
REJECT_REASON_EXPR = f"CASE {' '.join(f'WHEN {condition} THEN {reason!r}' for reason, _, condition in _VALIDATION_RULES)} END"
IS_ACCEPTED = f"({REJECT_REASON_EXPR} IS NULL)"

_BAD_VALUE_EXPR = f"CASE reason {' '.join(f'WHEN {reason!r} THEN {field}' for reason, field, _ in _VALIDATION_RULES)} END"

OUTCOMES = ("skipped", "rejected", "sent")

# Load outcome of a validated report: skipped if a key is missing, rejected if a value is invalid.
OUTCOME_EXPR = "IF(reason IS NULL, 'sent', IF(startswith(reason, 'missing'), 'skipped', 'rejected'))"


def raw_insights_to_reports(raw_insights_df: DataFrame) -> DataFrame:
    """Convert `raw_insights` rows to the report schema."""
    return raw_insights_df.selectExpr(
        "*",
        "'row' AS source_kind",
        "row_id AS source_id",
        "0 AS source_position",
        *(f"string(NULL) AS raw_{name}" for name in ACTION_FIELDS),
    )


def filter_campaigns(df: DataFrame, settings: Settings) -> DataFrame:
    """Keep the rows whose campaign name matches the campaign filter."""
    return df.filter(name_matches("campaign_name", settings.campaign_filter))


def _text_between(date_range: DateRange, date_col: str = "date_start") -> str:
    """Return a date range predicate on the raw string column.

    ISO dates sort lexicographically, and comparing raw strings allows Parquet predicate pushdown.
    """
    return f"({date_col} >= '{date_range.first}' AND {date_col} <= '{date_range.last}')"


def filter_by_date(reports_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep the reports with a valid date in `date_range`."""
    return reports_df.filter(
        f"{_text_between(date_range)} AND {parse_iso_date('date_start')} IS NOT NULL"
    )


def filter_load_candidates(reports_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep the reports that may belong to a load of `date_range`.

    Like `filter_by_date`, but also keeps reports without a valid date that were fetched on or
    after the start of the range. `filter_to_load_range` decides whether those belong to the load.
    """
    if not date_range.day_count:
        return reports_df.filter("false")
    in_range = _text_between(date_range)
    is_recent = f"loaded_at >= TIMESTAMP'{date_range.first} 00:00:00Z'"
    is_undated = f"{parse_iso_date('date_start')} IS NULL"
    return reports_df.filter(
        f"({in_range} OR {is_recent}) AND IF({is_undated}, {is_recent}, {in_range})"
    )


def filter_to_load_range(validated_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep validated reports in `date_range`, plus associated reports without a valid date.

    An undated report is assigned to its load's latest date in `validated_df`, so it is counted
    only once across backfill steps. It must have been fetched no more than 24 hours after that
    load's dated reports, so late-arriving data cannot change the counts on a rerun.
    """
    is_undated = f"reason IS NOT NULL AND {parse_iso_date('date_start')} IS NULL"
    dated_df = validated_df.filter(f"NOT ({is_undated})")
    load_stats_df = dated_df.groupBy("load_id").agg(
        *to_columns("max(date_start) AS last_day", "max(loaded_at) AS last_fetch")
    )
    undated_df = join_totals(
        validated_df.filter(is_undated), load_stats_df, ["load_id"]
    ).filter(
        f"{_text_between(date_range, 'last_day')} AND loaded_at <= last_fetch + INTERVAL 24 HOURS"
    )
    return dated_df.filter(_text_between(date_range)).unionByName(
        undated_df.select(*validated_df.columns)
    )


def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports by source ID and position, keeping the most recently loaded."""
    return latest_per_key(reports_df, SOURCE_COLUMNS, ["loaded_at"])


def validate_reports(reports_df: DataFrame) -> DataFrame:
    """Add a `reason` column with the first failed validation rule, or null for a valid report."""
    return reports_df.selectExpr("*", f"{REJECT_REASON_EXPR} AS reason")


def filter_accepted(
    validated_df: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Keep valid reports, optionally limited to `date_range`. Does not deduplicate."""
    accepted_df = validated_df.filter("reason IS NULL")
    return (
        accepted_df
        if date_range is None
        else accepted_df.filter(_text_between(date_range))
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the deduplicated reports that failed validation, with their `bad_value`."""
    return deduplicate_reports(validated_df.filter("reason IS NOT NULL")).selectExpr(
        "* EXCEPT (raw_actions, raw_action_values)",
        *RAW_ACTION_EXPRS,
        f"{_BAD_VALUE_EXPR} AS bad_value",
    )


def purchase_count_expr(settings: Settings, actions: str = "actions") -> str:
    """Return a SQL expression for the purchase count in a report's `actions`."""
    return total_count(actions, type_contains(settings.purchase_marker))


def purchase_total_expr(
    settings: Settings, action_values: str = "action_values"
) -> str:
    """Return a SQL expression for the revenue in `action_values`, without the money type's limit."""
    return sum_action_values(action_values, type_contains(settings.purchase_marker))


def purchase_value_expr(
    settings: Settings, action_values: str = "action_values"
) -> str:
    """Return `purchase_total_expr` cast to the money type; evaluates to null on overflow."""
    return as_money(purchase_total_expr(settings, action_values))


def to_facts(reports_df: DataFrame, settings: Settings) -> DataFrame:
    """Convert each valid report to a typed fact. Does not deduplicate.

    Blank metrics become 0, and a spend or click-through rate of NaN or infinity becomes null.
    An amount that reaches 1e12 after rounding or summing also becomes null and sets `overflowed`.
    """
    return cast_to_facts(reports_df.filter(IS_ACCEPTED), settings)


def build_latest_facts(accepted_df: DataFrame, settings: Settings) -> DataFrame:
    """Build the latest facts from `filter_accepted` output; only selected columns are shuffled."""
    return get_latest_facts(cast_to_facts(accepted_df, settings))


def cast_to_facts(accepted_df: DataFrame, settings: Settings) -> DataFrame:
    """Convert already accepted reports to facts, like `to_facts` but without validation."""

    def metric_expr(field: str, value_expr: str) -> str:
        return f"IF({is_blank(field)}, 0, {value_expr}) AS {field}"

    return accepted_df.selectExpr(
        "ad_id",
        "try_cast(date_start AS DATE) AS date_start",
        *DIMENSIONS,
        metric_expr("impressions", parsing.to_count("impressions")),
        metric_expr("reach", parsing.to_count("reach")),
        metric_expr("spend", parsing.to_money("spend")),
        metric_expr("ctr", parsing.to_rate("ctr")),
        f"{purchase_count_expr(settings)} AS purchases",
        f"{purchase_value_expr(settings)} AS revenue",
        *RAW_ACTION_EXPRS,
        "loaded_at AS updated_at",
        "load_id",
        *SOURCE_COLUMNS,
        f"{is_non_finite('spend')} AS no_amount",
    ).selectExpr(
        "* EXCEPT (no_amount)",
        "revenue IS NULL OR spend IS NULL AND NOT no_amount AS overflowed",
    )


def build_campaign_facts(
    reports_df: DataFrame, settings: Settings, date_range: DateRange | None = None
) -> DataFrame:
    """Build the facts to load for the selected campaigns, optionally limited to `date_range`."""
    filtered_df = filter_campaigns(reports_df, settings)
    return to_facts(
        filtered_df if date_range is None else filter_by_date(filtered_df, date_range),
        settings,
    )


def get_latest_facts(facts_df: DataFrame) -> DataFrame:
    """Return the latest fact for each ad and day."""
    return latest_per_key(facts_df, DAY_KEY, FACT_VERSION_COLUMNS)
