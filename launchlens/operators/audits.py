"""Lenient parsing for manual audits: invalid metrics default to 0 and the row is kept.

Rows with an invalid date are dropped, except in strict mode, which rejects the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.documents import parse_strict_json
from launchlens.functions.metrics import as_money
from launchlens.functions.parsing import is_blank, to_count, parse_iso_date, to_money
from launchlens.functions.sqltext import to_columns, once
from launchlens.operators.cohorts import build_ad_weeks
from launchlens.operators.reports import (
    REPORT_VERSION_COLUMNS,
    filter_by_date,
    filter_campaigns,
    purchase_count_expr,
    purchase_total_expr,
)
from launchlens.operators.rows import (
    conform_to_schema,
    join_totals,
    latest_per_key,
    null_non_finite,
)
from launchlens.schemas import (
    ACTION_FIELDS,
    ACTION_LIST,
    AD_WEEKS,
    COHORT_INPUT_COLUMNS,
    DAY_KEY,
    DIMENSIONS,
    LONG,
    STRING,
    select_fields,
    schema_of,
)
from launchlens.settings import DateRange, Settings

_LINE_KEY = ("line_id", "frame_id")
_DERIVABLE_METRICS = ("purchases", "revenue")
_HAS_INVALID_DATE = f"(date_start <> '' AND {parse_iso_date('date_start')} IS NULL)"
_HAS_VALID_KEY = f"(ad_id IS NOT NULL AND {parse_iso_date('date_start')} IS NOT NULL)"

LENIENT_METRICS = (
    f"coalesce({to_count('impressions')}, 0) AS impressions",
    f"coalesce({to_money('spend')}, 0) AS spend",
)


class InvalidDateError(ValueError):
    """Raised in strict mode when a date is present but invalid."""


def _cohort_input_exprs(purchases_expr: str, revenue_expr: str) -> list[str]:
    """Build the eleven typed cohort input expressions from string fields and the given metrics."""
    return [
        "ad_id",
        *DIMENSIONS,
        f"{parse_iso_date('date_start')} AS date_start",
        *LENIENT_METRICS,
        f"coalesce({purchases_expr}, 0) AS purchases",
        f"coalesce({revenue_expr}, 0) AS revenue",
    ]


def build_audit_days(
    reports: DataFrame, period: DateRange, settings: Settings
) -> DataFrame:
    """Build the cohort input for `period` from the latest report per ad and day."""
    filtered = filter_by_date(filter_campaigns(reports, settings), period).filter(
        "ad_id IS NOT NULL"
    )
    typed = filtered.selectExpr(
        *REPORT_VERSION_COLUMNS,
        *_cohort_input_exprs(
            purchase_count_expr(settings), purchase_total_expr(settings)
        ),
    )
    return latest_per_key(typed, DAY_KEY, REPORT_VERSION_COLUMNS).select(
        *COHORT_INPUT_COLUMNS
    )


def parse_audit_lines(
    audit_rows: DataFrame,
    fields: Sequence[str] = COHORT_INPUT_COLUMNS,
    lists: Sequence[str] = ACTION_FIELDS,
) -> DataFrame:
    """Parse each audit line's JSON, extracting `fields` as strings and `lists` as action lists."""
    field_types = dict.fromkeys(fields, STRING) | dict.fromkeys(lists, ACTION_LIST)
    record = parse_strict_json("record_json", schema_of(**field_types))
    return audit_rows.selectExpr(*_LINE_KEY, once(record))


def _select_metrics(lines: DataFrame, settings: Settings) -> DataFrame:
    """Cast `purchases` and `revenue` if `has_<metric>`, else derive them from the action lists."""
    purchases_expr = (
        f"IF(has_purchases, {to_count('purchases')}, {purchase_count_expr(settings)})"
    )
    revenue_expr = (
        f"IF(has_revenue, {to_money('revenue')}, {purchase_total_expr(settings)})"
    )
    return lines.withColumns(
        {
            "purchases": F.expr(f"coalesce({purchases_expr}, 0)"),
            "revenue": F.expr(f"coalesce({revenue_expr}, 0)"),
        }
    )


def resolve_metrics(audit_rows: DataFrame, settings: Settings) -> DataFrame:
    """Return the output of `parse_audit_lines` with typed `purchases` and `revenue`.

    A metric that is null on every line of a frame is derived from the action lists. Otherwise each
    line keeps its own value, so a frame never mixes explicit and derived values of a metric.
    """
    presence_flags = (
        parse_audit_lines(audit_rows, _DERIVABLE_METRICS, lists=())
        .groupBy("frame_id")
        .agg(
            *to_columns(
                *(f"count({name}) > 0 AS has_{name}" for name in _DERIVABLE_METRICS)
            )
        )
    )
    return _select_metrics(
        join_totals(parse_audit_lines(audit_rows), presence_flags, ["frame_id"]),
        settings,
    )


def filter_usable_keys(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null (possibly empty) `ad_id` and a valid date."""
    return lines.filter(_HAS_VALID_KEY)


def cast_revenue_to_money(lines: DataFrame) -> DataFrame:
    """Cast `revenue` to the money type. Values that overflow become null, not 0."""
    return lines.withColumn("revenue", F.expr(as_money("revenue")))


def conform_frames(audit_rows: DataFrame, settings: Settings) -> DataFrame:
    """Conform semi-structured audit lines to the eleven cohort input columns."""
    resolved = resolve_metrics(audit_rows, settings)
    return filter_usable_keys(resolved).selectExpr(
        *_LINE_KEY, *_cohort_input_exprs(*_DERIVABLE_METRICS)
    )


def build_frame_weeks(lines: DataFrame, settings: Settings) -> DataFrame:
    """Build ad-weeks per conformed frame, deduplicating ad-days by keeping the last line."""
    days = latest_per_key(lines, ("frame_id", *DAY_KEY), ["line_id"])
    weeks = build_ad_weeks(days, settings, within=["frame_id"])
    return conform_to_schema(
        weeks, select_fields(AD_WEEKS, AD_WEEKS.names, frame_id=LONG)
    )


def validate_frame_dates(audit_rows: DataFrame) -> DataFrame:
    """Return each frame's strict validation status and first line with an invalid date, if any."""
    frame_stats = (
        parse_audit_lines(audit_rows, DAY_KEY, lists=())
        .groupBy("frame_id")
        .agg(
            *to_columns(
                "count(*) AS line_count",
                f"count_if({is_blank('date_start')}) AS missing_dates",
                f"count_if({_HAS_INVALID_DATE}) AS junk_dates",
                f"min(struct(line_id, date_start)) FILTER (WHERE {_HAS_INVALID_DATE}) AS first_junk",
                f"count_if({_HAS_VALID_KEY}) AS usable_lines",
            )
        )
    )
    return frame_stats.selectExpr(
        "frame_id",
        "IF(junk_dates > 0, 'refused', 'passed') AS status",
        "line_count",
        "missing_dates",
        "junk_dates",
        "first_junk.line_id AS first_junk_line",
        "first_junk.date_start AS junk_value",
        "IF(junk_dates > 0, 0, usable_lines) AS passed_lines",
    )


def build_frame_weeks_strict(
    audit_rows: DataFrame, frame_id: int, settings: Settings
) -> DataFrame:
    """Run `build_frame_weeks` on one frame; eagerly raise `InvalidDateError` on an invalid date."""
    lines = audit_rows.filter(F.col("frame_id") == frame_id)
    if rejected := validate_frame_dates(lines).filter("status = 'refused'").first():
        raise InvalidDateError(
            f"Line {rejected.first_junk_line} has the date {rejected.junk_value!r}"
        )
    return build_frame_weeks(conform_frames(lines, settings), settings)


def conform_table(df: DataFrame, settings: Settings, strict: bool = False) -> DataFrame:
    """Conform a DataFrame with any schema to the cohort input columns, treating it as one frame.

    With `strict`, an invalid date raises `InvalidDateError` instead of dropping the row.
    """
    dtypes = dict(df.dtypes)
    select_exprs = [
        f"string({name if name in dtypes else 'NULL'}) AS {name}"
        for name in COHORT_INPUT_COLUMNS
    ]
    for name in ACTION_FIELDS:
        is_list = dtypes.get(name, "").startswith(("array<struct", "array<map"))
        actions_expr = (
            f"transform({name}, a -> struct(a.action_type, a.value))"
            if is_list
            else "NULL"
        )
        select_exprs.append(
            f"CAST({actions_expr} AS {ACTION_LIST.simpleString()}) AS {name}"
        )
    lines = null_non_finite(df).selectExpr(*select_exprs)
    if strict and (
        invalid_row := lines.filter(_HAS_INVALID_DATE).select("date_start").first()
    ):
        raise InvalidDateError(f"A row has the date {invalid_row.date_start!r}")
    presence_flags = {
        f"has_{name}": lines.selectExpr(f"count({name}) > 0").scalar()
        for name in _DERIVABLE_METRICS
    }
    resolved = _select_metrics(lines.withColumns(presence_flags), settings)
    return filter_usable_keys(resolved).selectExpr(
        *_cohort_input_exprs(*_DERIVABLE_METRICS)
    )
