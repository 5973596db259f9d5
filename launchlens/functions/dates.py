"""Date expressions for the cohort model."""

from __future__ import annotations

from datetime import date

from launchlens.functions.sqltext import literal
from launchlens.settings import WEEK_COUNT

_MICROS_PER_DAY = 86_400_000_000


def cohort_week_start(launch_date: str) -> str:
    """Return the Monday on or before the launch date."""
    return f"trunc({launch_date}, 'week')"


def week_since_launch(age_days: str) -> str:
    """Return the week number since the ad's launch: 1 for days 0-6, 2 for days 7-13, and so on."""
    return f"CAST(floor({age_days} / 7) + 1 AS INT)"


def finished_weeks(launch_date: str, run_date: date) -> str:
    """Count the ad's tracked weeks that ended before the run date."""
    return f"CAST(least(datediff({literal(run_date)}, {launch_date}) div 7, {WEEK_COUNT}) AS INT)"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"({micros} - pmod({micros}, {_MICROS_PER_DAY}))"
    return f"date_from_unix_date(CAST({midnight_micros} div {_MICROS_PER_DAY} AS INT))"


def format_date_label(date_expr: str) -> str:
    """Format a date as a dashboard label, such as 04-Nov-24."""
    return f"date_format({date_expr}, 'dd-MMM-yy')"
