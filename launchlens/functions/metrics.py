"""Ratio metrics and hit classification.

Monetary amounts are summed and compared as decimals, so results do not depend on partitioning and
an ad exactly on a threshold is a hit. They are cast to double only for ratios and output.
"""

from __future__ import annotations

from decimal import Decimal

from launchlens.functions.sqltext import literal
from launchlens.settings import WEEKS, Settings

# Metrics summed by the cohort model, and the expressions that cast them to their output types.
METRICS = ("spend", "purchases", "revenue")
METRIC_OUTPUT_EXPRS = (
    "double(spend) AS spend",
    "purchases",
    "double(revenue) AS revenue",
)


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null unless `denominator` is positive."""
    return f"CASE WHEN {denominator} > 0 THEN double({numerator}) / double({denominator}) END"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 unless `denominator` is positive."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def roas(revenue: str = "revenue", spend: str = "spend") -> str:
    """Compute return on ad spend; return 0 unless spend is positive, even if there is revenue."""
    return ratio_or_zero(revenue, spend)


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, or 0 when `total` is 0."""
    return ratio_or_zero(f"100D * {part}", total)


def display_percent(part: str, total: str) -> str:
    """Return a percentage rounded half-even to one decimal place, or 0 when `total` is 0."""
    return f"rint({ratio_or_zero(part, total)} * 100 * 10) / 10"


def meets_min_roas(
    min_roas: Decimal, revenue: str = "revenue", spend: str = "spend"
) -> str:
    """Check that spend is positive and ROAS is at least `min_roas`, using exact arithmetic."""
    # Integer factors add no scale, so Spark never rounds the products, regardless of precision.
    numer, denom = (
        literal(Decimal(term)) for term in Decimal(str(min_roas)).as_integer_ratio()
    )
    return f"({spend} > 0 AND {revenue} * {denom} >= {spend} * {numer})"


def is_hit(
    settings: Settings,
    spend: str = "spend",
    purchases: str = "purchases",
    revenue: str = "revenue",
) -> str:
    """Check whether a week's totals meet both the purchase and ROAS thresholds."""
    meets_min_purchases = f"{purchases} >= {literal(settings.min_purchases)}"
    return f"({meets_min_purchases} AND {meets_min_roas(settings.min_roas, revenue, spend)})"


def hits_in_any_week(settings: Settings) -> str:
    """Build an aggregate over an ad's daily rows that is true if any tracked week is a hit."""

    def sum_week_metrics(week: int) -> list[str]:
        return [f"sum(IF(week_offset = {week}, {metric}, 0))" for metric in METRICS]

    return (
        f"({' OR '.join(is_hit(settings, *sum_week_metrics(week)) for week in WEEKS)})"
    )


def as_money(amount: str) -> str:
    """Cast a decimal of any precision to DECIMAL(18, 6), returning null on overflow."""
    return f"try_cast({amount} AS DECIMAL(18, 6))"


def finite(value: str) -> str:
    """Replace NaN and infinite floating-point values with null."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def sums(*columns: str) -> list[str]:
    """Sum each column, preserving its name. Empty or all-null input sums to 0."""
    return [f"coalesce(sum({column}), 0) AS {column}" for column in columns]


def cast_to_doubles(*columns: str) -> list[str]:
    """Cast each column to double, preserving its name."""
    return [f"double({column}) AS {column}" for column in columns]
