"""Derive launches, ad-weeks and hits from daily facts.

Every window and grouping includes `ad_id`, so the whole chain needs only one shuffle. The input
has one row per ad and day, so rows per key are bounded by the number of days and large campaigns
or cohorts do not cause skew. `within` lists extra partition columns that split the input into
independent builds, such as one per audit frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.dates import cohort_week_start, week_since_launch
from launchlens.functions.metrics import METRICS, is_hit, roas, sums
from launchlens.functions.names import name_matches
from launchlens.functions.sqltext import to_columns
from launchlens.operators.rows import conform_to_schema, top_n_per_key
from launchlens.schemas import AD_WEEKS, LAUNCH_DIMENSIONS
from launchlens.settings import WINDOW_DAYS, Settings

# Columns that are constant across all rows of a launched ad.
LAUNCH_COLUMNS = (
    "ad_id",
    "first_spend_date",
    "cohort_week",
    *LAUNCH_DIMENSIONS.values(),
)


def cohort_input_predicate(settings: Settings) -> str:
    """Return a SQL predicate matching the daily rows used to build cohorts."""
    campaign_predicate = name_matches("campaign_name", settings.campaign_filter)
    return f"({settings.scan_range.covers('date_start')} AND {campaign_predicate})"


def filter_cohort_input(daily_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter daily rows to the lookback range and the selected campaigns.

    Launches are computed after this filter, so an older ad's launch date is its first spend date
    within the scanned range.
    """
    return daily_df.filter(cohort_input_predicate(settings))


def launches(daily_df: DataFrame) -> DataFrame:
    """Return the launch date, cohort and launch-day dimensions of each ad with spend."""
    return top_n_per_key(
        daily_df.filter("spend > 0"), ["ad_id"], "date_start", 1
    ).selectExpr(
        "ad_id",
        "date_start AS first_spend_date",
        f"{cohort_week_start('date_start')} AS cohort_week",
        *(f"{name} AS {alias}" for name, alias in LAUNCH_DIMENSIONS.items()),
    )


def with_launch(daily_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add launch attributes to every row. The launch date is null for ads with no spend.

    Adds `first_spend_date`, `cohort_week`, `age_days`, `week_offset` and, for each dimension, its
    value on the launch day as `launch_<dimension>`.
    """
    launch_window = f"""OVER (
        PARTITION BY {", ".join(["ad_id", *within])}
        ORDER BY IF(spend > 0, date_start, NULL) NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    age_expr = "datediff(date_start, first_spend_date)"
    return daily_df.selectExpr(
        "*",
        f"first(IF(spend > 0, date_start, NULL)) {launch_window} AS first_spend_date",
        *(
            f"first({name}) {launch_window} AS launch_{name}"
            for name in LAUNCH_DIMENSIONS
        ),
    ).selectExpr(
        "*",
        f"{cohort_week_start('first_spend_date')} AS cohort_week",
        f"{age_expr} AS age_days",
        f"{week_since_launch(age_expr)} AS week_offset",
    )


def filter_to_launch_window(df: DataFrame) -> DataFrame:
    """Keep the `with_launch` rows from the launch day through the last tracked week."""
    return df.filter(f"age_days >= 0 AND age_days < {WINDOW_DAYS}")


def window_days(daily_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the rows in each launched ad's first 28 days, including those without spend.

    Null metrics are filled with 0 and dimensions take their launch-day values.
    """
    column_exprs = {name: f"coalesce({name}, 0)" for name in METRICS}
    column_exprs |= {
        alias: f"launch_{name}" for name, alias in LAUNCH_DIMENSIONS.items()
    }
    window_df = filter_to_launch_window(with_launch(daily_df, within))
    return window_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def aggregate_weekly_totals(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute exact sums of `window_days` per ad and week, omitting weeks with no rows."""
    return df.groupBy(*within, *LAUNCH_COLUMNS, "week_offset").agg(
        *to_columns(*sums(*METRICS))
    )


def flag_hits(
    df: DataFrame, settings: Settings, within: Sequence[str] = ()
) -> DataFrame:
    """Add `roas`, `hit_bucket` (hit in this week) and `hit_cum` (hit in any week so far)."""
    running_window = (
        f"OVER (PARTITION BY {', '.join(['ad_id', *within])} ORDER BY week_offset)"
    )
    flagged_df = df.selectExpr(
        "*", f"{roas()} AS roas", f"int({is_hit(settings)}) AS hit_bucket"
    )
    return flagged_df.selectExpr("*", f"max(hit_bucket) {running_window} AS hit_cum")


def build_ad_weeks(
    df: DataFrame, settings: Settings, within: Sequence[str] = ()
) -> DataFrame:
    """Build ad-weeks from the daily rows as given, keeping `first_spend_date` and decimal money."""
    return flag_hits(
        aggregate_weekly_totals(window_days(df, within), within), settings, within
    )


def ad_weeks(daily_df: DataFrame, settings: Settings) -> DataFrame:
    """Build ad-weeks from a daily table after applying the lookback and campaign filters."""
    return build_ad_weeks(filter_cohort_input(daily_df, settings), settings)


def to_snapshot(ad_weeks_df: DataFrame) -> DataFrame:
    """Conform ad-weeks to the snapshot schema."""
    return conform_to_schema(ad_weeks_df, AD_WEEKS)


def aggregate_ad_outcomes(
    ad_weeks_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each ad's launch columns, four-week totals, `hit` (0 or 1) and `first_hit_week`."""
    return ad_weeks_df.groupBy(*within, *LAUNCH_COLUMNS).agg(
        *to_columns(
            *sums(*METRICS),
            "max(hit_bucket) AS hit",
            "min(IF(hit_bucket = 1, week_offset, NULL)) AS first_hit_week",
        )
    )
