"""Impact of late-arriving and corrected reports on ad-days, launch dates and the cohort grid."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from launchlens.functions.dates import cohort_week_start, to_utc_date
from launchlens.functions.metrics import METRICS
from launchlens.functions.sqltext import (
    array_literal,
    any_column_differs,
    to_columns,
    literal,
)
from launchlens.operators import cohorts, grid, reports
from launchlens.operators.rows import latest_per_key
from launchlens.runtime import stage, estimate_task_count
from launchlens.schemas import DAY_KEY, DIMENSIONS
from launchlens.settings import Settings


def find_pending_changes(facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the ad-days that upserting `facts` would insert or update, with metric deltas."""

    def delta_expr(column: str) -> str:
        return f"coalesce(new.{column}, 0) - coalesce(old.{column}, 0)"

    metric_columns = ("impressions", "reach", *METRICS)
    stored = daily.selectExpr(*DAY_KEY, *metric_columns, *DIMENSIONS, "true AS stored")
    return (
        reports.get_latest_facts(facts)
        .alias("new")
        .join(stored.alias("old"), list(DAY_KEY), "left")
        .selectExpr(
            *DAY_KEY,
            f"""CASE WHEN stored IS NULL THEN 'insert'
                     WHEN {any_column_differs("new", "old", metric_columns)} THEN 'metrics'
                     WHEN {any_column_differs("new", "old", DIMENSIONS)} THEN 'names' END AS change_kind""",
            f"double({delta_expr('spend')}) AS spend_delta",
            f"{delta_expr('purchases')} AS purchases_delta",
            f"double({delta_expr('revenue')}) AS revenue_delta",
        )
        .filter("change_kind IS NOT NULL")
    )


def find_launch_shifts(
    facts: DataFrame, daily: DataFrame, settings: Settings
) -> DataFrame:
    """Find ads whose launch date would be added, removed or changed by upserting `facts`."""
    stored = cohorts.filter_cohort_input(daily, settings).filter("spend > 0")
    incoming = reports.get_latest_facts(facts).selectExpr(
        *DAY_KEY,
        f"(spend > 0 AND {cohorts.cohort_input_predicate(settings)}) IS TRUE AS spends",
    )
    return (
        stored.selectExpr(*DAY_KEY, "true AS spent")
        .join(incoming, list(DAY_KEY), "full")
        .groupBy("ad_id")
        .agg(
            *to_columns(
                "min(date_start) FILTER (WHERE spent) AS old_launch",
                "min(date_start) FILTER (WHERE coalesce(spends, spent)) AS new_launch",
            )
        )
        .filter("NOT old_launch <=> new_launch")
        .selectExpr(
            "*",
            """CASE WHEN old_launch IS NULL THEN 'new'
                    WHEN new_launch IS NULL THEN 'lost'
                    WHEN new_launch < old_launch THEN 'earlier' ELSE 'later' END AS shift_kind""",
            "datediff(new_launch, old_launch) AS shift_days",
            f"{cohort_week_start('old_launch')} AS old_cohort",
            f"{cohort_week_start('new_launch')} AS new_cohort",
        )
    )


def _daily_as_of_cutoffs(
    facts: DataFrame, daily: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Reconstruct the daily table as of each `step`, an index into the sorted `cutoffs`.

    An ad has rows up to its `last_step`, after which no new data was fetched for it. Each ad-day
    version is exploded across its valid steps only after repartitioning by `ad_id`. Dimensions are
    set to null because the grid does not use them and they would inflate every cohort build sort.
    """
    fetch_date = to_utc_date("updated_at")
    step_cases = " ".join(
        f"WHEN {fetch_date} < {literal(cutoff)} THEN {step}"
        for step, cutoff in enumerate(cutoffs)
    )
    visible_facts = facts.selectExpr("*", f"CASE {step_cases} END AS since").filter(
        "since IS NOT NULL"
    )
    latest_per_step = latest_per_key(
        visible_facts, (*DAY_KEY, "since"), reports.FACT_VERSION_COLUMNS
    )
    fact_columns = (*DAY_KEY, *METRICS)
    stored = daily.selectExpr(*fact_columns, "-1 AS since")
    staged = stage(
        latest_per_step.select(*fact_columns, "since").unionByName(stored), "versions"
    )
    # Size partitions by row count: these rows are small in the shuffle but large in later sorts.
    num_partitions = max(2, estimate_task_count(staged.sparkSession, staged.count()))
    versions = staged.repartition(num_partitions, "ad_id")
    next_version_step = (
        "lead(since) OVER (PARTITION BY ad_id, date_start ORDER BY since)"
    )
    return (
        versions.selectExpr(
            "*", "greatest(max(since) OVER (PARTITION BY ad_id), 0) AS last_step"
        )
        .selectExpr("*", f"coalesce({next_version_step} - 1, last_step) AS valid_to")
        .filter("valid_to >= 0")
        .selectExpr(
            *fact_columns,
            *(f"string(NULL) AS {name}" for name in DIMENSIONS),
            "last_step",
            "explode(sequence(greatest(since, 0), valid_to)) AS step",
        )
    )


def build_grid_history(
    facts: DataFrame, daily: DataFrame, cutoffs: Sequence[date], settings: Settings
) -> DataFrame:
    """Build the cohort grid from facts fetched before each cutoff, with week-over-week changes."""
    cutoffs = sorted(set(cutoffs))
    step_columns = ["step", "last_step"]
    daily_history = _daily_as_of_cutoffs(
        cohorts.filter_cohort_input(facts, settings),
        cohorts.filter_cohort_input(daily, settings),
        cutoffs,
    )
    ads = cohorts.aggregate_ad_outcomes(
        cohorts.build_ad_weeks(daily_history, settings, step_columns), step_columns
    )
    applicable_cutoffs = f"slice({array_literal(cutoffs)}, step + 1, IF(step = last_step, {len(cutoffs)}, 1))"
    ads_by_cutoff = ads.selectExpr("*", f"explode({applicable_cutoffs}) AS cutoff_date")
    previous_week_window = """OVER (PARTITION BY cohort_week, week_offset ORDER BY unix_date(cutoff_date)
                           RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"""
    return grid.compute_cumulative_hits(
        ads_by_cutoff, ["cutoff_date", "cohort_week"]
    ).selectExpr(
        "*", f"hit_ads - max(hit_ads) {previous_week_window} AS hit_ads_change"
    )
