"""Cohort grid: the cumulative hit rate of each cohort by week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from launchlens.functions.metrics import percent
from launchlens.functions.sqltext import to_columns
from launchlens.settings import WEEKS

_CAMPAIGN_COLUMNS = ("campaign_id", "campaign_name")


def compute_cumulative_hits(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `total_ads`, `hit_ads` and `hit_pct` per group and week.

    Expects the output of `aggregate_ad_outcomes`. Ads are counted from their first hit week, so
    an ad remains a hit after it stops running.
    """
    hits_by_week = ", ".join(f"count_if(first_hit_week <= {week})" for week in WEEKS)
    return (
        outcomes_df.groupBy(*group_cols)
        .agg(*to_columns("count(*) AS total_ads", f"array({hits_by_week}) AS hits"))
        .selectExpr(*group_cols, "total_ads", "posexplode(hits) AS (index, hit_ads)")
        .selectExpr(
            *group_cols,
            "index + 1 AS week_offset",
            "total_ads",
            "hit_ads",
            f"{percent('hit_ads', 'total_ads')} AS hit_pct",
        )
    )


def build_hit_grid(outcomes_df: DataFrame, by_campaign: bool = False) -> DataFrame:
    """Build the front end's cohort grid, optionally split by campaign (ID and name at launch)."""
    campaign_cols = _CAMPAIGN_COLUMNS if by_campaign else ()
    renamed_df = outcomes_df.withColumnRenamed(
        "campaign_name_at_launch", "campaign_name"
    )
    return compute_cumulative_hits(
        renamed_df, ["cohort_week", *campaign_cols]
    ).selectExpr(
        "cohort_week",
        "week_offset",
        "hit_pct",
        "int(total_ads) AS total_ads",
        *campaign_cols,
    )


def find_decreasing_cells(grid_df: DataFrame) -> DataFrame:
    """Return the cells whose `hit_pct` is below the previous week's; a valid grid has none."""
    partition_cols = [
        name for name in ("cohort_week", *_CAMPAIGN_COLUMNS) if name in grid_df.columns
    ]
    lag_expr = f"lag(hit_pct) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY week_offset)"
    return grid_df.selectExpr("*", f"{lag_expr} AS previous_pct").filter(
        "hit_pct < previous_pct"
    )
