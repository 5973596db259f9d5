"""Projection of the final hit percentage for open cohorts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from launchlens.analytics.hits import first_hit_agg_exprs
from launchlens.functions.dates import finished_weeks
from launchlens.functions.metrics import percent, ratio_or_zero
from launchlens.functions.sqltext import to_columns
from launchlens.settings import WEEK_COUNT, WEEKS


def project_hit_rates(ads: DataFrame, run_date: date) -> DataFrame:
    """Project each cohort's hit rate from observed hits plus expected hits in unfinished weeks.

    Each week's first-hit hazard rate is estimated from all ads that have finished that week.
    """
    finished_weeks_expr = (
        f"{finished_weeks('first_spend_date', run_date)} AS finished_weeks"
    )
    ad_counts = ads.groupBy(
        *to_columns("cohort_week", "first_hit_week", finished_weeks_expr)
    ).agg(*to_columns("count(*) AS ads"))
    weekly_aggs = [first_hit_agg_exprs(week, weight="ads") for week in WEEKS]
    hazard_rates = ad_counts.selectExpr(
        f"array({', '.join(ratio_or_zero(hits, at_risk) for at_risk, hits in weekly_aggs)})"
    )
    no_hit_prob = " * ".join(
        f"IF(finished_weeks < {week}, 1 - element_at(rates, {week}), 1)"
        for week in WEEKS
    )
    expected_hits = f"sum(ads * IF(first_hit_week IS NULL, 1 - {no_hit_prob}, 1))"
    return (
        ad_counts.withColumn("rates", hazard_rates.scalar())
        .groupBy("cohort_week")
        .agg(
            *to_columns(
                "sum(ads) AS total_ads",
                f"sum(IF(finished_weeks < {WEEK_COUNT}, ads, 0)) AS open_ads",
                "sum(IF(first_hit_week IS NULL, 0, ads)) AS hit_ads",
                f"{percent(expected_hits, 'sum(ads)')} AS projected_hit_pct",
            )
        )
    )
