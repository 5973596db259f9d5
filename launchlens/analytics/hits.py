"""Reports on hit rates, time to first hit and cost per hit.

`weeks` is the output of `cohorts.ad_weeks`; `ads` is the output of `cohorts.aggregate_ad_outcomes`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlens.functions.dates import finished_weeks
from launchlens.functions.metrics import (
    METRIC_OUTPUT_EXPRS,
    METRICS,
    meets_min_roas,
    percent,
    ratio,
    ratio_or_zero,
    roas,
    sums,
)
from launchlens.functions.sqltext import to_columns, literal
from launchlens.operators.ranking import number_rows
from launchlens.operators.rows import union_by_name, top_n_per_key
from launchlens.settings import WEEKS

PURCHASE_THRESHOLDS = (1, 5, 10, 20, 50)
ROAS_THRESHOLDS = tuple(map(Decimal, ("1.0", "1.2", "1.4", "2.0", "3.0")))


def sweep_hit_thresholds(
    weeks: DataFrame,
    min_purchases: Sequence[int] = PURCHASE_THRESHOLDS,
    min_roas: Sequence[Decimal] = ROAS_THRESHOLDS,
) -> DataFrame:
    """Compute each cohort's hit rate for every combination of purchase and ROAS thresholds.

    For each ROAS threshold, an ad is reduced to its maximum purchases in a qualifying week, which
    is enough to evaluate every purchase threshold. Only the aggregated cohort rows are exploded.
    """
    max_purchase_exprs = [
        f"max(purchases) FILTER (WHERE {meets_min_roas(roas_threshold)}) AS best_{i}"
        for i, roas_threshold in enumerate(min_roas)
    ]
    threshold_structs = ", ".join(
        f"""struct({literal(purchase_threshold)} AS min_purchases, {literal(roas_threshold)} AS min_roas,
                   count_if(best_{i} >= {literal(purchase_threshold)}) AS hit_ads)"""
        for purchase_threshold in min_purchases
        for i, roas_threshold in enumerate(min_roas)
    )
    return (
        weeks.groupBy("ad_id", "cohort_week")
        .agg(*to_columns(*max_purchase_exprs))
        .groupBy("cohort_week")
        .agg(
            *to_columns("count(*) AS total_ads", f"array({threshold_structs}) AS cells")
        )
        .selectExpr("cohort_week", "total_ads", "inline(cells)")
        .selectExpr(
            "cohort_week",
            "min_purchases",
            "min_roas",
            "total_ads",
            "hit_ads",
            f"{percent('hit_ads', 'total_ads')} AS hit_pct",
        )
    )


def rollup_ad_results(ads: DataFrame) -> DataFrame:
    """Roll up results by ad set, by campaign and overall; empty input still yields a total row."""
    measures = sums("total_ads", "hit_ads", *METRICS)
    adsets = ads.groupBy("campaign_id", "adset_id").agg(
        *to_columns(
            "count(*) AS total_ads", "count_if(hit = 1) AS hit_ads", *sums(*METRICS)
        )
    )
    campaigns = adsets.groupBy("campaign_id").agg(*to_columns(*measures))
    return union_by_name(
        adsets.selectExpr("'adset' AS grain", "*"),
        campaigns.selectExpr("'campaign' AS grain", "*"),
        campaigns.selectExpr("'total' AS grain", *measures),
    ).selectExpr(
        "grain",
        "campaign_id",
        "adset_id",
        "total_ads",
        "hit_ads",
        *METRIC_OUTPUT_EXPRS,
        f"{roas()} AS roas",
    )


def get_top_hits(ads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each cohort's top hits by revenue, breaking ties by lower spend, then lower ad id."""
    ranked = top_n_per_key(
        ads.filter("hit = 1"), ["cohort_week"], "revenue DESC, spend, ad_id", top_n
    )
    return ranked.selectExpr(
        "cohort_week",
        "place",
        "ad_id",
        "ad_name_at_launch",
        "first_hit_week",
        *METRIC_OUTPUT_EXPRS,
        f"{roas()} AS roas",
    )


def count_state_transitions(weeks: DataFrame) -> DataFrame:
    """Count each cohort's week-to-week ad transitions between 'hit', 'miss' and 'absent'."""
    state_exprs = [
        f"""CASE max(hit_bucket) FILTER (WHERE week_offset = {week})
            WHEN 1 THEN 'hit' WHEN 0 THEN 'miss' ELSE 'absent' END AS state_{week}"""
        for week in WEEKS
    ]
    transitions = [f"{week}, state_{week}, state_{week + 1}" for week in WEEKS[:-1]]
    from_state_window = "OVER (PARTITION BY cohort_week, from_week, from_state)"
    return (
        weeks.groupBy("ad_id", "cohort_week")
        .agg(*to_columns(*state_exprs))
        .selectExpr(
            "cohort_week",
            f"stack({len(transitions)}, {', '.join(transitions)}) AS (from_week, from_state, to_state)",
        )
        .groupBy("cohort_week", "from_week", "from_state", "to_state")
        .agg(*to_columns("count(*) AS ad_count"))
        .selectExpr("*", f"ad_count / sum(ad_count) {from_state_window} AS share")
    )


def first_hit_agg_exprs(week: int, weight: str = "1") -> tuple[str, str]:
    """Return SQL aggregates for the at-risk and first-hit counts among ads that completed `week`.

    Input rows must have `finished_weeks` and `first_hit_week`; each row represents `weight` ads.
    """
    at_risk = f"finished_weeks >= {week} AND coalesce(first_hit_week, {week}) >= {week}"
    first_hit = f"finished_weeks >= {week} AND first_hit_week = {week}"
    return f"sum(IF({at_risk}, {weight}, 0))", f"sum(IF({first_hit}, {weight}, 0))"


def compute_first_hit_curves(ads: DataFrame, run_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of each campaign's cumulative hit rate by week.

    Ads are right-censored after their last completed week, so recent launches are not counted
    as misses.
    """
    weekly_structs = ", ".join(
        "struct({} AS week_offset, {} AS at_risk, {} AS first_hits)".format(
            week, *first_hit_agg_exprs(week)
        )
        for week in WEEKS
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("week_offset")
    survival_prob = F.product(
        F.expr(f"1 - {ratio_or_zero('first_hits', 'at_risk')}")
    ).over(campaign_window)
    return (
        ads.selectExpr(
            "*", f"{finished_weeks('first_spend_date', run_date)} AS finished_weeks"
        )
        .groupBy("campaign_id")
        .agg(*to_columns(f"array({weekly_structs}) AS tallies"))
        .selectExpr("campaign_id", "inline(tallies)")
        .withColumn("hit_share", 1 - survival_prob)
    )


def compute_cost_per_hit(ads: DataFrame, trailing_weeks: int = 4) -> DataFrame:
    """Compute cost per hit for each cohort and over a trailing window of calendar weeks."""
    cohort_totals = ads.groupBy("cohort_week").agg(
        *to_columns(
            "count(*) AS total_ads",
            "count_if(hit = 1) AS hit_ads",
            "sum(spend) AS spend",
            "sum(IF(hit = 0, spend, 0)) AS miss_spend",
        )
    )
    # Explode each cohort into the weeks it contributes to, avoiding an unpartitioned window.
    exploded = cohort_totals.selectExpr(
        "*", f"explode(sequence(0, {literal(trailing_weeks - 1)})) AS weeks_on"
    )
    return (
        exploded.groupBy(
            *to_columns("date_add(cohort_week, 7 * weeks_on) AS cohort_week")
        )
        .agg(
            *to_columns(
                *(
                    f"max(IF(weeks_on = 0, {name}, NULL)) AS {name}"
                    for name in cohort_totals.columns[1:]
                ),
                f"{ratio('sum(spend)', 'sum(hit_ads)')} AS trailing_cost_per_hit",
            )
        )
        .filter("total_ads IS NOT NULL")
        .selectExpr(
            "cohort_week",
            "total_ads",
            "hit_ads",
            "double(spend) AS spend",
            "double(miss_spend) AS miss_spend",
            f"{ratio('spend', 'hit_ads')} AS cost_per_hit",
            "trailing_cost_per_hit",
        )
    )


def rank_ads_by_revenue(ads: DataFrame) -> DataFrame:
    """Rank ads with positive revenue, highest first, with cumulative shares of revenue and ads."""
    ads_with_revenue = ads.filter("revenue > 0").select(
        "ad_id", "cohort_week", "revenue"
    )
    return number_rows(
        ads_with_revenue, [F.desc("revenue"), "ad_id"], amount="revenue"
    ).selectExpr(
        "ad_id",
        "cohort_week",
        "position AS place",
        "double(revenue) AS revenue",
        f"{ratio('running_amount', 'amount_total')} AS revenue_share",
        f"{ratio('position', 'row_total')} AS ad_share",
    )
