"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from launchlens.functions.names import creative_key
from launchlens.functions.sqltext import array_literal, to_columns, literal
from launchlens.operators.rows import build_date_spine, union_by_name
from launchlens.settings import DateRange

# 2^14 registers give distinct counts with a standard error of about 0.8%.
_HLL_BITS = 14

# Quantiles have a relative rank error of at most 1/2,000.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (25, 50, 75, 95)

# Pre-merge frequent-item sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_rolling_activity(
    daily: DataFrame, date_range: DateRange, trailing_days: int = 28
) -> DataFrame:
    """Compute daily rolling counts of spending ad-days and approximate distinct ads and ad sets.

    HyperLogLog sketches are built once per day; trailing windows merge sketches instead of rows.
    """

    def hll_sketch_expr(column: str, alias: str) -> str:
        # Hash the ids because the sketch ignores empty strings.
        hashed = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_agg({hashed}, {_HLL_BITS}) AS {alias}"

    max_offset = literal(trailing_days - 1)
    start = literal(date_range.first)
    end = literal(date_range.last)
    window_sketches = (
        daily.filter(
            f"spend > 0 AND date_start BETWEEN date_sub({start}, {max_offset}) AND {end}"
        )
        .groupBy("date_start")
        .agg(
            *to_columns(
                "count(*) AS n",
                hll_sketch_expr("ad_id", "ads"),
                hll_sketch_expr("adset_id", "adsets"),
            )
        )
        .selectExpr(
            f"explode(sequence(date_start, date_add(date_start, {max_offset}))) AS date_start",
            "n",
            "ads",
            "adsets",
        )
        .filter(date_range.covers("date_start"))
    )
    return (
        union_by_name(build_date_spine(daily.sparkSession, date_range), window_sketches)
        .groupBy("date_start")
        .agg(
            *to_columns(
                "coalesce(sum(n), 0) AS ad_days",
                "hll_sketch_estimate(hll_union_agg(ads)) AS active_ads",
                "hll_sketch_estimate(hll_union_agg(adsets)) AS active_adsets",
            )
        )
    )


def estimate_roas_quantiles(weeks: DataFrame) -> DataFrame:
    """Estimate ROAS quantiles per cohort and week; a null `cohort_week` denotes all cohorts."""
    probabilities = array_literal(percentile / 100 for percentile in _PERCENTILES)
    return (
        weeks.filter("spend > 0")
        .selectExpr(
            "explode(array(cohort_week, NULL)) AS cohort_week", "week_offset", "roas"
        )
        .groupBy("cohort_week", "week_offset")
        .agg(
            *to_columns(
                "count(*) AS ad_weeks",
                f"percentile_approx(roas, {probabilities}, {_QUANTILE_ACCURACY}) AS quantiles",
            )
        )
        .selectExpr(
            "cohort_week",
            "week_offset",
            "ad_weeks",
            *(
                f"quantiles[{i}] AS roas_p{percentile}"
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def find_frequent_creatives(daily: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find creatives with at least `min_share` of all spending ad-days and estimate their counts.

    The estimation error is below `min_share` / 4, so every qualifying creative is returned and
    any with a share below `min_share` / 2 is excluded.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        daily.filter("spend > 0")
        .selectExpr(f"{creative_key('ad_name')} AS creative")
        .filter("creative IS NOT NULL")
        .selectExpr(
            "creative", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *to_columns(
                "count(*) AS n",
                f"approx_top_k_accumulate(creative, {max_tracked}) AS top",
            )
        )
        # Combining zero sketches fails; group by a constant so empty input returns no rows instead.
        .groupBy(*to_columns("'all' AS scope"))
        .agg(
            *to_columns(
                "sum(n) AS total_ad_days",
                f"approx_top_k_combine(top, {max_tracked}) AS top",
            )
        )
        .selectExpr("total_ad_days", f"inline(approx_top_k_estimate(top, {top_k}))")
        .filter(f"count >= {literal(0.75 * min_share)} * total_ad_days")
        .selectExpr("item AS creative", "count AS ad_days", "total_ad_days")
    )
