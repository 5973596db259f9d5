"""Marginal return on ad spend, controlling for ad quality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.metrics import ratio, sums
from launchlens.functions.sqltext import to_columns, literal


def estimate_marginal_roas(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Estimate each campaign's slope of daily revenue on daily spend, with ad fixed effects.

    The slope is the pooled within-ad covariance divided by the pooled within-ad variance, so two
    aggregations fit every campaign at once.
    """
    return (
        daily.filter("spend > 0 AND campaign_id IS NOT NULL")
        .selectExpr("campaign_id", "ad_id", "spend", "coalesce(revenue, 0) AS revenue")
        .groupBy("campaign_id", "ad_id")
        .agg(
            *to_columns(
                "count(*) AS days",
                *sums("spend", "revenue"),
                "regr_sxy(revenue, spend) AS comovement",
                "regr_sxx(revenue, spend) AS variation",
            )
        )
        .groupBy("campaign_id")
        .agg(
            *to_columns(
                "sum(days) AS ad_days",
                "count(*) AS ad_count",
                f"{ratio('sum(revenue)', 'sum(spend)')} AS average_roas",
                f"{ratio('sum(comovement)', 'sum(variation)')} AS marginal_roas",
            )
        )
        .filter(f"ad_days >= {literal(min_days)}")
    )
