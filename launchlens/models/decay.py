"""Ad fatigue model: purchases = spend * ad factor * age factor, with age in days since launch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from launchlens.functions.metrics import ratio, ratio_or_zero
from launchlens.functions.sqltext import array_literal, to_columns, literal
from launchlens.runtime import stage_for_reuse
from launchlens.settings import WINDOW_DAYS


def fit_age_factors(window_days: DataFrame, iterations: int = 20) -> DataFrame:
    """Return ad-days, purchases and the fitted factor (relative to launch day) for each ad age.

    The fit alternates between ad factors and age factors. Each ad is packed into one row of at
    most 28 days, so its factor is computed within the row. Each iteration is a single scan that
    returns 28 aggregates without shuffling ad rows.
    """
    day_struct = (
        "struct(age_days, double(spend) AS spend, greatest(purchases, 0) AS purchases)"
    )
    ads = stage_for_reuse(
        window_days.filter("spend > 0")
        .groupBy("ad_id")
        .agg(
            *to_columns(
                f"collect_list({day_struct}) AS days",
                "sum(greatest(purchases, 0)) AS ad_purchases",
            )
        )
        .drop("ad_id"),
        "ad-ages",
    )
    age_factors = [1.0] * WINDOW_DAYS
    for _ in range(iterations):
        age_factors = _refit_factors(ads, age_factors)
    relative_factor = ratio(
        f"{array_literal(age_factors)}[age_days]", literal(age_factors[0])
    )
    return (
        ads.selectExpr("inline(days)")
        .groupBy("age_days")
        .agg(*to_columns("count(*) AS ad_days", "sum(purchases) AS purchases"))
        .selectExpr("*", f"{relative_factor} AS age_factor")
    )


def _refit_factors(ads: DataFrame, age_factors: Sequence[float]) -> list[float]:
    """Fit the ad factors given `age_factors`, then return age factors refitted to them."""
    weighted_spend = f"d.spend * {array_literal(age_factors)}[d.age_days]"
    exposure = f"aggregate(days, 0D, (total, d) -> total + {weighted_spend})"
    factor_by_age = dict(
        ads.selectExpr("days", "ad_purchases", f"{exposure} AS exposure")
        .selectExpr(
            f"{ratio_or_zero('ad_purchases', 'exposure')} AS ad_factor", "inline(days)"
        )
        .groupBy("age_days")
        .agg(*to_columns(ratio_or_zero("sum(purchases)", "sum(spend * ad_factor)")))
        .collect()
    )
    return [factor_by_age.get(age, 0.0) for age in range(WINDOW_DAYS)]
