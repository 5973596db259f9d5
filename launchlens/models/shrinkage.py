"""Empirical Bayes shrinkage of campaign hit rates, using a beta-binomial model."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns, literal
from launchlens.runtime import stage

MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 1000.0

_GRID_POINTS = 200
_BISECTIONS = 50


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with ten recurrence steps followed by its asymptotic series."""
    recurrence_sum = sum(1 / (x + k) for k in range(10))
    y = x + 10
    z = 1 / (y * y)
    series = z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z / 132))))
    return np.log(y) - 0.5 / y - series - recurrence_sum


@dataclass(frozen=True)
class _LogLikelihood:
    """The log-likelihood of a prior strength s, up to a constant.

    It is the sum of `weight * (lgamma(count + s * share) - lgamma(s * share))` over the arrays.
    """

    count: np.ndarray
    share: np.ndarray
    weight: np.ndarray

    def value(self, strength: float) -> float:
        lgamma = np.vectorize(math.lgamma)
        prior = strength * self.share
        return math.fsum(self.weight * (lgamma(self.count + prior) - lgamma(prior)))

    def slope(self, strength: float) -> float:
        prior = strength * self.share
        digamma_diff = _digamma(self.count + prior) - _digamma(prior)
        return math.fsum(self.weight * self.share * digamma_diff)

    def peak_between(self, low: float, high: float) -> float:
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            low, high = (middle, high) if self.slope(middle) > 0 else (low, middle)
        return low

    def best(self) -> float:
        grid = np.geomspace(MIN_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH, _GRID_POINTS)
        is_increasing = [self.slope(strength) > 0 for strength in grid]
        local_maxima = [
            self.peak_between(grid[i], grid[i + 1])
            for i in range(len(grid) - 1)
            if is_increasing[i] and not is_increasing[i + 1]
        ]
        return float(
            max([MAX_PRIOR_STRENGTH, MIN_PRIOR_STRENGTH, *local_maxima], key=self.value)
        )


def fit_prior(campaigns: DataFrame) -> tuple[float, float]:
    """Return the overall hit rate and the maximum-likelihood prior strength.

    The likelihood needs only histograms of the hit, miss and ad counts per campaign. With n ads in
    total, each histogram has fewer than sqrt(2n) + 1 distinct values, which bounds the number of
    rows collected to the driver.
    """
    stack_args = "'hits', hit_ads, 'misses', total_ads - hit_ads, 'ads', total_ads"
    histogram = (
        campaigns.selectExpr(f"stack(3, {stack_args}) AS (kind, n)")
        .groupBy("kind", "n")
        .agg(*to_columns("count(*) AS campaigns"))
        .collect()
    )
    total_hits, total_ads = (
        sum(row.n * row.campaigns for row in histogram if row.kind == k)
        for k in ("hits", "ads")
    )
    rate = total_hits / total_ads if total_ads else 0.0
    if total_hits in (0, total_ads) or max(row.n for row in histogram) < 2:
        return rate, MAX_PRIOR_STRENGTH
    shares = {"hits": rate, "misses": 1 - rate, "ads": 1.0}
    likelihood = _LogLikelihood(
        count=np.array([row.n for row in histogram], dtype=float),
        share=np.array([shares[row.kind] for row in histogram]),
        weight=np.array(
            [
                -row.campaigns if row.kind == "ads" else row.campaigns
                for row in histogram
            ]
        ),
    )
    return rate, likelihood.best()


def shrink_hit_rates(ads: DataFrame) -> DataFrame:
    """Shrink each campaign's hit rate toward the overall rate; smaller campaigns shrink more."""
    campaigns = stage(
        ads.groupBy("campaign_id").agg(
            *to_columns("count(*) AS total_ads", "sum(hit) AS hit_ads")
        ),
        "campaign-hits",
    )
    rate, strength = fit_prior(campaigns)
    prior_ads = literal(strength)
    prior_hits = literal(strength * rate)
    return campaigns.selectExpr(
        "*",
        f"{prior_ads} AS prior_strength",
        f"(hit_ads + {prior_hits}) / (total_ads + {prior_ads}) AS shrunk_rate",
    )
