"""Calibration of predicted hit probabilities against observed hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns, literal


def compute_reliability_curve(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return mean prediction, hit rate and Brier score per equal-width `hit_probability` bin."""
    bins_sql = literal(num_bins)
    bin_start_expr = f"least(floor(hit_probability * {bins_sql}), {bins_sql} - 1) / {bins_sql} AS band_from"
    return scored.groupBy(*to_columns(bin_start_expr)).agg(
        *to_columns(
            "count(*) AS total_ads",
            "avg(hit_probability) AS mean_probability",
            "avg(hit) AS hit_rate",
            "avg(pow(hit_probability - hit, 2)) AS brier_score",
        )
    )
