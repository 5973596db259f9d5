"""Models that predict hit probability and later revenue from an ad's first days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.metrics import hits_in_any_week, is_hit, roas
from launchlens.functions.sqltext import to_columns, literal
from launchlens.runtime import cached
from launchlens.settings import Settings

HIT_OBSERVATION_DAYS = 3
REVENUE_OBSERVATION_DAYS = 7

_RIDGE_PENALTY = 0.01

# Task completion order changes the low-order bits of a fit, so round results for reproducibility.
_DIGITS = 6

# ln(1 + revenue) for the largest three-week revenue that the money columns can hold.
_MAX_LOG_REVENUE = 31


def build_early_features(
    window_days: DataFrame, observation_days: int, settings: Settings
) -> DataFrame:
    """Return each ad's `features` over its first `observation_days`, `hit` and `later_revenue`."""
    is_observed = f"age_days < {observation_days}"
    in_second_half = (
        f"age_days >= {observation_days - observation_days // 2} AND {is_observed}"
    )
    daily_exprs = {
        "seen_spend": f"IF({is_observed}, spend, 0)",
        "seen_purchases": f"IF({is_observed}, purchases, 0)",
        "seen_revenue": f"IF({is_observed}, revenue, 0)",
        "spending_days": f"int({is_observed} AND spend > 0)",
        "late_spend": f"IF({in_second_half}, spend, 0)",
        "late_revenue": f"IF({in_second_half}, revenue, 0)",
        "still_running": f"int(age_days = {observation_days - 1} AND spend > 0)",
        "later_revenue": "IF(week_offset > 1, revenue, 0)",
    }
    sum_exprs = [f"sum({expr}) AS {name}" for name, expr in daily_exprs.items()]
    key_cols = ("ad_id", "cohort_week", "first_spend_date")
    return (
        window_days.groupBy(*key_cols)
        .agg(*to_columns(f"int({hits_in_any_week(settings)}) AS hit", *sum_exprs))
        .selectExpr(
            *key_cols,
            "hit",
            "double(greatest(later_revenue, 0)) AS later_revenue",
            f"array({', '.join(_feature_exprs(observation_days, settings))}) AS features",
        )
        .withColumn("features", array_to_vector(F.col("features")))
    )


def _feature_exprs(observation_days: int, settings: Settings) -> list[str]:
    """Return feature expressions for volume, ROAS, activity and progress toward hit thresholds."""

    def log1p_expr(amount: str) -> str:
        return f"log1p(greatest(double({amount}), 0))"

    def progress_expr(amount: str, threshold: float) -> str:
        return (
            f"least(greatest(try_divide(double({amount}), {literal(threshold)}), 0), 1)"
        )

    purchases_progress = progress_expr("seen_purchases", float(settings.min_purchases))
    roas_progress = progress_expr(
        roas("seen_revenue", "seen_spend"), float(settings.min_roas)
    )
    weekly_run_rate = f"seen_purchases * 7 / {observation_days}"
    return [
        *map(
            log1p_expr,
            (
                "seen_spend",
                "seen_purchases",
                "seen_revenue",
                "late_spend",
                "late_revenue",
            ),
        ),
        log1p_expr("double(seen_revenue) / greatest(double(seen_spend), 1)"),
        "double(spending_days)",
        "double(still_running)",
        f"still_running * {log1p_expr('seen_revenue')}",
        f"{purchases_progress} * {roas_progress}",
        f"double({is_hit(settings, 'seen_spend', 'seen_purchases', 'seen_revenue')})",
        f"double({is_hit(settings, 'seen_spend', weekly_run_rate, 'seen_revenue')})",
    ]


def _fit_and_save(
    estimator: LogisticRegression | LinearRegression, examples: DataFrame, path: str
) -> bool:
    # Every iteration scans all partitions, so rebalance them to match the training set size.
    with cached(examples.hint("rebalance")) as cached_examples:
        if not cached_examples.count():
            return False
        estimator.fit(cached_examples).save(path)
    return True


def fit_hit_model(training: DataFrame, path: str) -> str | None:
    """Fit and save a logistic regression for `hit`. Return `path`, or `None` for empty input."""
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, family="binomial", tol=1e-4)
    return (
        path
        if _fit_and_save(
            estimator, training.selectExpr("features", "hit AS label"), path
        )
        else None
    )


def score_hits(ads: DataFrame, model_path: str | None) -> DataFrame:
    """Add `hit_probability` from a saved model, or 0 if `model_path` is `None`."""
    if model_path is None:
        return ads.selectExpr("*", "0D AS hit_probability")
    scored = LogisticRegressionModel.load(model_path).transform(ads)
    probability = F.round(vector_to_array(F.col("probability"))[1], _DIGITS)
    return scored.select(*ads.columns, probability.alias("hit_probability"))


def fit_revenue_model(training: DataFrame, path: str) -> str | None:
    """Fit and save a ridge regression for ln(1 + `later_revenue`).

    Return `path`, or `None` for empty input.
    """
    estimator = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    examples = training.selectExpr("features", "log1p(later_revenue) AS label")
    return path if _fit_and_save(estimator, examples, path) else None


def score_revenue(ads: DataFrame, model_path: str | None) -> DataFrame:
    """Add `predicted_revenue` from a saved model, or 0 if `model_path` is `None`."""
    if model_path is None:
        return ads.selectExpr("*", "0D AS predicted_revenue")
    clipped_prediction = (
        f"least(greatest(round(prediction, {_DIGITS}), 0), {_MAX_LOG_REVENUE})"
    )
    scored = LinearRegressionModel.load(model_path).transform(ads)
    return scored.selectExpr(
        *ads.columns, f"expm1({clipped_prediction}) AS predicted_revenue"
    )
