"""Naive Bayes hit classifier over tokens in the ad, ad set and campaign names at launch.

The model is a table of log-odds weights, one per token and name field, so it can be as large as
the vocabulary. The row with a null `word` holds the prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns, literal
from launchlens.operators.rows import union_by_name
from launchlens.runtime import stage

_NAME_PREFIXES = ("ad", "adset", "campaign")
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Pseudo-count of ads used to smooth each token's hit rate toward the overall rate.
_PRIOR_ADS = 100

# Log-odds that give a probability of exactly 0 or 1.
_CERTAIN_LOG_ODDS = 1000.0

# Broadcast the weights of the N most frequent tokens. Any other token accounts for at most 1/N of
# the rows, so the shuffle join on the rest has no hot key.
_COMMON_WORDS = 10_000


def _tokenize_ad_names(ads: DataFrame) -> DataFrame:
    """Return one row per ad and distinct token (`word`), prefixed with its source name field."""
    token_arrays = ", ".join(
        f"""transform(regexp_extract_all(lower(coalesce({prefix}_name_at_launch, '')), r'{_WORD_PATTERN}', 0),
                      word -> concat('{prefix}:', word))"""
        for prefix in _NAME_PREFIXES
    )
    return ads.selectExpr(
        "*", f"explode(array_distinct(concat({token_arrays}))) AS word"
    )


def _log_odds(rate: str) -> str:
    return f"(ln({rate}) - ln(1 - {rate}))"


def fit_word_model(training: DataFrame, path: str) -> None:
    """Fit and save token weights. With empty or single-class input, only the prior is nonzero."""
    (hit_rate,) = training.selectExpr("coalesce(avg(hit), 0)").first()
    if hit_rate in (0, 1):
        prior = literal(_CERTAIN_LOG_ODDS if hit_rate else -_CERTAIN_LOG_ODDS)
        weight = "0"
    else:
        prior = _log_odds(literal(hit_rate))
        smoothed_rate = (
            f"(sum(hit) + {literal(_PRIOR_ADS * hit_rate)}) / (count(*) + {_PRIOR_ADS})"
        )
        weight = f"{_log_odds(smoothed_rate)} - {prior}"
    token_weights = (
        _tokenize_ad_names(training)
        .groupBy("word")
        .agg(*to_columns(f"{weight} AS weight"))
    )
    model = union_by_name(
        token_weights, training.sparkSession.range(1).selectExpr(f"{prior} AS weight")
    )
    # Store weights as decimals so that scores do not depend on summation order.
    model.selectExpr("word", "CAST(weight AS DECIMAL(14, 9)) AS weight").write.parquet(
        path
    )


def score_with_word_model(
    ads: DataFrame, model_path: str, max_broadcast_tokens: int = _COMMON_WORDS
) -> DataFrame:
    """Return each ad's `hit_probability` from a saved model, ignoring out-of-vocabulary tokens."""
    weights = ads.sparkSession.read.schema(
        "word STRING, weight DECIMAL(14, 9)"
    ).parquet(model_path)
    prior = literal(weights.filter("word IS NULL").first().weight)
    tokens = _tokenize_ad_names(ads)
    token_counts = (
        tokens.groupBy("word").count().orderBy(["count", "word"], ascending=False)
    )
    common_weights = (
        token_counts.limit(max_broadcast_tokens)
        .join(weights, "word", "left")
        .drop("count")
    )
    common_weights = stage(common_weights, "common-words").hint("broadcast")
    rare_tokens = tokens.join(common_weights, "word", "left_anti").join(weights, "word")
    log_odds = f"double({prior} + coalesce(sum(weight), 0))"
    return (
        union_by_name(ads, tokens.join(common_weights, "word"), rare_tokens)
        .groupBy("ad_id", "cohort_week", "hit")
        .agg(*to_columns(f"1 / (1 + exp(-{log_odds})) AS hit_probability"))
    )
