"""Score toxicity with a weighted lexicon, and learn the lexicon from labelled documents."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions.sqltext import array_literal, to_columns, literal, once
from launchlens.llm.columns import TEXT_BYTES_EXPR, restore_columns, stash_columns
from launchlens.llm.lexicon import Lexicon, LexiconMatcher
from launchlens.llm.tasks import map_values
from launchlens.runtime import stage

# Pseudocount added to every word count, so a single match cannot dominate a very short text.
LENGTH_PRIOR = 100

# Assume 1 in 3,000 candidate terms is toxic, and that 90% of its occurrences are in toxic texts.
_PRIOR_LOG_ODDS = -math.log(3000)
_TERM_PRECISION = 0.9
_MIN_WEIGHT = 0.2

# A stem needs support from many words, so each word contributes at most this many documents.
_STEM_VOTES = 3
_STEM_LENGTHS = range(3, 9)

_DENSITY_BINS = 1000


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, `predicted` (1 if score >= 0.5) and `n_matches`.

    Match density is the sum of matched weights in the folded text, divided by its word count plus
    `LENGTH_PRIOR`. The score is r^2 / (1 + r^2), where r is the density divided by the lexicon's
    threshold. No shuffle is required.

    Null or empty text scores 0. Ids are not read, so rows with null or duplicate ids are scored
    independently. Other columns pass through, and empty input returns no rows.
    """
    odds_expr = f"pow(density / {literal(float(lexicon.threshold))}, 2)"
    scored_df = (
        stash_columns(docs, evidence=_compute_match_stats(docs, lexicon))
        .selectExpr("*", once("evidence"))
        .selectExpr("*", f"{odds_expr} / (1 + {odds_expr}) AS score")
    )
    return restore_columns(
        scored_df,
        docs,
        score="score",
        predicted="int(score >= 0.5)",
        n_matches="matches",
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rows `score_toxicity` predicts as clean, unchanged. Null text counts as clean."""
    match_stats_df = stash_columns(docs, evidence=_compute_match_stats(docs, lexicon))
    return restore_columns(
        match_stats_df.filter(
            f"evidence.density < {literal(float(lexicon.threshold))}"
        ),
        docs,
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    start: Lexicon = Lexicon(),
    max_examples: int = 50_000,
    max_entries: int = 20_000,
) -> Lexicon:
    """Extend `start` with terms, exceptions and a threshold fitted to `labels` (`doc_id`, `toxic`).

    At most `max_examples` labels are sampled by id hash and broadcast-joined to their texts. At
    most `max_entries` terms and `max_entries` exceptions are learned. Terms are words and word
    stems, each weighted by the probability that it indicates toxic text. Exceptions are words and
    bigrams that match a term but occur only in clean texts. Duplicates and near-duplicates count
    once.

    Null labels, null ids and labels without a matching document are ignored, and an id with
    conflicting labels is treated as toxic. Returns `start` unless there are words from both toxic
    and clean examples to compare.
    """
    examples = _sample_labelled_examples(docs, labels, max_examples)
    word_counts_df = stage(
        _deduplicate_examples(examples)
        .selectExpr("toxic", "explode(array_distinct(split(trim(text), ' '))) AS word")
        .filter("word <> ''")
        .groupBy("word")
        .agg(
            *to_columns(
                "count_if(toxic) AS in_toxic", "count_if(NOT toxic) AS in_clean"
            )
        ),
        "words",
    )
    toxic_total, clean_total = word_counts_df.agg(
        *to_columns("sum(in_toxic)", "sum(in_clean)")
    ).first()
    if not toxic_total or not clean_total:
        return start
    terms = _learn_term_weights(
        word_counts_df, toxic_total / (toxic_total + clean_total), max_entries
    )
    lexicon = replace(start, terms=terms | dict(start.terms))
    exceptions = (*start.exceptions, *_learn_exceptions(examples, lexicon, max_entries))
    lexicon = replace(lexicon, exceptions=exceptions)
    return replace(lexicon, threshold=_select_threshold(examples, lexicon))


def _map_with_matcher(
    docs: DataFrame, lexicon: Lexicon, func: Callable, result_type: str
) -> Column:
    """Return a column that evaluates `func(matcher, folded)` for each text."""
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(
        (dict(lexicon.terms), lexicon.exceptions)
    )

    def process_text(matcher: LexiconMatcher, text: bytes):
        return func(matcher, matcher.fold(text.decode(errors="replace")))

    return map_values(
        TEXT_BYTES_EXPR,
        lambda: partial(process_text, LexiconMatcher(*lexicon_broadcast.value)),
        result_type,
    )


def _compute_match_stats(docs: DataFrame, lexicon: Lexicon) -> Column:
    def compute_stats(matcher: LexiconMatcher, folded: str) -> tuple[float, int]:
        hits = matcher.hits(folded)
        return sum(hits.values()) / (folded.count(" ") - 1 + LENGTH_PRIOR), len(hits)

    return _map_with_matcher(
        docs, lexicon, compute_stats, "STRUCT<density: DOUBLE, matches: BIGINT>"
    )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return the `doc_id`, `toxic` flag and folded `text` of at most `limit` labelled documents."""
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*to_columns("max(boolean(toxic)) AS toxic"))
        .orderBy(*to_columns("xxhash64(doc_id)", "doc_id"))
        .limit(limit)
    )
    folded = _map_with_matcher(docs, Lexicon(), lambda _, text: text, "STRING")
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return stage(
        labelled_df.select("doc_id", "toxic", folded.alias("text")), "examples"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share most sampled trigrams with lower-id examples of the same label."""
    trigram_hashes = "transform(words, (word, n) -> xxhash64(word, get(words, n + 1), get(words, n + 2)))"
    signatures_df = examples.selectExpr(
        "doc_id", "toxic", "split(trim(text), ' ') AS words"
    ).selectExpr(
        "doc_id",
        "toxic",
        f"array_distinct(filter({trigram_hashes}, hash -> hash % 8 = 0)) AS marks",
    )
    novel_ids_df = (
        signatures_df.selectExpr("doc_id", "toxic", "size(marks) AS total", "marks")
        .selectExpr("*", "explode_outer(marks) AS mark")
        .groupBy(*to_columns("toxic", "coalesce(mark, doc_id)"))
        .agg(*to_columns("min(doc_id) AS doc_id", "min_by(total, doc_id) AS total"))
        .groupBy("doc_id")
        .agg(*to_columns("2 * count(*) >= max(total) AS novel"))
        .filter("novel")
    )
    return examples.join(F.broadcast(novel_ids_df), "doc_id", "left_semi")


def _learn_term_weights(
    word_counts_df: DataFrame, base_rate: float, limit: int
) -> dict[str, float]:
    """Weight terms by Bayes' rule: 'indicates toxicity' vs. 'in toxic text at the base rate'."""
    precision = base_rate + (1 - base_rate) * _TERM_PRECISION
    log_likelihood_ratio = (
        f"in_toxic * {literal(math.log(precision / base_rate))}"
        f" + in_clean * {literal(math.log(1 - _TERM_PRECISION))}"
    )
    word_weight = f"if(term = word, 1, least(1, {_STEM_VOTES} / (in_toxic + in_clean)))"
    # Sum as decimals so the result does not depend on aggregation order.
    log_odds = f"{literal(_PRIOR_LOG_ODDS)} + sum(CAST(({log_likelihood_ratio}) * {word_weight} AS DECIMAL(18, 6)))"
    stem_lengths = (
        f"filter({array_literal(_STEM_LENGTHS)}, chars -> chars <= length(word))"
    )
    stems = f"transform({stem_lengths}, chars -> concat(left(word, chars), '*'))"
    top_terms_df = (
        word_counts_df.selectExpr("*", f"explode(array_append({stems}, word)) AS term")
        .groupBy("term")
        .agg(*to_columns(f"{log_odds} AS log_odds", "count_if(in_toxic > 0) AS forms"))
        .filter("forms > 2 OR NOT endswith(term, '*')")
        .selectExpr("*", "1 / (1 + exp(-log_odds)) AS weight")
        .filter(f"weight >= {_MIN_WEIGHT}")
        .orderBy(F.desc("log_odds"), "term")
        .limit(limit)
    )
    return {row.term: row.weight for row in top_terms_df.collect()}


def _extract_match_contexts(matcher: LexiconMatcher, folded: str) -> list[str]:
    """Return each matched word and the bigrams it forms with the previous and next words."""
    phrases = set()
    for start in matcher.hits(folded):
        end = folded.index(" ", start + 1)
        prev_start = max(0, folded.rfind(" ", 0, start))
        next_end = max(end, folded.find(" ", end + 1))
        phrases |= {
            folded[start + 1 : end],
            folded[prev_start + 1 : end],
            folded[start + 1 : next_end],
        }
    return sorted(phrases)


def _learn_exceptions(examples: DataFrame, lexicon: Lexicon, limit: int) -> list[str]:
    phrases = _map_with_matcher(
        examples, lexicon, _extract_match_contexts, "ARRAY<STRING>"
    )
    clean_phrases_df = (
        examples.select("toxic", F.explode_outer(phrases).alias("phrase"))
        .groupBy("phrase")
        .agg(
            *to_columns(
                "count_if(toxic) AS in_toxic", "count_if(NOT toxic) AS in_clean"
            )
        )
        .filter("phrase IS NOT NULL AND in_toxic = 0 AND in_clean >= 2")
        .orderBy(F.desc("in_clean"), "phrase")
        .limit(limit)
    )
    return [row.phrase for row in clean_phrases_df.collect()]


def _select_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the median of the thresholds within one standard error of the lowest error count.

    Candidate thresholds come from a histogram of the square root of match density.
    """
    histogram_df = (
        examples.select(
            "toxic", _compute_match_stats(examples, lexicon).alias("evidence")
        )
        .groupBy(
            *to_columns(
                "int(toxic)", f"int(least(sqrt(evidence.density), 1) * {_DENSITY_BINS})"
            )
        )
        .count()
    )
    counts = np.zeros((2, _DENSITY_BINS + 1))
    for toxic, bin_index, count in histogram_df.collect():
        counts[toxic, bin_index] = count
    clean_below, toxic_below = counts.cumsum(axis=1)
    errors = toxic_below + clean_below[-1] - clean_below
    best_bins = np.flatnonzero(errors <= errors.min() + math.sqrt(errors.min()))
    return float((best_bins[len(best_bins) // 2] + 1) / _DENSITY_BINS) ** 2
