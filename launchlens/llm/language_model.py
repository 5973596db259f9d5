"""Score documents with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context becomes a candidate once it reaches a minimum count. The number of contexts that precede
a given fraction of all training tokens is bounded regardless of corpus size, so that part of the
tree can be broadcast. The remaining contexts, the vocabulary and the next-token counts per state
grow with the corpus and stay in distributed tables. Each corpus chunk looks up its counts in those
tables and computes the probability of each token given its longest retained context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns, literal
from launchlens.llm import count_table, rare_contexts
from launchlens.llm.chunks import Chunk, unpack
from launchlens.llm.count_table import ENTRIES, MESSAGES, CountBatch, ShuffleHop
from launchlens.llm.rare_contexts import TableLayout
from launchlens.llm.suffix_tree import (
    ROOT,
    Contexts,
    Tree,
    combine,
    distinct,
    build_hash_lookup,
)
from launchlens.llm.tasks import Record, map_groups, map_records
from launchlens.runtime import get_shuffle_partitions, stage_with_shuffle_cleanup

# Bounds per-task memory. Does not affect results.
_TOKENS_PER_BUCKET = 2_000_000

# More passes reduce peak disk usage during scoring. Does not affect results.
_SCORING_PASSES = 3

_SCORES = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,"
    " base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class SuffixModel:
    """A fitted model: the broadcast tree, its counts and shuffle route, and the `rare` contexts."""

    tree: Tree
    counts: DataFrame
    route: list[ShuffleHop]
    rare: DataFrame
    layout: TableLayout


def fit_model(
    corpus: DataFrame,
    *,
    max_depth: int = 3,
    min_share: float = 1e-5,
    min_count: int = 10,
    min_divergence: float = 0.05,
    fan_out: int = 512,
) -> SuffixModel:
    """Fit a model on the output of `chunk_corpus`, excluding held-out documents.

    Candidates are all contexts of up to `max_depth` tokens that occur at least `min_count` times.
    A candidate is retained if its distribution diverges from its parent's by at least
    `min_divergence` nats, or if it is a suffix of a longer retained context. Counts are exact
    regardless of partitioning and `fan_out`.

    `min_share` does not affect results. Contexts that precede that fraction of all tokens are
    broadcast (at most 2 * `max_depth` / `min_share`), and the rest are never collected.

    Duplicate rows are each counted. With no training documents, every token has probability 1.
    """
    if max_depth < 0 or not 0 < min_share <= 1 or fan_out < 2:
        raise ValueError(
            "max_depth must be at least 0, fan_out at least 2, min_share in (0, 1]"
        )
    n_chunks, n_tokens = corpus.agg(
        *to_columns("count(*)", "coalesce(sum(train_tokens), 0)")
    ).first()
    threshold = max(1, min_count, min_share * n_tokens)
    tree = _build_candidate_tree(
        corpus, max_depth, min_share / 2, threshold - min_share / 2 * n_tokens
    )

    spark = corpus.sparkSession
    n_buckets = max(
        get_shuffle_partitions(spark), math.ceil(n_tokens / _TOKENS_PER_BUCKET)
    )
    route = count_table.plan_route(n_buckets, fan_out)
    messages = map_records(
        corpus, tree.in_tasks(spark, _emit_counts, route[0]), MESSAGES
    )
    aggregated = stage_with_shuffle_cleanup(
        count_table.build_count_table(messages, n_chunks, tree, route), "counts"
    )
    counts = aggregated.select("bucket", *ENTRIES)

    totals, followers = _sum_by_state(aggregated, len(tree.keys), "total", "followers")
    backoff = np.divide(followers, totals, out=np.ones(len(totals)), where=totals > 0)
    tree = tree._replace(
        totals=totals, backoff=backoff, vocabulary=int(followers[ROOT])
    )
    layout = TableLayout.of(corpus, n_tokens, max_depth)
    rare_table = rare_contexts.fit_rare_contexts(
        corpus, tree, counts, route, layout, min_count, min_divergence
    )

    retained = (_compute_kl_divergences(counts, tree) >= min_divergence) & (
        totals >= min_count
    )
    rare_parents = (
        rare_table.selectExpr("explode(parent_states) AS state").distinct().toArrow()
    )
    retained[rare_parents["state"].to_numpy()] = True
    for depth in range(max_depth, 0, -1):
        retained[tree.parents[retained & (tree.depths == depth)]] = True
    retained[ROOT] = True
    return SuffixModel(
        tree._replace(retained=retained), counts, route, rare_table, layout
    )


def score_corpus(corpus: DataFrame, model: SuffixModel) -> DataFrame:
    """Return the log10 probability of each document from `chunk_corpus`, including held-out ones.

    `score` uses the full model and `base_score` uses only the root (unigram) distribution.
    `n_known` counts the tokens seen in training, and `train_tokens` is the training set size.

    Null or empty text consists of just the end token. IDs only label the output, so rows with null
    or duplicate IDs are scored independently. Other columns are ignored, and empty input returns
    no rows.

    Lookup data is larger than the text itself, so chunks are scored in several passes, and each
    pass's shuffle files are freed before the next starts. All passes but the last run eagerly.
    """
    pass_expr = f"pmod(xxhash64(chunk), {_SCORING_PASSES})"
    *eager_subsets, last_subset = (
        corpus.filter(f"{pass_expr} = {n}") for n in range(_SCORING_PASSES)
    )
    scores = [
        stage_with_shuffle_cleanup(_score_corpus_subset(subset, model), "scores")
        for subset in eager_subsets
    ]
    return reduce(
        DataFrame.unionByName, scores, _score_corpus_subset(last_subset, model)
    )


def _score_corpus_subset(corpus: DataFrame, model: SuffixModel) -> DataFrame:
    spark = corpus.sparkSession
    tree = model.tree
    route = model.route
    requests = map_records(
        corpus, tree.in_tasks(spark, _emit_lookup_requests, route[0]), MESSAGES
    )
    count_responses = count_table.look_up(
        requests, corpus.count(), model.counts, tree, route
    )
    responses = count_responses.selectExpr("sender AS chunk", "bucket", "counts")
    rare_responses = rare_contexts.look_up(
        corpus, tree, model.rare, model.layout, _SCORING_PASSES
    )
    responses = responses.unionByName(rare_responses, allowMissingColumns=True)
    # A chunk row has a null bucket, so it sorts before its lookup responses.
    return map_groups(
        corpus.unionByName(responses, allowMissingColumns=True).repartition("chunk"),
        ["chunk"],
        ["bucket"],
        tree.in_tasks(spark, _score_chunk, route[0], model.layout),
        _SCORES,
    )


def _sum_by_state(df: DataFrame, n_states: int, *names: str) -> list[np.ndarray]:
    """Sum the named array columns by state. Each must be aligned with the `state` array."""
    aggregated = (
        df.selectExpr(f"inline(arrays_zip(state, {', '.join(names)}))")
        .groupBy("state")
        .agg(*to_columns(*(f"sum({name}) AS {name}" for name in names)))
    )
    sums = stage_with_shuffle_cleanup(aggregated, "sums").toArrow()
    return [
        np.bincount(sums["state"].to_numpy(), sums[name].to_numpy(), n_states)
        for name in names
    ]


def _build_candidate_tree(
    corpus: DataFrame, max_depth: int, slack: float, min_surplus: float
) -> Tree:
    """Build a tree of all frequent contexts, plus some that fall just below the threshold.

    Each chunk subtracts `slack` times its token count from every context count. This filters out
    rare contexts and undercounts frequent ones by at most `slack` times the total token count.
    """
    surpluses = map_records(
        corpus,
        partial(_emit_surplus_counts, max_depth, slack),
        "depth INT, key ARRAY<BIGINT>, parent ARRAY<BIGINT>, surplus ARRAY<BIGINT>",
    )
    frequent = (
        surpluses.selectExpr("depth", "inline(arrays_zip(key, parent, surplus))")
        .groupBy("depth", "key", "parent")
        .agg(*to_columns("sum(surplus) AS surplus"))
        .filter(f"surplus >= {literal(float(min_surplus))}")
    )
    sort_keys = [
        ("depth", "ascending"),
        ("surplus", "descending"),
        ("key", "ascending"),
    ]
    candidates = (
        stage_with_shuffle_cleanup(frequent, "frequent").toArrow().sort_by(sort_keys)
    )
    keys, parent_keys, depths = (
        np.insert(candidates[name].to_numpy(), ROOT, 0)
        for name in ("key", "parent", "depth")
    )
    placeholder = np.ones(len(keys))
    return Tree(
        keys,
        build_hash_lookup(keys)(parent_keys),
        depths,
        placeholder,
        placeholder,
        placeholder > 0,
    ).indexed()


def _emit_surplus_counts(
    max_depth: int, slack: float, records: Iterator[Record]
) -> Iterator[tuple]:
    for chunk in map(Chunk.training, records):
        contexts = Contexts.empty(chunk)
        prev_keys = contexts.keys.copy()
        is_frequent = np.ones(len(chunk.codes), bool)
        for depth in range(1, max_depth + 1):
            contexts = contexts.longer(is_frequent)
            unique_idx, inverse = distinct(contexts.keys)
            keys = contexts.keys[unique_idx]
            parents = prev_keys[contexts.at[unique_idx]]
            counts = np.bincount(inverse)
            prev_keys[contexts.at] = contexts.keys
            surplus = counts - int(slack * len(chunk.codes))
            yield depth, keys[surplus > 0], parents[surplus > 0], surplus[surplus > 0]
            is_frequent = surplus[inverse] > 0


def _encode_pairs(chunk: Chunk, at: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Pack the (word code, state) pair at each position in `at` into a single integer."""
    return chunk.codes[at] << 32 | states


def _distinct_pairs(
    chunk: Chunk, at: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct `_encode_pairs` values and each position's index into them."""
    unique_idx, inverse = distinct(
        chunk.codes[at] * (states.max(initial=0) + 1) + states
    )
    return _encode_pairs(chunk, at[unique_idx], states[unique_idx]), inverse


def _decode_pair_counts(
    chunk: Chunk, pairs: np.ndarray, counts: np.ndarray
) -> CountBatch:
    codes, states = np.divmod(pairs, 1 << 32)
    return CountBatch(chunk.words[codes], states, counts)


def _count_chunk_pairs(tree: Tree, chunk: Chunk) -> CountBatch:
    """Count each word of a chunk under every state its context reaches, sorted by encoded pair."""
    pairs = np.concatenate(
        [
            _encode_pairs(chunk, positions, states)
            for positions, states in tree.walk(chunk)
        ]
    )
    return _decode_pair_counts(chunk, *np.unique(pairs, return_counts=True))


def _emit_counts(
    tree: Tree, hop: ShuffleHop, records: Iterator[Record]
) -> Iterator[tuple]:
    for record in records:
        if record.train_tokens:
            yield from hop.messages(
                tree, record.chunk, _count_chunk_pairs(tree, Chunk.training(record))
            )


def _compute_kl_divergences(counts: DataFrame, tree: Tree) -> np.ndarray:
    """Compute the Kullback-Leibler divergence of each state's distribution from its parent's.

    A word with no stored count has `backoff` times its parent probability. Assuming this for every
    word gives backoff * log(backoff), and the buckets then add a correction for each stored count.
    """
    corrections = map_records(
        counts,
        tree.in_tasks(counts.sparkSession, _emit_divergence_corrections),
        "state ARRAY<BIGINT>, correction ARRAY<DOUBLE>",
    )
    (correction,) = _sum_by_state(corrections, len(tree.keys), "correction")
    return tree.backoff * np.log(tree.backoff) + correction


def _emit_divergence_corrections(
    tree: Tree, records: Iterator[Record]
) -> Iterator[tuple]:
    for words, states, counts in map(CountBatch.unpacked, records):
        parent_idx = build_hash_lookup(combine(states, words))(
            combine(tree.parents[states], words)
        )
        probs = tree.base(counts)
        for depth in range(1, tree.depths.max() + 1):
            idx = np.flatnonzero(tree.depths[states] == depth)
            parent_probs = probs[parent_idx[idx]]
            if depth == 1:
                # A frequent word's unigram count may be in another bucket, but equals its context total.
                word_states = tree.find(words[idx])
                parent_probs = np.where(
                    word_states >= 0, tree.base(tree.totals[word_states]), parent_probs
                )
            probs[idx] = tree.smoothed(states[idx], counts[idx], parent_probs)
            backoff = tree.backoff[states[idx]]
            terms = probs[idx] * np.log(
                probs[idx] / parent_probs
            ) - parent_probs * backoff * np.log(backoff)
            unique_states, inverse = np.unique(states[idx], return_inverse=True)
            yield unique_states, np.bincount(inverse, terms).astype(float)


def _emit_lookup_requests(
    tree: Tree, hop: ShuffleHop, records: Iterator[Record]
) -> Iterator[tuple]:
    for record in records:
        words, states, counts = _count_chunk_pairs(tree, Chunk.whole(record))
        yield from hop.messages(
            tree, record.chunk, CountBatch(words, states, np.zeros_like(counts))
        )


def _score_chunk(
    tree: Tree, hop: ShuffleHop, layout: TableLayout, records: Iterator[Record]
) -> Iterator[tuple]:
    record, *responses = records
    count_responses = [response for response in responses if response.totals is None]
    rare_responses = [response for response in responses if response.totals is not None]
    chunk = Chunk.whole(record)
    levels = list(tree.walk(chunk))
    requests = [_distinct_pairs(chunk, *level) for level in levels]
    pairs = np.concatenate([level_pairs for level_pairs, _ in requests])
    counts = np.zeros_like(pairs)
    request_order = np.lexsort(
        (pairs, hop.addresses(tree, _decode_pair_counts(chunk, pairs, counts)))
    )
    counts[request_order] = np.concatenate(
        [unpack(response.counts) for response in count_responses]
    )
    by_level = np.split(
        counts, np.cumsum([len(level_pairs) for level_pairs, _ in requests])
    )
    unigram_counts, *ngram_counts = (
        level_counts[inverse] for level_counts, (_, inverse) in zip(by_level, requests)
    )

    base_probs = tree.base(unigram_counts)
    probs = base_probs.copy()
    for (positions, states), pair_counts in zip(levels[1:], ngram_counts):
        probs[positions] = tree.smoothed(states, pair_counts, probs[positions])
    rare_contexts.refine_probabilities(tree, layout, chunk, rare_responses, probs)
    n_known, base_score, score = (
        np.add.reduceat(values, chunk.starts).tolist()
        for values in (np.sign(unigram_counts), np.log10(base_probs), np.log10(probs))
    )
    train_tokens = [int(tree.totals[ROOT])] * len(n_known)
    doc_metadata = record.doc_ids, record.held_out, record.lengths
    yield from zip(*doc_metadata, n_known, train_tokens, base_score, score)
