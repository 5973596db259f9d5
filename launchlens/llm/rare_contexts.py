"""A distributed table, never collected, of the suffix tree contexts too numerous to broadcast.

When a token's history extends beyond the broadcast tree, the token and its history are shuffled as
one n-gram to the bucket of the first context outside the tree. That bucket receives every
occurrence of the context and of all longer contexts with it as a suffix, so it can count and prune
them locally. There are no hot keys, because frequent contexts are in the broadcast tree and each
chunk deduplicates its n-grams before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from launchlens.llm import count_table
from launchlens.llm.chunks import END_HASH, Chunk, pack, unpack
from launchlens.llm.count_table import ENTRIES, MESSAGES, CountBatch, ShuffleHop
from launchlens.llm.suffix_tree import (
    Contexts,
    Tree,
    combine,
    distinct,
    build_hash_lookup,
    runs,
    stable_argsort,
)
from launchlens.llm.tasks import Record, map_groups, map_records
from launchlens.runtime import get_shuffle_partitions, stage_with_shuffle_cleanup

# Bounds per-task memory. Does not affect results.
_TOKENS_PER_BUCKET = 1_000_000

_NGRAM_SCHEMA = "chunk BIGINT, bucket INT, codes BINARY, words BINARY, counts BINARY"
_LEVEL_SCHEMA = (
    "bucket INT, depth INT, keys BINARY, parents BINARY, words BINARY, totals BINARY,"
    " followers BINARY, owners BINARY, counts BINARY"
)
_RESPONSE_SCHEMA = (
    "chunk BIGINT, bucket INT, totals BINARY, followers BINARY, counts BINARY"
)
_EMPTY_ARRAY = np.empty(0, np.int64)


class TableLayout(NamedTuple):
    """The bucket count and maximum context length of the rare context table."""

    buckets: int
    max_depth: int

    @classmethod
    def of(cls, corpus: DataFrame, n_tokens: int, max_depth: int) -> TableLayout:
        n_buckets = max(
            get_shuffle_partitions(corpus.sparkSession),
            math.ceil(n_tokens / _TOKENS_PER_BUCKET),
        )
        return cls(n_buckets, max_depth)


class ContextLevel(NamedTuple):
    """A bucket's contexts at one depth, with counts of the words that follow them more than once.

    `keys`, `parents` (parent keys), `totals` and `followers` have one entry per context. `words`
    and `counts` have one entry per stored count, and `owners` holds the index of its context.
    """

    keys: np.ndarray
    parents: np.ndarray
    words: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpacked(cls, record: Record) -> ContextLevel:
        values = [getattr(record, name) for name in cls._fields]
        return cls(
            *(np.frombuffer(raw, np.int64) for raw in values[:3]),
            *map(unpack, values[3:]),
        )

    def packed(self) -> tuple[bytes, ...]:
        return *(hashes.tobytes() for hashes in self[:3]), *map(pack, self[3:])

    def pairs(self) -> np.ndarray:
        """Return the hash of the (context, word) pair for each stored count."""
        return combine(self.keys[self.owners], self.words)

    def only(self, context_mask: np.ndarray) -> ContextLevel:
        """Filter contexts by `context_mask`. Counts of one discount to zero, so they are dropped."""
        count_mask = context_mask[self.owners] & (self.counts > 1)
        return ContextLevel(
            self.keys[context_mask],
            self.parents[context_mask],
            self.words[count_mask],
            self.totals[context_mask],
            self.followers[context_mask],
            (np.cumsum(context_mask) - 1)[self.owners[count_mask]],
            self.counts[count_mask],
        )


class NGrams(NamedTuple):
    """The distinct n-grams of a chunk, sorted by bucket.

    Row d of `codes` holds the token d positions back, padded with the start marker. `at` holds the
    positions of tokens whose history extends beyond the tree, and `which` maps each to its n-gram.
    """

    codes: np.ndarray
    buckets: np.ndarray
    at: np.ndarray
    which: np.ndarray

    @classmethod
    def leaving(cls, tree: Tree, layout: TableLayout, chunk: Chunk) -> NGrams:
        contexts = Contexts.empty(chunk)
        in_tree = np.ones(len(chunk.codes), bool)
        unmatched = [(_EMPTY_ARRAY, _EMPTY_ARRAY)]
        for _ in range(layout.max_depth):
            contexts = contexts.longer(in_tree)
            states = tree.find(contexts.keys)
            unmatched_idx = np.flatnonzero(states < 0)
            unmatched.append((contexts.at[unmatched_idx], contexts.keys[unmatched_idx]))
            in_tree = (states >= 0) & tree.retained[states]
        positions, keys = map(np.concatenate, zip(*unmatched))
        codes = _build_token_histories(chunk, layout.max_depth).take(positions, axis=1)
        hashes = reduce(combine, map(chunk.words.take, codes))
        buckets = keys % layout.buckets
        # Similar histories compress best when adjacent, and the hash groups identical n-grams.
        sort_key = buckets.copy()
        free_bits = 63 - layout.buckets.bit_length()
        for history, bits in zip(codes[1:], (14, 12)):
            sort_key <<= bits
            sort_key |= history & (1 << bits) - 1
            free_bits -= bits
        order = stable_argsort(sort_key << free_bits | hashes & (1 << free_bits) - 1)
        unique_idx, inverse = runs(order, hashes[order])
        buckets = buckets.astype(np.min_scalar_type(layout.buckets))
        return cls(
            codes.take(unique_idx, axis=1), buckets[unique_idx], positions, inverse
        )


def _build_token_histories(chunk: Chunk, max_depth: int) -> np.ndarray:
    """Build `NGrams.codes` for every token, reusing the final end token as the start marker."""
    codes = np.empty((max_depth + 1, len(chunk.codes)), np.int32)
    codes[0] = chunk.codes
    for depth in range(1, max_depth + 1):
        codes[depth, 1:] = codes[depth - 1, :-1]
        codes[depth, chunk.starts] = chunk.codes[-1:]
    return codes


def fit_rare_contexts(
    corpus: DataFrame,
    tree: Tree,
    counts: DataFrame,
    route: Sequence[ShuffleHop],
    layout: TableLayout,
    min_count: int,
    min_divergence: float,
) -> DataFrame:
    """Return the retained contexts outside `tree`, as one `ContextLevel` per `bucket` and `depth`.

    `counts` and `route` belong to the tree, which must not have been pruned yet. Each row's
    `parent_states` lists the tree states that are parents of its contexts.
    """
    spark = corpus.sparkSession
    ngrams = map_records(
        corpus, tree.in_tasks(spark, _emit_ngrams, layout, True), _NGRAM_SCHEMA
    )
    partitioned = ngrams.repartitionById(layout.buckets, "bucket")
    count_fn = tree.in_tasks(spark, _count_bucket, layout, min_count)
    candidates = stage_with_shuffle_cleanup(
        map_groups(partitioned, ["bucket"], [], count_fn, _LEVEL_SCHEMA), "candidates"
    )

    requests = map_records(
        candidates, tree.in_tasks(spark, _emit_parent_lookups, route[0]), MESSAGES
    )
    responses = count_table.look_up(
        requests, layout.buckets, counts, tree, route, with_keys=True
    )
    ancestor_counts = responses.selectExpr("int(sender) AS bucket", *ENTRIES)
    combined = candidates.unionByName(ancestor_counts, allowMissingColumns=True)
    retained = map_groups(
        combined.repartitionById(layout.buckets, "bucket"),
        ["bucket"],
        ["depth"],
        tree.in_tasks(spark, _prune_bucket, min_divergence),
        f"{_LEVEL_SCHEMA}, parent_states ARRAY<INT>",
    )
    return stage_with_shuffle_cleanup(retained, "contexts")


def look_up(
    corpus: DataFrame,
    tree: Tree,
    table: DataFrame,
    layout: TableLayout,
    n_passes: int = 1,
) -> DataFrame:
    """Look up n-grams in a `fit_rare_contexts` table, returning a row per `chunk` and `bucket`.

    When `corpus` is the subset for one of `n_passes` passes, each task serves that many buckets.
    """
    spark = corpus.sparkSession
    requests = map_records(
        corpus, tree.in_tasks(spark, _emit_ngrams, layout, False), _NGRAM_SCHEMA
    )
    combined = requests.unionByName(
        table.drop("parent_states"), allowMissingColumns=True
    )
    return map_groups(
        combined.repartitionById(math.ceil(layout.buckets / n_passes), "bucket"),
        ["bucket"],
        ["chunk", "depth"],
        tree.in_tasks(spark, _serve_lookups, layout),
        _RESPONSE_SCHEMA,
    )


def refine_probabilities(
    tree: Tree,
    layout: TableLayout,
    chunk: Chunk,
    responses: Sequence[Record],
    probs: np.ndarray,
) -> None:
    """Update the tree's token probabilities in place using each token's longest retained context.

    `responses` are the chunk's rows from `look_up`, sorted by bucket.
    """
    if not responses:
        return
    _, _, positions, inverse = NGrams.leaving(tree, layout, chunk)
    rare_probs, backoff = map(
        np.concatenate,
        zip(
            *(
                _compute_interpolation_weights(layout, response)
                for response in responses
            )
        ),
    )
    probs[positions] = rare_probs[inverse] + backoff[inverse] * probs[positions]


def _compute_interpolation_weights(
    layout: TableLayout, response: Record
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's probability mass from rare contexts and its backoff weight to the tree."""
    totals = unpack(response.totals).reshape(layout.max_depth, -1)
    found = totals > 0
    probs = np.zeros(totals.shape)
    backoff = np.ones(totals.shape)
    probs[found] = np.maximum(unpack(response.counts) - 1, 0) / totals[found]
    backoff[found] = unpack(response.followers) / totals[found]
    for depth in range(1, layout.max_depth):
        probs[depth] += backoff[depth] * probs[depth - 1]
    return probs[-1], backoff.prod(axis=0)


def _emit_ngrams(
    tree: Tree, layout: TableLayout, training: bool, records: Iterator[Record]
) -> Iterator[tuple]:
    """Emit n-grams by bucket, encoding frequent words as state IDs and others as 0 plus a hash."""
    for record in records:
        chunk = Chunk.training(record) if training else Chunk.whole(record)
        ngrams = NGrams.leaving(tree, layout, chunk)
        states = np.maximum(tree.find(chunk.words), 0)
        counts = np.bincount(ngrams.which)
        buckets, sizes = np.unique(ngrams.buckets, return_counts=True)
        for bucket, size, end in zip(buckets.tolist(), sizes, np.cumsum(sizes)):
            codes = ngrams.codes[:, end - size : end].ravel()
            state_ids = states.take(codes)
            packed_counts = pack(counts[end - size : end]) if training else None
            hashes = chunk.words.take(codes.compress(state_ids == 0))
            yield record.chunk, bucket, pack(state_ids), hashes.tobytes(), packed_counts


def _decode_ngrams(tree: Tree, layout: TableLayout, record: Record) -> np.ndarray:
    """Decode a message's n-grams into token hashes, laid out like `NGrams.codes`."""
    states = unpack(record.codes)
    tokens = tree.keys[states]
    tokens[np.flatnonzero(states == 0)] = np.frombuffer(record.words, np.int64)
    return tokens.reshape(layout.max_depth + 1, -1)


def _count_bucket(
    tree: Tree, layout: TableLayout, min_count: int, records: Iterator[Record]
) -> Iterator[tuple]:
    messages = list(records)
    tokens = np.hstack([_decode_ngrams(tree, layout, message) for message in messages])
    counts = np.concatenate([unpack(message.counts) for message in messages])
    active_idx = np.arange(len(counts))
    parents = np.zeros_like(counts)
    for depth in range(1, layout.max_depth + 1):
        keys = combine(parents, tokens[depth, active_idx])
        unique_idx, inverse = distinct(keys)
        totals = np.bincount(inverse, counts[active_idx])
        is_candidate = (totals >= min_count) & (tree.find(keys[unique_idx]) < 0)
        candidate_idx = np.flatnonzero(is_candidate[inverse])
        words = tokens[0, active_idx[candidate_idx]]
        pair_idx, pair_inverse = distinct(combine(keys[candidate_idx], words))
        context_idx = inverse[candidate_idx[pair_idx]]
        pair_counts = np.bincount(pair_inverse, counts[active_idx[candidate_idx]])
        followers = np.bincount(context_idx, minlength=len(unique_idx))
        level = ContextLevel(
            keys[unique_idx],
            parents[unique_idx],
            words[pair_idx],
            totals,
            followers,
            context_idx,
            pair_counts,
        )
        yield messages[0].bucket, depth, *level.only(is_candidate).packed()
        can_extend = (totals >= min_count)[inverse] & (
            tokens[depth, active_idx] != END_HASH
        )
        active_idx = active_idx[can_extend]
        parents = keys[can_extend]


def _get_ancestor_paths(
    tree: Tree, level: ContextLevel, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of counts whose parent context is in the tree, and the root-to-parent paths."""
    states = tree.find(level.parents).astype(np.int64)[level.owners]
    path = [states[states >= 0]]
    for _ in range(1, depth):
        path.insert(0, tree.parents[path[0]])
    return states >= 0, np.array(path)


def _emit_parent_lookups(
    tree: Tree, hop: ShuffleHop, records: Iterator[Record]
) -> Iterator[tuple]:
    for record in records:
        level = ContextLevel.unpacked(record)
        parent_in_tree, path = _get_ancestor_paths(tree, level, record.depth)
        words = np.tile(level.words[parent_in_tree], record.depth)
        states = path.ravel()
        unique_idx, _ = distinct(combine(states, words))
        requests = CountBatch(words, states, np.zeros_like(words)).take(
            unique_idx[np.argsort(words[unique_idx])]
        )
        yield from hop.messages(tree, record.bucket, requests)


def _compute_kl_divergences(
    tree: Tree, levels: Sequence[ContextLevel], ancestor_counts: CountBatch
) -> Iterator[np.ndarray]:
    """Yield the Kullback-Leibler divergence of each context from its parent, one array per level."""
    find_pair = build_hash_lookup(
        combine(ancestor_counts.states, ancestor_counts.words)
    )
    pairs, probs = _EMPTY_ARRAY, np.empty(0)
    for depth, level in enumerate(levels, 1):
        parent_in_tree, path = _get_ancestor_paths(tree, level, depth)
        unigram_counts, *ngram_counts = ancestor_counts.counts[
            find_pair(combine(path, level.words[parent_in_tree]))
        ]
        parent_probs = np.empty(len(level.words))
        parent_probs[parent_in_tree] = tree.base(unigram_counts)
        for states, pair_counts in zip(path[1:], ngram_counts):
            parent_probs[parent_in_tree] = tree.smoothed(
                states, pair_counts, parent_probs[parent_in_tree]
            )
        parent_pairs = combine(level.parents[level.owners], level.words)
        parent_probs[~parent_in_tree] = probs[
            build_hash_lookup(pairs)(parent_pairs[~parent_in_tree])
        ]

        backoff = level.followers / level.totals
        backoff_terms = backoff * np.log(backoff)
        pairs = level.pairs()
        probs = (level.counts - 1) / level.totals[level.owners] + backoff[
            level.owners
        ] * parent_probs
        terms = (
            probs * np.log(probs / parent_probs)
            - parent_probs * backoff_terms[level.owners]
        )
        yield backoff_terms + np.bincount(level.owners, terms, len(backoff_terms))


def _prune_bucket(
    tree: Tree, min_divergence: float, records: Iterator[Record]
) -> Iterator[tuple]:
    """Prune a bucket's contexts by divergence. Rows with a null depth are parent lookup responses."""
    rows = list(records)
    levels = [ContextLevel.unpacked(row) for row in rows if row.depth]
    responses = [CountBatch.unpacked(row) for row in rows if not row.depth]
    ancestor_counts = CountBatch(
        *map(np.concatenate, zip([_EMPTY_ARRAY] * 3, *responses))
    )
    divergences = list(_compute_kl_divergences(tree, levels, ancestor_counts))
    required_keys = _EMPTY_ARRAY
    for depth in range(len(levels), 0, -1):
        level = levels[depth - 1]
        is_divergent = divergences[depth - 1] >= min_divergence
        level = level.only(is_divergent | np.isin(level.keys, required_keys))
        required_keys = level.parents
        states = np.unique(tree.find(required_keys))
        yield rows[0].bucket, depth, *level.packed(), states[states >= 0]


def _serve_lookups(
    tree: Tree, layout: TableLayout, records: Iterator[Record]
) -> Iterator[tuple]:
    """Serve a bucket's lookup requests, returning a total of 0 for unknown contexts.

    Level rows have a null chunk, so they sort before the requests.
    """
    levels = []
    for record in records:
        if record.chunk is None:
            level = ContextLevel.unpacked(record)
            # Append a zero sentinel so that missing pairs resolve to a count of 0.
            padded_counts = np.append(level.counts, 0)
            levels.append(
                (
                    level,
                    build_hash_lookup(level.keys),
                    build_hash_lookup(level.pairs()),
                    padded_counts,
                )
            )
            continue
        words, *history = _decode_ngrams(tree, layout, record)
        totals = np.zeros((layout.max_depth, len(words)), np.int64)
        keys = np.zeros_like(words)
        followers, counts = [_EMPTY_ARRAY], [_EMPTY_ARRAY]
        for (
            (level, find_context, find_pair, padded_counts),
            tokens,
            level_totals,
        ) in zip(levels, history, totals):
            keys = combine(keys, tokens)
            context_idx = find_context(keys)
            matched_idx = np.flatnonzero(context_idx >= 0)
            level_totals[matched_idx] = level.totals[context_idx[matched_idx]]
            followers.append(level.followers[context_idx[matched_idx]])
            counts.append(
                padded_counts[find_pair(combine(keys[matched_idx], words[matched_idx]))]
            )
        columns = map(np.concatenate, (totals, followers, counts))
        yield record.chunk, record.bucket, *map(pack, columns)
