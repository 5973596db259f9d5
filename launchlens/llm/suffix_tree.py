"""State representation and traversal for a probabilistic suffix tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from launchlens.llm.chunks import Chunk
from launchlens.llm.tasks import RecordMapper

ROOT = 0

# An odd multiplier; sums and products of hashes wrap around at 64 bits.
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into one hash per pair."""
    return first * _HASH_MULTIPLIER + second


def build_hash_lookup(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the index of each query hash in `keys`, or -1 if absent.

    Hashes are uniformly distributed, so their leading bits give their sorted position to within a
    few linear probes.
    """
    order = np.argsort(keys)
    sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
    original_indices = np.append(order, -1)
    bucket_bits = len(keys).bit_length() + 2
    shift = 64 - bucket_bits
    bucket_offset = 1 << bucket_bits - 1
    bucket_sizes = np.bincount(
        (sorted_keys[:-1] >> shift) + bucket_offset, minlength=1 << bucket_bits
    )
    # Negative hashes sort first, but index from the end of the array.
    bucket_starts = np.roll(np.cumsum(bucket_sizes) - bucket_sizes, bucket_offset)

    def lookup(queries: np.ndarray) -> np.ndarray:
        flat_queries = queries.ravel()
        positions = bucket_starts[flat_queries >> shift]
        probed_keys = sorted_keys[positions]
        pending = np.flatnonzero(probed_keys < flat_queries)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            probed_keys[pending] = next_keys = sorted_keys[next_positions]
            pending = pending.compress(next_keys < flat_queries[pending])
        positions[np.flatnonzero(probed_keys != flat_queries)] = len(keys)
        return original_indices[positions].reshape(queries.shape)

    return lookup


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, packing each index into its key as a value sort is much faster."""
    index_bits = len(keys).bit_length()
    spare_bits = (
        63 - max(int(keys.max(initial=0)), ~int(keys.min(initial=0))).bit_length()
    )
    order = keys >> max(0, index_bits - spare_bits)
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    # If low bits were dropped to fit the index, the keys are only nearly sorted, so sort again.
    return (
        order
        if index_bits <= spare_bits
        else order[np.argsort(keys[order], kind="stable")]
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and each element's group id."""
    order = stable_argsort(keys)
    return runs(order, keys[order])


def runs(order: np.ndarray, sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first original index of each run of equal values, and each element's run id.

    `sorted_values` holds the original values permuted by `order`.
    """
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_ids = np.empty_like(order)
    run_ids[order] = np.cumsum(is_run_start) - 1
    return order.compress(is_run_start), run_ids


class Contexts(NamedTuple):
    """Hashed contexts of a single length for the token positions `at` in a chunk."""

    tokens: np.ndarray
    history: np.ndarray
    depth: int
    at: np.ndarray
    keys: np.ndarray

    @classmethod
    def empty(cls, chunk: Chunk) -> Contexts:
        positions = np.arange(len(chunk.codes))
        history = positions - np.repeat(chunk.starts, chunk.lengths)
        return cls(
            chunk.words[chunk.codes], history, 0, positions, np.zeros_like(positions)
        )

    def longer(self, selected: np.ndarray) -> Contexts:
        """Extend the selected contexts by one preceding token, but not past the start marker."""
        if not self.depth and selected.all():
            return self._replace(depth=1, keys=np.roll(self.tokens, 1))
        selected = np.flatnonzero(selected & (self.history >= self.depth)[self.at])
        positions = self.at[selected]
        depth = self.depth + 1
        return self._replace(
            depth=depth,
            at=positions,
            keys=combine(self.keys[selected], self.tokens[positions - depth]),
        )


class Tree(NamedTuple):
    """A suffix tree of contexts, stored as arrays indexed by state id.

    A parent's context is its child's without the oldest token, and parents precede their children.
    `totals` counts each context's occurrences, `backoff` is the probability mass reserved for its
    parent, and `retained` marks the states used for scoring. Once the tree is `indexed`, `find`
    maps each context key to its state, or -1. The key of a one-word context is the word's hash.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    backoff: np.ndarray
    retained: np.ndarray
    vocabulary: int = 0
    find: Callable[[np.ndarray], np.ndarray] | None = None

    def indexed(self) -> Tree:
        return self._replace(find=build_hash_lookup(self.keys))

    def walk(self, chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching token positions and their states at each depth, from the root down."""
        contexts = Contexts.empty(chunk)
        while len(contexts.at):
            states = (
                self.find(contexts.keys)
                if contexts.depth
                else np.full_like(contexts.at, ROOT)
            )
            is_retained = (states >= 0) & self.retained[states]
            yield contexts.at.compress(is_retained), states.compress(is_retained)
            contexts = contexts.longer(is_retained)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Return root probabilities with add-0.5 smoothing over all words plus the unknown word."""
        return (counts + 0.5) / (self.totals[ROOT] + 0.5 * (self.vocabulary + 1))

    def smoothed(
        self, states: np.ndarray, counts: np.ndarray, parent_probs: np.ndarray
    ) -> np.ndarray:
        """Apply absolute discounting, moving one count per seen word to the parent distribution."""
        return (
            np.maximum(counts - 1, 0) / self.totals[states]
            + self.backoff[states] * parent_probs
        )

    def bucket_hashes(self, words: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Compute each count's bucket hash from its word and, if frequent, the preceding token.

        This splits hot keys while colocating a word's counts for a state and its ancestors.
        """
        ancestors = np.arange(len(self.keys))
        for _ in range(1, self.depths.max()):
            ancestors = np.where(
                self.depths[ancestors] > 1, self.parents[ancestors], ancestors
            )
        return combine(
            np.where(self.find(words) >= 0, self.keys[ancestors[states]], 0), words
        )

    def in_tasks(
        self, spark: SparkSession, func: Callable, *args: object
    ) -> RecordMapper:
        """Broadcast this size-bounded tree; return a mapper calling `func(tree, *args, records)`."""
        tree_broadcast = spark.sparkContext.broadcast(tuple(self._replace(find=None)))
        return lambda records: func(
            Tree(*tree_broadcast.value).indexed(), *args, records
        )
