"""A bucketed table of how often each word follows each state, never collected to the driver.

Each corpus chunk emits its distinct (word, state) pairs, so a hot word or phrase costs only one
entry per chunk. In training, the buckets sum the counts. In scoring, they serve count lookups.

A sender partitions its entries at most `fan_out` ways, which keeps messages large enough to
compress well. With more buckets than that, a message targets a range of buckets, and intermediate
relays merge the messages from a group of senders (a wave) and repartition them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from launchlens.llm.chunks import pack, unpack
from launchlens.llm.suffix_tree import ROOT, Tree, combine, build_hash_lookup
from launchlens.llm.tasks import Record, batch_by_weight, map_groups

ENTRIES = ("words", "runs", "states", "counts")
_ADDRESSED = f"bucket INT, {', '.join(f'{name} BINARY' for name in ENTRIES)}"
MESSAGES = f"sender BIGINT, {_ADDRESSED}"

# Aggregation batch size. It bounds task memory and does not affect results.
_ENTRIES_PER_SUM = 1_000_000


class CountBatch(NamedTuple):
    """A columnar batch of entries: word hash, state, and how often the word followed the state."""

    words: np.ndarray
    states: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpacked(cls, record: Record) -> CountBatch:
        words = np.repeat(np.frombuffer(record.words, np.int64), unpack(record.runs))
        return cls(words, unpack(record.states), unpack(record.counts))

    def packed(self) -> tuple[bytes, ...]:
        """Serialize the batch to the `ENTRIES` columns, run-length encoding the words."""
        run_starts = np.flatnonzero(np.diff(self.words, prepend=~self.words[:1]))
        run_lengths = np.diff(run_starts, append=len(self.words))
        return (
            self.words[run_starts].tobytes(),
            pack(run_lengths),
            pack(self.states),
            pack(self.counts),
        )

    @classmethod
    def summed(cls, records: Iterable[Record]) -> CountBatch:
        """Sum the message counts by (word, state) and return the entries sorted by word."""
        acc, keys = [], ["words", "states"]
        for parts in batch_by_weight(
            map(cls.unpacked, records), lambda p: len(p.words), _ENTRIES_PER_SUM
        ):
            table = pa.table(
                list(map(pa.chunked_array, zip(*acc, *parts))), names=cls._fields
            )
            sums = table.group_by(keys, use_threads=False).aggregate(
                [("counts", "sum")]
            )
            acc = [cls(*(sums[name].to_numpy() for name in (*keys, "counts_sum")))]
        return acc[0].take(np.lexsort((acc[0].states, acc[0].words)))

    def take(self, indexer: np.ndarray | slice) -> CountBatch:
        return CountBatch(*(column[indexer] for column in self))


class ShuffleHop(NamedTuple):
    """One shuffle toward the table's `buckets`, in which each address covers `stride` buckets."""

    buckets: int
    stride: int

    def addresses(self, tree: Tree, entries: CountBatch) -> np.ndarray:
        buckets = tree.bucket_hashes(entries.words, entries.states) % self.buckets
        return (buckets // self.stride).astype(np.min_scalar_type(self.buckets))

    def messages(self, tree: Tree, sender: int, entries: CountBatch) -> Iterator[tuple]:
        """Yield one `MESSAGES` row per address, preserving entry order within each row."""
        addresses = self.addresses(tree, entries)
        entries = entries.take(np.argsort(addresses, kind="stable"))
        unique_addresses, sizes = np.unique(addresses, return_counts=True)
        for address, size, end in zip(
            unique_addresses.tolist(), sizes, np.cumsum(sizes)
        ):
            yield sender, address, *entries.take(slice(end - size, end)).packed()


def plan_route(n_buckets: int, fan_out: int) -> list[ShuffleHop]:
    """Return the shuffle hops that route a chunk's entries to individual buckets."""
    route = [ShuffleHop(n_buckets, 1)]
    while route[0].stride * fan_out < n_buckets:
        route.insert(0, ShuffleHop(n_buckets, route[0].stride * fan_out))
    return route


def build_count_table(
    messages_df: DataFrame, n_senders: int, tree: Tree, route: Sequence[ShuffleHop]
) -> DataFrame:
    """Build the table, one row per `bucket`, from messages produced by the first hop of `route`.

    Each row also lists every `state` in the bucket, with its `total` count and its number of
    distinct following words (`followers`).
    """
    for prev_hop, next_hop in pairwise(route):
        messages_df = _shuffle_messages(
            _assign_waves(messages_df, n_senders, prev_hop), tree, next_hop
        )
    return map_groups(
        messages_df.repartitionById(route[0].buckets, "bucket"),
        ["bucket"],
        [],
        _build_bucket,
        f"{_ADDRESSED}, state ARRAY<BIGINT>, total ARRAY<BIGINT>, followers ARRAY<BIGINT>",
    )


def look_up(
    requests_df: DataFrame,
    n_senders: int,
    table: DataFrame,
    tree: Tree,
    route: Sequence[ShuffleHop],
    with_keys: bool = False,
) -> DataFrame:
    """Return the stored `counts` for each request's entries, in order, with 0 for missing entries.

    A chunk knows which keys it requested, but a relay does not. Responses to a relay therefore
    include the keys (`with_keys`) and act as its own small lookup table.
    """
    if len(route) == 1:
        group_keys = ["bucket"]
        combined_df = requests_df.unionByName(table, allowMissingColumns=True)
        combined_df = combined_df.repartitionById(route[0].buckets, "bucket")
    else:
        group_keys = ["wave", "bucket"]
        requests_df = _assign_waves(requests_df, n_senders, route[0])
        forwarded_df = _shuffle_messages(requests_df, tree, route[1])
        responses_df = look_up(
            forwarded_df, n_senders, table, tree, route[1:], with_keys=True
        ).selectExpr(
            "sender AS wave",
            f"int(bucket DIV {route[0].stride // route[1].stride}) AS bucket",
            *ENTRIES,
        )
        combined_df = requests_df.unionByName(
            responses_df, allowMissingColumns=True
        ).repartition(*group_keys)
    return map_groups(
        combined_df,
        group_keys,
        ["sender"],
        partial(_serve_lookups, with_keys),
        MESSAGES,
    )


def _assign_waves(
    messages_df: DataFrame, n_senders: int, prev_hop: ShuffleHop
) -> DataFrame:
    """Hash senders into waves so that each (wave, address) group holds about one chunk of data."""
    n_waves = max(1, math.ceil(n_senders * prev_hop.stride / prev_hop.buckets))
    return messages_df.selectExpr("*", f"pmod(xxhash64(sender), {n_waves}) AS wave")


def _shuffle_messages(messages_df: DataFrame, tree: Tree, hop: ShuffleHop) -> DataFrame:
    group_keys = ["wave", "bucket"]
    relay = tree.in_tasks(messages_df.sparkSession, _merge_and_forward, hop)
    return map_groups(
        messages_df.repartition(*group_keys), group_keys, [], relay, MESSAGES
    )


def _merge_and_forward(
    tree: Tree, hop: ShuffleHop, records: Iterator[Record]
) -> Iterator[tuple]:
    first = next(records)
    return hop.messages(tree, first.wave, CountBatch.summed(chain([first], records)))


def _build_bucket(records: Iterator[Record]) -> Iterator[tuple]:
    first = next(records)
    entries = CountBatch.summed(chain([first], records))
    states, state_indices, n_followers = np.unique(
        entries.states, return_inverse=True, return_counts=True
    )
    totals = np.bincount(state_indices, entries.counts).astype(np.int64)
    # Prune singletons in non-root states, since discounting reduces their counts to zero.
    retained = entries.take((entries.states == ROOT) | (entries.counts > 1))
    yield first.bucket, *retained.packed(), states, totals, n_followers


def _serve_lookups(with_keys: bool, records: Iterator[Record]) -> Iterator[tuple]:
    """Yield the counts for each request. Table rows have a null sender, so they sort first."""
    parts = [CountBatch(*np.empty((3, 0), np.int64))]
    for is_request, group in groupby(records, lambda record: record.sender is not None):
        if not is_request:
            parts += map(CountBatch.unpacked, group)
            continue
        words, states, counts = map(np.concatenate, zip(*parts))
        # Append a zero as the default count for missing pairs.
        find_indices = build_hash_lookup(combine(states, words))
        counts = np.append(counts, 0)
        for record in group:
            request = CountBatch.unpacked(record)
            keys = (
                (record.words, record.runs, record.states) if with_keys else (None,) * 3
            )
            response_counts = counts[
                find_indices(combine(request.states, request.words))
            ]
            yield record.sender, record.bucket, *keys, pack(response_counts)
