"""Split a corpus into shards of nearly equal byte size using sampled split keys, in pure Spark SQL.

A record's sort key is its group hash followed by its id hash, so key order is a deterministic
shuffle that keeps the members of a group adjacent. Quantiles of a size-weighted sample split the
keys into many small ranges. Each range is measured exactly, overfull ranges are resampled and split
again, and consecutive ranges are then combined into shards.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns, literal
from launchlens.llm.columns import (
    TEXT_EXPR,
    large_array_literal,
    find_range_index,
    restore_columns,
    stash_columns,
    deterministic_uniform,
)
from launchlens.llm.repeats import add_global_row_number
from launchlens.runtime import stage

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD = 8

_HASH_DIGITS = 16
_SAMPLES_PER_RANGE = 8
_OVERFULL_FACTOR = 1.5


class KeyRange(NamedTuple):
    """Statistics for the records from the key `start` up to the start of the next range."""

    start: str
    rows: int = 0
    size: int = 0
    largest: int = 0

    def pieces(self, target_size: float) -> int:
        """Return the number of subranges needed. One large record alone never triggers a split."""
        return (
            math.ceil(self.size / target_size)
            if self.size - self.largest > _OVERFULL_FACTOR * target_size
            else 1
        )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: str = TEXT_EXPR,
    ranges_per_shard: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in bytes, zero-based `shard` and consecutive zero-based `slot`.

    A shard's size differs from the mean by at most one range: about 1.5 / `ranges_per_shard` of the
    mean, plus one record. Rows with the same value of the SQL expression `group` are adjacent, and
    a group is split only if it is larger than a range. Slots are numbered per range, so no task
    processes a whole shard. Only one row per range is collected, regardless of corpus size. The
    result depends on the rows and `seed`, not on the input partitioning.

    Null text is treated as empty, and a null id is hashed like any other. Duplicate rows get
    consecutive slots and, like a group, are split if they are larger than a range. With few or very
    long records, some shards may be empty. Other columns pass through, and empty input returns no
    rows.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")

    def hex_hash_expr(value: str) -> str:
        return f"lpad(hex(xxhash64({literal(seed)}, {value})), {_HASH_DIGITS}, '0')"

    keyed_df = stash_columns(
        docs,
        key=f"concat({hex_hash_expr(group)}, {hex_hash_expr('bigint(doc_id)')})",
        size=f"bigint(octet_length({TEXT_EXPR})) + {RECORD_OVERHEAD}",
    )
    keyed_df, ranges = _split_into_ranges(keyed_df, num_shards * ranges_per_shard)
    shard_ids, slot_offsets = _assign_ranges_to_shards(ranges, num_shards)
    row_number_expr = "row_number() OVER (PARTITION BY part ORDER BY key, size)"
    return restore_columns(
        _with_range_index(
            keyed_df, [key_range.start for key_range in ranges]
        ).selectExpr("*", f"{row_number_expr} AS place"),
        docs,
        size="size",
        shard=f"{large_array_literal(shard_ids, 'INT')}[part]",
        slot=f"{large_array_literal(slot_offsets, 'BIGINT')}[part] + place - 1",
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet to new directories `<path>/shard=<n>`.

    A shard may span several files; reading them in filename order yields its rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_balanced_ranges(records: DataFrame, num_ranges: int) -> list[KeyRange]:
    """Split the (`key`, `size`) records into about `num_ranges` ranges of similar total size."""
    ranges = _measure_ranges(records, [""])
    target_size = ranges[0].size / num_ranges
    for attempt in count():
        start_keys = {key_range.start for key_range in ranges}
        has_overfull = any(key_range.pieces(target_size) > 1 for key_range in ranges)
        split_keys = (
            _sample_split_keys(records, ranges, target_size, attempt)
            if has_overfull
            else set()
        )
        if split_keys <= start_keys:
            return ranges
        ranges = _measure_ranges(records, sorted(start_keys | split_keys))


def _split_into_ranges(
    records: DataFrame, num_ranges: int
) -> tuple[DataFrame, list[KeyRange]]:
    """Return the records and their ranges, salting keys in overfull ranges with a row number."""
    ranges = compute_balanced_ranges(
        stage(records.select("key", "size"), "keys"), num_ranges
    )
    target_size = sum(key_range.size for key_range in ranges) / num_ranges
    overfull_flags = [key_range.pieces(target_size) > 1 for key_range in ranges]
    if not any(overfull_flags):
        return records, ranges
    range_index_expr = find_range_index(
        "key", [key_range.start for key_range in ranges], "STRING"
    )
    is_overfull = (
        f"{large_array_literal(overfull_flags, 'BOOLEAN')}[{range_index_expr}]"
    )
    salted_df = add_global_row_number(records.filter(is_overfull), ["key"]).selectExpr(
        "* EXCEPT (key, position)",
        f"key || lpad(hex(position), {_HASH_DIGITS}, '0') AS key",
    )
    records = records.filter(f"NOT {is_overfull}").unionByName(salted_df)
    return records, compute_balanced_ranges(
        stage(records.select("key", "size"), "keys"), num_ranges
    )


def _with_range_index(records: DataFrame, start_keys: list[str]) -> DataFrame:
    return records.selectExpr(
        "*", f"{find_range_index('key', start_keys, 'STRING')} AS part"
    )


def _measure_ranges(records: DataFrame, start_keys: list[str]) -> list[KeyRange]:
    grouped = _with_range_index(records, start_keys).groupBy("part")
    totals = grouped.agg(*to_columns("count(*)", "sum(size)", "max(size)")).collect()
    stats_by_range = {index: stats for index, *stats in totals}
    return [
        KeyRange(start, *stats_by_range.get(index, ()))
        for index, start in enumerate(start_keys)
    ]


def _sample_split_keys(
    records: DataFrame, ranges: list[KeyRange], target_size: float, attempt: int
) -> set[str]:
    """Estimate quantile keys for each overfull range, raising the sampling rate on each attempt."""
    bytes_per_sample = literal(target_size / _SAMPLES_PER_RANGE / 4**attempt)
    sampled_df = records.filter(
        f"{deterministic_uniform(literal(attempt), 'key')} * {bytes_per_sample} < size"
    )
    num_subranges_expr = f"{large_array_literal([key_range.pieces(target_size) for key_range in ranges], 'INT')}[part]"
    key_weights_df = (
        _with_range_index(sampled_df, [key_range.start for key_range in ranges])
        .filter(f"{num_subranges_expr} > 1")
        .groupBy("part", "key")
        .agg(*to_columns(f"sum(greatest(size, {bytes_per_sample})) AS weight"))
        .selectExpr("*", f"left(key, {_HASH_DIGITS}) AS group_start")
    )
    midpoint_expr = "sum(weight) OVER (PARTITION BY part ORDER BY key) - weight / 2"
    is_large_group = (
        f"sum(weight) OVER (PARTITION BY part, group_start) > {literal(target_size)}"
    )
    quantiles_df = key_weights_df.selectExpr(
        "part",
        f"floor(({midpoint_expr}) / sum(weight) OVER (PARTITION BY part) * {num_subranges_expr}) AS piece",
        f"if({is_large_group}, key, group_start) AS start",
    )
    new_subranges = quantiles_df.filter("piece > 0").groupBy("part", "piece")
    return {
        row.start
        for row in new_subranges.agg(*to_columns("min(start) AS start")).collect()
    }


def _assign_ranges_to_shards(
    ranges: list[KeyRange], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and its slot offset in that shard."""
    total_bytes = max(1, sum(key_range.size for key_range in ranges))
    shard_ids = []
    slot_offsets = []
    row_counts = [0] * num_shards
    byte_offset = 0
    for key_range in ranges:
        shard = min(
            num_shards - 1,
            (2 * byte_offset + key_range.size) * num_shards // (2 * total_bytes),
        )
        shard_ids.append(shard)
        slot_offsets.append(row_counts[shard])
        row_counts[shard] += key_range.rows
        byte_offset += key_range.size
    return shard_ids, slot_offsets
