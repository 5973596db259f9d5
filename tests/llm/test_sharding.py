"""Tests for shard balancing, slot assignment and key range splitting."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from launchlens.llm import queries
from launchlens.llm.sharding import assign_shards, compute_balanced_ranges, write_shards
from tests.comparing import assert_scalable, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import frame, make_edge_case_rows, add_conflicting_columns


def get_shard_sizes(rows):
    """Return each shard's size in bytes, after asserting that its slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_only_hot_keys_are_split_across_shards(spark):
    rng = random.Random(5)
    texts = [f"{n} " + "x" * rng.randrange(60) for n in range(5000)]
    rows = [(n, "hot " * 9 if n % 3 == 0 else rng.choice(texts)) for n in range(15_000)]
    sharded_rows = assign_shards(frame(spark, rows), 6).collect()
    sizes = get_shard_sizes(sharded_rows)
    assert sorted(sizes) == list(range(6))
    assert all(abs(size * 6 / sizes.total() - 1) < 0.015 for size in sizes.values())
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert {
        text for text, shard_count in shards_per_text.items() if shard_count > 1
    } == {"hot " * 9}


def test_oversized_ranges_are_split(spark):
    records_df = spark.range(20_000).selectExpr(
        "upper(md5(string(id))) AS key", "id % 90 + 8 AS size"
    )
    ranges = compute_balanced_ranges(records_df, 400)
    target_size = sum(key_range.size for key_range in ranges) / 400
    assert sum(key_range.rows for key_range in ranges) == 20_000
    assert len(ranges) > 400 and all(
        key_range.pieces(target_size) == 1 for key_range in ranges
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, f"text {n}") for n in range(300)]
    baseline = collect_sorted_rows(assign_shards(frame(spark, rows), 4))
    assert (
        collect_sorted_rows(assign_shards(frame(spark, rows[::-1], 11), 4)) == baseline
    )
    assert collect_sorted_rows(assign_shards(frame(spark, rows), 4, seed=1)) != baseline


def test_edge_case_rows(spark):
    docs = add_conflicting_columns(frame(spark, make_edge_case_rows()))
    sharded_df = assign_shards(docs, 24)
    assert sharded_df.columns == [*docs.columns, "slot"]
    rows = sharded_df.collect()
    assert set(get_shard_sizes(rows)) <= set(range(24))
    expected = [
        (n, text, len((text or "").encode()) + 8, "extra")
        for n, text, _ in make_edge_case_rows()
    ]
    assert Counter(
        (row.doc_id, row.text, row.size, row.key) for row in rows
    ) == Counter(expected)


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    rows = [(None, "the same") if n % 2 else (n, f"text {n}") for n in range(3000)]
    sharded_df = assign_shards(frame(spark, rows), 6, ranges_per_shard=64)
    sizes = get_shard_sizes(sharded_df.collect())
    assert all(abs(sizes[shard] * 6 / sizes.total() - 1) < 0.03 for shard in range(6))
    assert Counter(collect_sorted_rows(sharded_df, "doc_id", "text")) == Counter(rows)
    rerun_df = assign_shards(frame(spark, rows[::-1], 7), 6, ranges_per_shard=64)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(sharded_df)


def test_empty_table(spark):
    assert assign_shards(frame(spark, []), 24).collect() == []


def test_shard_files_are_written_in_slot_order(spark, tmp_path, configure):
    configure({"adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(frame(spark, [(n, f"text {n}") for n in range(200)]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, count in sharded_df.groupBy("shard").count().collect():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_query_balances_shards_without_shuffling_text(spark, sample_dir):
    sharded_df = queries.shard_assignments(spark, sample_dir)
    assert_scalable(sharded_df)
    assert not re.search(
        r"[\[ ]text#\d+,", get_physical_plan(sharded_df).split("Exchange")[0]
    )
    rows = sharded_df.collect()
    sizes = get_shard_sizes(rows)
    tolerance = max(row.size for row in rows) + 0.02 * sizes.total() / 24
    assert len(sizes) == 24 and all(
        abs(size - sizes.total() / 24) < tolerance for size in sizes.values()
    )
    texts_by_id = dict(
        collect_sorted_rows(queries.read_corpus(spark, sample_dir), "doc_id", "text")
    )
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts_by_id.items()
    }
