"""Tests for per-source targets, systematic sampling and document replication."""

import random
from collections import Counter, defaultdict

import pytest

from launchlens.llm import queries
from launchlens.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.comparing import assert_scalable, collect_sorted_rows
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    add_conflicting_columns,
    split_words,
)


def make_weights_df(spark, **weights_by_source):
    rows = [(source, float(weight)) for source, weight in weights_by_source.items()]
    return spark.createDataFrame(rows, "source STRING, weight DOUBLE")


def assert_near_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        target, size = rows[0].target, sum(row.size for row in rows)
        assert {(row.target, row.source_size) for row in rows} == {(target, size)}
        assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
            r.size for r in rows
        )
        assert all(
            abs(row.copies - target / max(size, 1)) < 1 and row.copies <= 3
            for row in rows
        )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = frame(
        spark, [(1, "", name) for name in ("b", None, "é", "Z", "b", "src10", "src2")]
    )
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs, (5, 2, 1)))) == dict(
        zip(("Z", "b", "src10", "src2", "é", None), (5, 2, 1, 5, 2, 1))
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    # Of 1,000 words, a is allocated 625 but capped at 30; b then gets 647 but is capped at 300.
    docs = frame(
        spark, [(1, "w " * 10, "a"), (2, "w " * 100, "b"), (3, "w " * 890, "c")]
    )
    plan = plan_mix(docs, make_weights_df(spark, a=5, b=2, c=1))
    assert collect_sorted_rows(plan, "source", "target") == [
        ("a", 30),
        ("b", 300),
        ("c", 670),
    ]
    assert collect_sorted_rows(plan.filter("doc_id < 3"), "copies") == [(3,), (3,)]


def test_sources_without_words_or_weight_get_zero_target(spark):
    docs = frame(spark, [(1, None, "a"), (2, "w w", "b"), (3, "w w w w w w", "c")])
    plan = plan_mix(docs, make_weights_df(spark, a=1, b=1, absent=9))
    assert collect_sorted_rows(plan, "doc_id", "target", "copies") == [
        (1, 0, 0),
        (2, 6, 3),
        (3, 0, 0),
    ]


def test_skewed_source_meets_target_regardless_of_partitioning(spark, configure):
    rng = random.Random(3)
    rows = [
        (n, "w " * int(rng.paretovariate(1.5) * 5), rng.choice("aaaabcd"))
        for n in range(3000)
    ]
    weights = make_weights_df(spark, a=1, b=2, c=1, d=1)
    plan = plan_mix(frame(spark, rows), weights, share=0.8)
    baseline = sorted(plan.collect())
    assert_near_targets(baseline)
    assert_scalable(plan)
    configure({"shuffle.partitions": 5, "adaptive.coalescePartitions.enabled": "false"})
    assert (
        sorted(plan_mix(frame(spark, rows[::-1], 7), weights, share=0.8).collect())
        == baseline
    )
    assert (
        sorted(plan_mix(frame(spark, rows), weights, share=0.8, seed=1).collect())
        != baseline
    )


def test_edge_case_rows_are_emitted_as_planned(spark):
    docs = add_conflicting_columns(frame(spark, make_edge_case_rows()))
    plan = queries.plan_default_mix(docs)
    plan_rows = plan.collect()
    assert_near_targets(plan_rows)
    sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == sizes
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    emitted = Counter(
        (row.doc_id, row.source, len(split_words(row.text))) for row in mixed.collect()
    )
    assert emitted == Counter(row[:3] for row in plan_rows for _ in range(row.copies))


def test_empty_table(spark):
    docs = frame(spark, [])
    assert apply_mix(docs, queries.plan_default_mix(docs)).collect() == []


def test_query_targets_sum_to_total_word_count(spark, sample_dir):
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    assert_near_targets(plan_rows)
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    assert all(row.taken == row.size * row.copies for row in plan_rows)
