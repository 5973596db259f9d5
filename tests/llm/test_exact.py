"""Tests for exact deduplication against in-memory and SQL reference implementations."""

import re
from collections import Counter, defaultdict

import pytest

from launchlens.llm import exact, queries, sql
from tests.comparing import (
    assert_frame_equal,
    assert_scalable,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    digest,
    frame,
    make_edge_case_rows,
    run_sql,
    add_conflicting_columns,
)


def reference_exact_dedup(rows):
    normalized = [
        (row[0], re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")) for row in rows
    ]
    groups = defaultdict(list)
    for doc_id, text in normalized:
        groups[text].append(doc_id)
    for doc_id, text in normalized:
        keep_id = min(
            (member for member in groups[text] if member is not None), default=None
        )
        yield doc_id, keep_id, len(groups[text]), doc_id == keep_id, digest(text)


def test_edge_case_rows_match_reference(spark):
    actual = exact.exact_duplicates(
        add_conflicting_columns(frame(spark, make_edge_case_rows()))
    )
    assert Counter(collect_sorted_rows(actual)) == Counter(
        reference_exact_dedup(make_edge_case_rows())
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs = add_conflicting_columns(frame(spark, make_edge_case_rows()))
    deduplicated = exact.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [None, -(2**63), -9, 1, 3, 4, 5, 6, 2**63 - 1]
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_collapses_whitespace_without_trimming_or_case_folding(spark):
    docs = frame(
        spark, [(4, "a b"), (3, "a\t \nb"), (2, " a b"), (1, "A b"), (5, "\n\na\x0bb")]
    )
    actual = collect_sorted_rows(
        exact.exact_duplicates(docs), "doc_id", "keep_id", "group_size"
    )
    assert actual == [(1, 1, 1), (2, 2, 2), (3, 3, 2), (4, 3, 2), (5, 2, 2)]


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_groups_are_independent_of_fan_in(spark, fan_in):
    rows = [(n, "hot" if n % 3 == 1 else f"text {n % 211}") for n in range(900)]
    actual = exact.exact_duplicates(
        frame(spark, rows, 13), fan_in=fan_in, compare_texts=False
    )
    assert Counter(collect_sorted_rows(actual)) == Counter(reference_exact_dedup(rows))


def test_each_level_uses_one_shuffle_and_a_sorted_merge(spark):
    entries = spark.range(9).selectExpr(
        "id AS doc_id", "unhex(id) AS digest", "id AS witness"
    )
    merged = exact.merge_runs(entries, fan_in=2)
    assert get_physical_plan(merged).count(
        "Exchange"
    ) == 3 and "HashAggregate" not in get_physical_plan(merged)
    assert_scalable(merged)


def test_secondary_hash_resolves_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact, "_DIGEST", "binary(left(normal, 1))")
    actual = exact.exact_duplicates(frame(spark, [(1, "ab"), (2, "ac"), (3, "ac")]))
    assert collect_sorted_rows(actual, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 2)]


def test_raises_when_both_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact, "_DIGEST", "binary(left(normal, 1))")
    monkeypatch.setattr(exact, "_WITNESS", "length(normal)")
    with pytest.raises(Exception, match="Different texts share the digest"):
        exact.exact_duplicates(frame(spark, [(1, "ab"), (2, "ac")])).collect()


def test_empty_table(spark):
    assert exact.exact_duplicates(frame(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(sql.EXACT_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_frame_equal(queries.exact_duplicate_groups(spark, sample_dir), expected)
