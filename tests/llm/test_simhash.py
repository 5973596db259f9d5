"""Tests for Golay keys, edges and SimHash components against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from launchlens.llm import queries
from launchlens.llm.golay import GolayKeys
from launchlens.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    frame,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_simhash_dedup(rows):
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    unique_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        unique_fingerprints, find_near_duplicate_pairs(unique_fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            n
            for n, other in doc_fingerprints
            if other in components[fingerprint] and n is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def test_fingerprints_within_hamming_distance_two_share_a_key():
    keys, rng = GolayKeys(), random.Random(1)
    for fingerprint in [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(30))]:
        original_keys = set(keys(fingerprint))
        for low, high in combinations(range(65), 2):
            assert original_keys & set(keys(fingerprint ^ 1 << low ^ 1 << high))


def test_each_word_has_one_or_six_nearby_codewords():
    keys = GolayKeys()
    assert Counter(len(set(keys.nearby(word))) for word in range(2048)) == {
        1: 277,
        6: 1771,
    }


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 1), (2, 4), (2, 10_000), (1, 4)]
)
def test_small_and_oversized_buckets_preserve_connectivity(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(2), set()
    for num_variable_bits in (64, 64, 64, 24, 16):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randrange(6))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint BIGINT"
    )
    edges = collect_sorted_rows(
        link_fingerprints(fingerprints_df, distance, bucket_limit)
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert find_connected_components(fingerprints, edges) == expected


def test_edge_cases_and_transitive_duplicates_match_reference(spark):
    words = generate_random_text(7, 1600).split()
    sliding_window_rows = [
        (100 + offset, " ".join(words[offset : offset + 1500])) for offset in range(60)
    ]
    rows = make_edge_case_rows() + sliding_window_rows
    actual = collect_sorted_rows(
        find_near_duplicates(add_conflicting_columns(frame(spark, rows)))
    )
    assert Counter(actual) == Counter(reference_simhash_dedup(rows))
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) + 5


def test_keeps_one_row_per_component(spark):
    docs = add_conflicting_columns(frame(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [n for n, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        -9,
        1,
        4,
        5,
        6,
        2**63 - 1,
    ]


def test_empty_table(spark):
    assert find_near_duplicates(frame(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicates(frame(spark, []), max_distance=3)


def test_query_matches_brute_force_reference(spark, sample_dir):
    rows = collect_sorted_rows(queries.read_corpus(spark, sample_dir), "doc_id", "text")
    assert collect_sorted_rows(queries.simhash_components(spark, sample_dir)) == list(
        reference_simhash_dedup(rows)
    )
