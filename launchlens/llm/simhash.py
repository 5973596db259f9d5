"""Near-duplicate detection: join SimHash fingerprints on Golay keys, verify by Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from launchlens.functions.sqltext import array_literal, to_columns, literal
from launchlens.llm.columns import (
    DOCUMENT_KEY_EXPR,
    TEXT_BYTES_EXPR,
    restore_columns,
    stash_columns,
)
from launchlens.llm.golay import MAX_DISTANCE, GolayKeys
from launchlens.llm.repeats import deduplicate_for_keys
from launchlens.llm.tasks import map_values
from launchlens.operators.components import connected_components
from launchlens.operators.rows import join_totals
from launchlens.runtime import stage

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than `shingle_words` forms a single shingle, and text
    with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 32,
) -> DataFrame:
    """Return the `doc_id`, hexadecimal `fingerprint` and `component_id` of each row.

    Fingerprints within Hamming distance `max_distance` (0 to 2) are linked, and each connected
    component is identified by its smallest id. No match is missed: `bucket_limit` only selects
    between two exact strategies. Fingerprints are deduplicated before any join.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows
    get the same result. A component's id is null only if all its ids are null, and sharing an id
    does not link rows. Other columns are ignored, and empty input returns no rows.
    """
    return _with_component_leaders(
        docs, shingle_words, max_distance, bucket_limit
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 32,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `find_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and the choice
    among rows with the same id and text is arbitrary.
    """
    members_df = _with_component_leaders(
        docs, shingle_words, max_distance, bucket_limit
    )
    leaders_df = members_df.filter("document = leader")
    return restore_columns(
        deduplicate_for_keys(
            stash_columns(docs, document=DOCUMENT_KEY_EXPR), leaders_df, "document"
        ),
        docs,
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return verified edges (`a`, `b`) connecting all distinct fingerprints within `max_distance`.

    Buckets of up to `bucket_limit` fingerprints are self-joined. Larger buckets use star edges
    instead of enumerating pairs, so the work per fingerprint is bounded in both cases.
    """
    keys_df = fingerprints.select(
        "fingerprint",
        map_values("fingerprint", GolayKeys, "ARRAY<BIGINT>").alias("keys"),
    ).selectExpr("fingerprint", "explode_outer(keys) AS key")
    bucket_sizes_df = (
        keys_df.groupBy("key")
        .agg(*to_columns("count(*) AS members"))
        .filter("members > 1")
    )
    candidates_df = stage(
        keys_df.join(bucket_sizes_df.hint("rebalance"), "key"), "buckets"
    )
    is_large_bucket = F.col("members") > bucket_limit
    small_buckets_df = candidates_df.filter(~is_large_bucket).select(
        "key", "fingerprint"
    )
    within_distance = F.expr(f"bit_count(a ^ b) BETWEEN 1 AND {literal(max_distance)}")
    pairs_df = (
        small_buckets_df.toDF("key", "a")
        .join(small_buckets_df.toDF("key", "b"), "key")
        .filter("a < b")
        .drop("key")
    )
    star_edges_df = _build_star_edges(
        candidates_df.filter(is_large_bucket).select("fingerprint").distinct()
    )
    return pairs_df.unionByName(star_edges_df).filter(within_distance).distinct()


def _build_star_edges(fingerprints: DataFrame) -> DataFrame:
    """For each 64-bit value, link the fingerprints within one bit (at most 65) to the nearest one.

    Fingerprints at Hamming distance 2 share such a neighbouring value, so they end up connected.
    """
    flip_masks = array_literal([0, *(1 << bit for bit in range(63)), -(1 << 63)])
    return (
        fingerprints.selectExpr("fingerprint", f"explode({flip_masks}) AS flip")
        .groupBy(F.expr("fingerprint ^ flip"))
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(flip <> 0, fingerprint))).fingerprint AS near"
            )
        )
        .filter("size(near) > 1")
        .selectExpr("near[0] AS a", "explode(slice(near, 2, 64)) AS b")
    )


def _with_component_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's `document` key and `fingerprint`, and its component's `leader` key."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance 0 to {MAX_DISTANCE}"
        )
    fingerprint_col = map_values(
        TEXT_BYTES_EXPR, lambda: partial(simhash, shingle_words=shingle_words), "BIGINT"
    )
    members_df = stage(
        docs.select(F.expr(DOCUMENT_KEY_EXPR), fingerprint_col).toDF(
            "document", "fingerprint"
        ),
        "fingerprints",
    )
    edges_df = link_fingerprints(
        members_df.select("fingerprint").distinct(), max_distance, bucket_limit
    )
    components_df = connected_components(stage(edges_df, "links")).selectExpr(
        "node AS fingerprint", "component"
    )
    members_df = stage(
        join_totals(members_df, components_df, ["fingerprint"]).selectExpr(
            "document", "fingerprint", "coalesce(component, fingerprint) AS component"
        ),
        "components",
    )
    leaders_df = members_df.groupBy("component").agg(
        *to_columns("min(document) AS leader")
    )
    return join_totals(members_df, leaders_df, ["component"])
