"""Exact deduplication using a tree merge of sorted digest runs, in pure Spark SQL.

Each partition holds a run of digests. At each level, groups of `fan_in` partitions exchange their
runs: each partition takes a subset of the digests and merges them into a sorted run with one entry
per text. A digest thus moves up a binomial tree of radix `fan_in` to its target partition.
Different digests have different roots, so no level is bottlenecked on a single task, and
duplicates are partially aggregated at each level rather than all shuffled to one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns
from launchlens.llm.columns import TEXT_EXPR, WHITESPACE, restore_columns, stash_columns
from launchlens.llm.repeats import deduplicate_for_keys
from launchlens.operators.rows import join_totals
from launchlens.runtime import get_shuffle_partitions, stage

# The pattern skips single spaces, since replacing them would be a no-op.
SINGLE_SPACED = (
    rf"regexp_replace({TEXT_EXPR}, r'[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))', ' ')"
)

_DIGEST = "unhex(sha2(normal, 256))"
_WITNESS = "xxhash64(octet_length(normal), normal)"
_ENTRY = ("digest", "witness")


def exact_duplicates(
    docs: DataFrame,
    *,
    normal_form: str = SINGLE_SPACED,
    fan_in: int = 4,
    compare_texts: bool = True,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if the SQL expression `normal_form` gives the same value, and the smallest
    id in each group is kept. At every level, entries merge only if both their SHA-256 and a second,
    independent hash match. With `compare_texts`, each duplicate is also compared in full with the
    canonical text, and a mismatch fails the job. This costs one shuffle of the texts; otherwise
    only digests are shuffled.

    Null text is treated as empty. Duplicate rows each count toward `group_size` and get the same
    result. Null ids sort last; if a group has only null ids, `keep_id` is null and its rows are
    kept. Other columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    hashed_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"coalesce({normal_form}, '') AS normal"
    ).selectExpr("*", f"{_DIGEST} AS digest", f"{_WITNESS} AS witness")
    if not compare_texts:
        hashed_df = stage(hashed_df.drop("normal"), "digests")
    members_df = join_totals(hashed_df, merge_runs(hashed_df, fan_in), _ENTRY)
    if compare_texts:
        members_df = _verify_against_canonical(members_df)
    return members_df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, normal_form: str = SINGLE_SPACED, compare_texts: bool = True
) -> DataFrame:
    """Keep one unchanged row per `exact_duplicates` group, breaking ties on id arbitrarily."""
    groups_df = exact_duplicates(
        docs, normal_form=normal_form, compare_texts=compare_texts
    )
    canonical_keys_df = groups_df.filter("kept").selectExpr(
        "struct(doc_id, text_sha256) AS entry"
    )
    sha256_expr = f"sha2(coalesce({normal_form}, ''), 256) AS text_sha256"
    keyed_df = stash_columns(
        docs, entry=f"struct(bigint(doc_id) AS doc_id, {sha256_expr})"
    )
    return restore_columns(
        deduplicate_for_keys(keyed_df, canonical_keys_df, "entry"), docs
    )


def merge_runs(hashed_df: DataFrame, fan_in: int) -> DataFrame:
    """Merge (`doc_id`, `digest`, `witness`) rows into one `keep_id` and `group_size` per text."""
    strides = [1]
    while strides[-1] * fan_in < get_shuffle_partitions(hashed_df.sparkSession):
        strides.append(strides[-1] * fan_in)
    n_nodes = strides[-1] * fan_in
    runs_df = hashed_df.selectExpr(
        f"spark_partition_id() % {n_nodes} AS node",
        *_ENTRY,
        "struct(doc_id IS NULL AS unnamed, doc_id) AS smallest",
        "1L AS group_size",
    )
    target_node = f"pmod(xxhash64(digest), {n_nodes})"
    for stride in strides:
        # Replace one base-`fan_in` digit of the node id with the same digit of the target node id.
        offset = f"({target_node} DIV {stride} % {fan_in} - node DIV {stride} % {fan_in}) * {stride}"
        runs_df = (
            runs_df.selectExpr(
                f"int(node + {offset}) AS node", *_ENTRY, "smallest", "group_size"
            )
            .repartitionById(n_nodes, "node")
            .sortWithinPartitions("node", *_ENTRY)
            .groupBy("node", *_ENTRY)
            .agg(
                *to_columns(
                    "min(smallest) AS smallest", "sum(group_size) AS group_size"
                )
            )
        )
    return runs_df.selectExpr(*_ENTRY, "smallest.doc_id AS keep_id", "group_size")


def _verify_against_canonical(members_df: DataFrame) -> DataFrame:
    columns = ("doc_id", *_ENTRY, "group_size")
    members_df = stage(
        members_df.selectExpr(
            *columns, "keep_id", "if(group_size > 1, normal, NULL) AS normal"
        ),
        "copies",
    )
    canonical_df = (
        members_df.filter("group_size > 1 AND doc_id <=> keep_id")
        .groupBy(*_ENTRY)
        .agg(*to_columns("min(normal) AS kept_text"))
    )
    collision_error = (
        "raise_error(concat('Different texts share the digest ', hex(digest)))"
    )
    return join_totals(members_df, canonical_df, _ENTRY).selectExpr(
        *columns, f"if(normal <=> kept_text, keep_id, {collision_error}) AS keep_id"
    )
