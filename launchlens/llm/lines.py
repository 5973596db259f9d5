"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns, literal, once
from launchlens.llm.columns import (
    DOCUMENT_KEY_EXPR,
    TEXT_EXPR,
    restore_columns,
    stash_columns,
)
from launchlens.operators.rows import join_totals
from launchlens.runtime import stage

_LINES_EXPR = rf"split({TEXT_EXPR}, '\n')"
_LINE_KEY_EXPR = (
    f"translate(btrim(line, {literal(string.whitespace)}),"
    f" '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def drop_common_lines(
    docs: DataFrame, *, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. A line is
    removed if its key has at least `min_chars` code points and occurs in at least `min_documents`
    documents. Other lines keep their content and order. Lines are counted by 128-bit hash, and the
    text is shuffled only for the join with the line positions to drop.

    Null or empty text counts as one empty line and is returned as an empty string, as is text with
    every line removed. A document is a distinct (ID, text) pair, where the ID may be null.
    Duplicate rows count once, but all rows are returned. Other columns pass through, and empty
    input returns no rows.
    """
    line_hashes = stage(_hash_lines(docs, min_chars), "lines")
    common_hashes = (
        line_hashes.groupBy("line_hash")
        .agg(*to_columns("count(DISTINCT document) AS documents"))
        .filter(f"documents >= {literal(min_documents)}")
    )
    # Rebalance the counts so that AQE can split join partitions skewed by a very common line.
    drop_positions = (
        line_hashes.join(common_hashes.hint("rebalance"), "line_hash", "left_semi")
        .groupBy("document")
        .agg(*to_columns("collect_set(position) AS cut"))
    )
    joined = join_totals(
        stash_columns(docs, document=DOCUMENT_KEY_EXPR), drop_positions, ["document"]
    ).selectExpr("*", f"{_LINES_EXPR} AS lines", "coalesce(cut, array()) AS dropped")
    keep_positions_expr = "array_except(sequence(0, size(lines) - 1), dropped)"
    return restore_columns(
        joined,
        docs,
        text=rf"array_join(transform({keep_positions_expr}, position -> lines[position]), '\n')",
        n_lines="bigint(size(lines))",
        n_dropped="bigint(size(dropped))",
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    # Compute the document key before the explode to avoid recomputing it for every line.
    return (
        docs.selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", f"{_LINES_EXPR} AS lines")
        .selectExpr("document", "posexplode_outer(lines) AS (position, line)")
        .selectExpr("document", "position", once(f"struct({_LINE_KEY_EXPR} AS key)"))
        .filter(f"length(key) >= {literal(min_chars)}")
        .selectExpr("document", "position", "unhex(md5(key)) AS line_hash")
    )
