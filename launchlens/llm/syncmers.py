"""Document fingerprints from closed syncmers (Edgar, 2021), in pure Spark SQL.

A k-mer is k consecutive words. It is a closed syncmer if its first or last s-mer has the minimum
hash of all its s-mers. Selection depends only on the k-mer itself, so a passage gets the same
anchors wherever it appears, and an edit affects only the anchors that overlap it. About
2 / (k - s + 1) of all k-mers are selected, including at least one of any k - s consecutive k-mers.

A single edit can affect every k-mer of a text that is short or consists of a few very long words,
so these texts also get character-level syncmers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.sqltext import let
from launchlens.llm.columns import WHITESPACE

# Thai to Myanmar, kana and CJK ideographs: scripts without spaces, tokenized per character.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{109F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = f"[^{WHITESPACE}{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

_CHARACTER_K, _CHARACTER_S = 5, 2
_LONG_WORD_CHARS = 32


def fingerprint_texts(
    docs: DataFrame, text_col: str = "text", *, prefix: str = "", k: int = 8, s: int = 2
) -> DataFrame:
    """Add `anchors` and `fingerprint` columns computed from `text_col`, without a shuffle.

    An anchor holds a closed syncmer's word `position` and 48-bit `hash`. The fingerprint serializes
    the anchors in order as `position:hash`, with the hash in hexadecimal. Texts that share
    2k - s - 1 consecutive words share an anchor. `prefix` is prepended to both new column names.

    Character-level anchors follow the word-level ones. They cover the whole text if it has fewer
    than 3 * (2k - s - 1) words, and otherwise each word longer than 32 characters. Two such
    segments that share seven consecutive characters share an anchor. Positions count down from -1
    within each segment.

    A first or last s-mer that ties with an inner one counts as the minimum. Text with no word-level
    syncmer gets one anchor for all its words, and null, empty or blank text gets none. Ids are not
    read, so rows with null or duplicate ids are processed independently. Other columns pass
    through, and empty input returns no rows.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    serialized_anchors = (
        f"transform({prefix}anchors, one -> concat(one.position, ':', hex(one.hash)))"
    )
    return docs.withColumn(
        f"{prefix}anchors", F.expr(_text_anchors_expr(text_col, k, s))
    ).withColumn(
        f"{prefix}fingerprint", F.expr(f"array_join({serialized_anchors}, ' ')")
    )


def compare_anchors(
    pairs: DataFrame, left: str, right: str, *, prefix: str = "", k: int = 8
) -> DataFrame:
    """Compare two anchor columns built with `k`, adding `likeness` and `shared_spans`.

    `likeness` is the Jaccard similarity of the anchor hashes, or 1 if both sides are empty. A span
    describes a passage in both texts by its `left_start`, `right_start` and length in `words`, so
    character-level anchors contribute only to `likeness`. A null array is treated as empty.
    `prefix` is prepended to both new column names.
    """
    left, right = (f"coalesce({anchors}, array())" for anchors in (left, right))
    intersection_size = f"size(array_intersect({left}.hash, {right}.hash))"
    union_size = f"size(array_union({left}.hash, {right}.hash))"
    return pairs.withColumns(
        {
            f"{prefix}likeness": F.expr(
                f"coalesce(try_divide({intersection_size}, {union_size}), 1D)"
            ),
            f"{prefix}shared_spans": F.expr(_shared_spans_expr(left, right, k)),
        }
    )


def _anchor_struct_expr(position: str, hash_value: str) -> str:
    return (
        f"struct({position} AS position, shiftrightunsigned({hash_value}, 16) AS hash)"
    )


def _syncmers_expr(tokens: str, k: int, s: int, position: str) -> str:
    """Build SQL for the anchors of the array `tokens`; `position` is SQL over the index `at`."""

    def start_indices_expr(length: int) -> str:
        return f"if(size({tokens}) < {length}, array(), sequence(0, size({tokens}) - {length}))"

    def ngram_hash_expr(length: int) -> str:
        return f"xxhash64({', '.join(f'{tokens}[at + {offset}]' for offset in range(length))})"

    window_hashes = [f"smers[at + {offset}]" for offset in range(k - s + 1)]
    is_closed = f"least({window_hashes[0]}, {window_hashes[-1]}) = least({', '.join(window_hashes)})"
    smer_hashes = f"transform({start_indices_expr(s)}, at -> {ngram_hash_expr(s)})"
    syncmer_starts = let(
        "smers", smer_hashes, f"filter({start_indices_expr(k)}, at -> {is_closed})"
    )
    return f"transform({syncmer_starts}, at -> {_anchor_struct_expr(position, ngram_hash_expr(k))})"


def _text_anchors_expr(text_col: str, k: int, s: int) -> str:
    fallback_anchors = f"array({_anchor_struct_expr('0', 'xxhash64(words)')})"
    word_anchors = let(
        "found",
        _syncmers_expr("words", k, s, "at"),
        f"if(size(found) = 0 AND size(words) > 0, {fallback_anchors}, found)",
    )
    segments = (
        f"if(size(words) < {3 * (2 * k - s - 1)}, array(array_join(words, ' ')),"
        f" filter(words, word -> length(word) > {_LONG_WORD_CHARS}))"
    )
    segment_anchors = let(
        "letters",
        "split(piece, '')",
        _syncmers_expr("letters", _CHARACTER_K, _CHARACTER_S, "-1 - at"),
    )
    char_anchors = f"flatten(transform({segments}, piece -> {segment_anchors}))"
    words = (
        f"regexp_extract_all(coalesce(string({text_col}), ''), r'{_WORD_PATTERN}', 0)"
    )
    return let("words", words, f"concat({word_anchors}, {char_anchors})")


def _shared_spans_expr(left: str, right: str, k: int) -> str:
    """Build SQL that pairs matching anchors in position order and merges them into spans.

    The occurrences of a hash are paired in order, cycling through the side that has fewer, so every
    shared anchor of either text falls within a span. Pairs with the same shift whose k-mers are
    adjacent or overlapping form one span. Spans are ordered by position in the left text. Matching
    takes two sorts and never produces more pairs than there are anchors.
    """

    def tagged_anchors_expr(anchors: str, side: int) -> str:
        word_anchors = f"filter({anchors}, one -> one.position >= 0)"
        return f"transform({word_anchors}, one -> struct(one.hash, {side} AS side, one.position))"

    def indices_where_expr(array: str, condition: str) -> str:
        return f"filter(transform({array}, (one, at) -> at), at -> {condition})"

    def run_length_expr(side: int) -> str:
        return f"(runs[at + {side + 1}] - runs[at + {side}])"

    def position_expr(side: int) -> str:
        return f"merged[runs[at + {side}] + nth % {run_length_expr(side)}].position"

    def span_boundary_expr(offset: int) -> str:
        neighbour = f"get(pairs, at + {offset})"
        is_contiguous = f"abs({neighbour}.start - pairs[at].start) <= {k}"
        return f"NOT coalesce({neighbour}.shift = pairs[at].shift AND {is_contiguous}, false)"

    # A run groups anchors by (hash, side), so a shared hash has adjacent runs: left, then right.
    is_run_start = (
        "at = 0 OR merged[at - 1].hash != merged[at].hash"
        " OR merged[at - 1].side != merged[at].side"
    )
    run_boundaries = (
        f"concat({indices_where_expr('merged', is_run_start)}, array(size(merged)))"
    )
    shared_runs = indices_where_expr(
        "runs", "get(merged, runs[at]).hash = get(merged, get(runs, at + 1)).hash"
    )
    pair = f"struct({position_expr(1)} - {position_expr(0)} AS shift, {position_expr(0)} AS start)"
    pair_indices = (
        f"sequence(0, greatest({run_length_expr(0)}, {run_length_expr(1)}) - 1)"
    )
    unsorted_pairs = f"flatten(transform({shared_runs}, at -> transform({pair_indices}, nth -> {pair})))"
    sorted_pairs = let(
        "merged",
        f"sort_array(concat({tagged_anchors_expr(left, 0)}, {tagged_anchors_expr(right, 1)}))",
        let("runs", run_boundaries, f"sort_array({unsorted_pairs})"),
    )
    span = (
        "struct(pairs[head].start AS left_start,"
        " pairs[head].start + pairs[head].shift AS right_start,"
        f" pairs[tail].start - pairs[head].start + {k} AS words)"
    )
    span_starts = indices_where_expr("pairs", span_boundary_expr(-1))
    span_ends = indices_where_expr("pairs", span_boundary_expr(1))
    return let(
        "pairs",
        sorted_pairs,
        f"sort_array(zip_with({span_starts}, {span_ends}, (head, tail) -> {span}))",
    )
