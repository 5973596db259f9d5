"""Tests for closed syncmers against a reference implementation, and for positional matching."""

import pytest
import xxhash

from launchlens.llm.syncmers import compare_anchors, fingerprint_texts
from tests.comparing import assert_scalable
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)


def chained_hash(tokens):
    digest = 42
    for token in tokens:
        digest = xxhash.xxh64(token.encode(), seed=digest).intdigest()
    return digest


def reference_closed_syncmers(tokens, k, s):
    smers = [
        chained_hash(tokens[pos : pos + s]) ^ 2**63
        for pos in range(len(tokens) - s + 1)
    ]
    return [
        (pos, chained_hash(tokens[pos : pos + k]) >> 16)
        for pos in range(len(tokens) - k + 1)
        if min(smers[pos : pos + k - s + 1]) in (smers[pos], smers[pos + k - s])
    ]


def reference_text_syncmers(text, k=8, s=2):
    words = split_words((text or "").replace("漢字", "漢 字"))
    anchors = reference_closed_syncmers(words, k, s)
    anchors = anchors if anchors or not words else [(0, chained_hash(words) >> 16)]
    is_short = len(words) < 3 * (2 * k - s - 1)
    for segment in (
        [" ".join(words)] if is_short else [word for word in words if len(word) > 32]
    ):
        anchors += [
            (-1 - pos, digest)
            for pos, digest in reference_closed_syncmers(segment, 5, 2)
        ]
    return anchors


def compare_pairs(spark, *pairs):
    pairs_df = spark.createDataFrame(pairs, "one STRING, other STRING")
    fingerprinted_df = fingerprint_texts(
        fingerprint_texts(pairs_df, "one"), "other", prefix="other_"
    )
    compared_df = compare_anchors(fingerprinted_df, "anchors", "other_anchors")
    return compared_df.select("likeness", "shared_spans").collect()


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 1), (2, 1)])
def test_edge_case_anchors_match_reference(spark, k, s):
    rows = make_edge_case_rows() + [
        (n, generate_random_text(n, n, vocabulary=3)) for n in range(30)
    ]
    fingerprinted_df = fingerprint_texts(
        add_conflicting_columns(frame(spark, rows)), k=k, s=s
    )
    actual = fingerprinted_df.select("text", "anchors").collect()
    assert len(actual) == len(rows)
    assert all(
        list(map(tuple, anchors)) == reference_text_syncmers(text, k, s)
        for text, anchors in actual
    )
    assert_scalable(fingerprinted_df)


def test_anchors_have_expected_density_and_max_gap():
    positions = [
        pos for pos, _ in reference_text_syncmers(generate_random_text(2, 20_000))
    ]
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)
    assert max(next_pos - pos for pos, next_pos in zip(positions, positions[1:])) == 6


def test_fingerprint_serializes_anchors(spark):
    docs = frame(spark, [(1, generate_random_text(3, 40)), (2, None)], 1)
    for text, fingerprint in (
        fingerprint_texts(docs).select("text", "fingerprint").collect()
    ):
        assert fingerprint == " ".join(
            f"{pos}:{digest:X}" for pos, digest in reference_text_syncmers(text)
        )


def test_detects_shared_thirteen_word_span_in_any_context(spark):
    pairs = [
        (
            f"{generate_random_text(n + 100, 20)} {generate_random_text(n, 13)}",
            f"{generate_random_text(n, 13)} {generate_random_text(n + 200, 30)}",
        )
        for n in range(60)
    ]
    for similarity, (span,) in compare_pairs(spark, *pairs):
        assert (
            similarity > 0
            and span.left_start - span.right_start == 20
            and 8 <= span.words <= 13
        )


def test_swapped_passages_are_matched_by_position(spark):
    first = generate_random_text(4, 100)
    second = generate_random_text(5, 300)
    ((similarity, spans),) = compare_pairs(
        spark, (f"{first} {second}", f"{second} {first}")
    )
    assert 0.9 < similarity < 1
    assert [span.right_start - span.left_start for span in spans] == [300, -100]
    assert 90 <= spans[0].words <= 100 and 290 <= spans[1].words <= 300


def test_reports_every_occurrence_of_repeated_passage(spark):
    passage = generate_random_text(8, 100)
    repeated = f"{passage} {generate_random_text(9, 50)} {passage}"
    actual = compare_pairs(
        spark, (repeated, passage), (passage, repeated), (repeated, repeated)
    )
    offsets = [
        [span.right_start - span.left_start for span in spans] for _, spans in actual
    ]
    assert offsets == [[0, -150], [0, 150], [0]]
    assert all(span.words >= 90 for _, spans in actual for span in spans)


def test_short_and_unspaced_texts_remain_similar_after_edit(spark):
    # Synthetic data: texts without spaces, and copies whose last third is overwritten.
    unspaced = generate_random_text(10, 400).replace(" ", "")
    texts = [generate_random_text(n, n) for n in range(3, 45)] + [unspaced]
    pairs = [
        (text, text[: -(len(text) // 3)] + "x" * (len(text) // 3)) for text in texts
    ]
    pairs += [
        (unspaced, f"{unspaced[:1300]} {generate_random_text(11, 100)}"),
        ("one two three", "four five six"),
    ]
    *edited_scores, unrelated_score = (
        similarity for similarity, _ in compare_pairs(spark, *pairs)
    )
    assert min(edited_scores) > 0 == unrelated_score
    assert min(edited_scores[-2:]) > 0.5


def test_similarity_of_identical_unrelated_and_empty_texts(spark):
    text = generate_random_text(6, 200)
    repetitive = "la " * 50
    pairs = [
        (text, text),
        (text, generate_random_text(7, 200)),
        (None, ""),
        (text, None),
        (repetitive, repetitive),
    ]
    actual = [
        (similarity, len(spans)) for similarity, spans in compare_pairs(spark, *pairs)
    ]
    assert actual == [(1, 1), (0, 0), (1, 0), (0, 0), (1, 1)]


def test_empty_table(spark):
    assert fingerprint_texts(frame(spark, [])).collect() == []
