"""Tests for text normalization, matching, scoring and lexicon learning. The insults are synthetic."""

import random
import zlib

import pytest

from launchlens.llm import queries
from launchlens.llm.lexicon import TextNormalizer, Lexicon, LexiconMatcher
from launchlens.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import frame, make_edge_case_rows, add_conflicting_columns

LEXICON = Lexicon(
    {"slimetoad": 1.0, "grub*": 0.5, "grubworm": 0.8, "go boil": 1.0},
    exceptions=("grubstake", "go boil the pasta"),
    threshold=0.005,
)


def get_match_weights(text):
    matcher = LexiconMatcher(LEXICON.terms, LEXICON.exceptions)
    return list(matcher.hits(matcher.fold(text)).values())


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.mark.parametrize(
    "disguised",
    [
        "SLIMETOAD!!",
        "5l1m3t0@d",
        "s1ime7oad",
        "$limetoad",
        "@slimetoad",
        "ѕlіmеtоаd",
        "ｓｌｉｍｅｔｏａｄ",
        "𝐬𝐥𝐢𝐦𝐞𝐭𝐨𝐚𝐝",
        "slime\u200btoa\u0336d",
    ],
)
def test_matches_obfuscated_terms(disguised):
    assert get_match_weights(f"you {disguised}") == [1.0]


def test_normalizer_drops_numbers_and_preserves_accents():
    assert TextNormalizer()("Room 455, 2nd cafe\u0301") == " room 2nd café "


def test_terms_match_whole_words_using_highest_weight():
    assert get_match_weights("slimetoads unslimetoad ungrub") == []
    assert get_match_weights("slimetoad slimetoad grubby grubworm, go\nboil") == [
        1,
        1,
        0.5,
        0.8,
        1,
    ]


def test_exceptions_only_suppress_matches_within_their_span():
    assert get_match_weights("Go boil the pasta, grubstake") == []
    assert get_match_weights("go boil the sea, grubstake grubstakes") == [1.0, 0.5]


def test_scores_are_length_normalized_and_cover_full_text(spark):
    rows = [
        (1, "fine " * 99 + "slimetoad"),
        (2, "fine " * 299 + "slimetoad"),
        (3, "fine " * 98_900 + "slimetoad " * 1000),
    ]
    scored_df = score_toxicity(frame(spark, rows), LEXICON)
    assert collect_sorted_rows(
        scored_df, "doc_id", "score", "predicted", "n_matches"
    ) == [
        (1, 0.5, 1, 1),
        (2, pytest.approx(0.2), 0, 1),
        (3, pytest.approx(0.8), 1, 1000),
    ]
    clean_df = drop_toxic(frame(spark, rows), LEXICON)
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,)]


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark):
    docs = add_conflicting_columns(frame(spark, make_edge_case_rows()))
    scored_df = score_toxicity(docs, LEXICON)
    assert scored_df.columns == [*docs.columns, "predicted", "n_matches"]
    assert collect_sorted_rows(scored_df, "score", "predicted", "density") == [
        (0, 0, "extra")
    ] * len(make_edge_case_rows())
    assert collect_sorted_rows(drop_toxic(docs, LEXICON)) == collect_sorted_rows(docs)


def test_learns_stems_and_exceptions_without_overfitting_to_duplicates(spark):
    rng = random.Random(9)

    def make_text(*extra_words):
        words = ["".join(rng.choices("bdfhkmnp", k=3)) for _ in range(80)]
        return " ".join(
            rng.sample([*words, *extra_words], len(words) + len(extra_words))
        )

    insults = [f"grub{suffix}" for suffix in ("by", "worm", "face", "hound", "wart")]
    duplicated_text = make_text("bystander", *insults[:2])
    toxic_texts = [make_text(*rng.sample(insults, 2)) for _ in range(40)]
    toxic_texts += [f"{duplicated_text} {n}x" for n in range(40)]
    clean_texts = [make_text() for _ in range(400)] + [
        make_text("grubstake") for _ in range(3)
    ]
    docs = add_conflicting_columns(
        frame(spark, list(enumerate(toxic_texts + clean_texts)))
    )
    label_rows = [(n, int(n < 80)) for n in range(490)] + [
        (None, 1),
        (0, 0),
        (100, None),
    ]
    lexicon = learn_lexicon(docs, labels(spark, label_rows))
    assert lexicon.terms["grub*"] > 0.99 and "bystander" not in lexicon.terms
    held_out_rows = [
        (1, make_text("grubnose", "gru8by")),
        (2, make_text("grubstake", "grubstake")),
        (3, make_text()),
    ]
    scored_df = score_toxicity(frame(spark, held_out_rows), lexicon)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


@pytest.mark.parametrize("known", [[], [(4, 0)], [(1, 1), (2, 1), (5, 0)]])
def test_lexicon_is_unchanged_without_words_from_both_classes(spark, known):
    assert (
        learn_lexicon(
            frame(spark, make_edge_case_rows()), labels(spark, known), start=LEXICON
        )
        == LEXICON
    )


def test_empty_table(spark):
    docs = frame(spark, [])
    assert (
        score_toxicity(docs, learn_lexicon(docs, labels(spark, [(1, 1)]))).collect()
        == []
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(
        collect_sorted_rows(
            queries.read_corpus(spark, data_dir, "labels"), "doc_id", "toxic"
        )
    )
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    label_pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    true_positives = label_pairs.count((1, 1))
    assert true_positives / (true_positives + label_pairs.count((0, 1))) > 0.95
    assert true_positives / (true_positives + label_pairs.count((1, 0))) > 0.88
