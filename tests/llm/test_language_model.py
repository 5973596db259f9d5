"""Tests for the distributed suffix tree against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from launchlens.llm import count_table, language_model, queries
from launchlens.llm.chunks import chunk_corpus, pack, unpack
from launchlens.llm.language_model import fit_model, score_corpus
from launchlens.llm.rare_contexts import ContextLevel
from launchlens.llm.suffix_tree import distinct, build_hash_lookup
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    frame,
    make_edge_case_rows,
    add_conflicting_columns,
    split_words,
)

END = ""


class ReferenceContextTree:
    def __init__(self, texts, max_depth=3, min_count=10, min_divergence=0.05):
        self.depth = max_depth
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][word] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        frequent = [
            context for context, n in self.totals.items() if context and n >= min_count
        ]
        retained = [
            context
            for context in frequent
            if self.divergence(context) >= min_divergence
        ]
        self.states = {()} | {
            context[i:] for context in retained for i in range(len(context))
        }

    def events(self, text):
        tokens = [END, *split_words(ascii_lower(text)), END]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.depth) : i]), tokens[i]

    def probability(self, context, word):
        counts = self.after[context]
        total = self.totals[context]
        if not context:
            return (counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))
        return (
            max(counts[word] - 1, 0) + len(counts) * self.probability(context[1:], word)
        ) / total

    def divergence(self, context):
        words = [*self.after[()], None]
        pairs = [
            (self.probability(context, w), self.probability(context[1:], w))
            for w in words
        ]
        assert sum(prob for prob, _ in pairs) == pytest.approx(1)
        return sum(prob * math.log(prob / parent_prob) for prob, parent_prob in pairs)

    def figures(self, text):
        events = list(self.events(text))
        base_score = 0
        score = 0
        for history, word in events:
            while history not in self.states:
                history = history[1:]
            base_score += math.log10(self.probability((), word))
            score += math.log10(self.probability(history, word))
        n_known = sum(word in self.after[()] for _, word in events)
        return (
            len(events),
            n_known,
            self.totals[()],
            pytest.approx(base_score),
            pytest.approx(score),
        )


def generate_markov_text(seed):
    """Generate text from a second-order Markov chain, mixed with rare words."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(rng.randrange(120)):
        successor = (words[-1] * 3 + words[-2]) % 7
        words.append(
            rng.choices([successor, rng.randrange(7), rng.randrange(300)], [5, 3, 2])[0]
        )
    return " ".join(rng.choice("Ww") + str(word) for word in words[2:])


def states_by_depth(model):
    counts = Counter(model.tree.depths[model.tree.retained])
    for row in model.rare.collect():
        counts[row.depth] += len(ContextLevel.unpacked(row).keys)
    return counts


@pytest.mark.parametrize("numbers", [[], [0], [255, 256, 0], [2**62, 5]])
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers


@pytest.mark.parametrize(
    ("chunk_bytes", "fan_out", "options"),
    [
        (1 << 20, 512, {"min_share": 0.003, "min_divergence": 0.2}),
        (5000, 2, {"min_share": 0.003, "min_divergence": 0.2}),
        (5000, 3, {"max_depth": 5}),
        (5000, 512, {"max_depth": 0}),
        (5000, 512, {"max_depth": 5, "min_share": 1, "min_count": 2}),
    ],
)
def test_states_and_scores_match_reference(spark, chunk_bytes, fan_out, options):
    rows = [(n, generate_markov_text(n)) for n in range(250)]
    reference_options = {
        name: value for name, value in options.items() if name != "min_share"
    }
    reference = ReferenceContextTree(
        [text for n, text in rows if n % 5], **reference_options
    )
    corpus = chunk_corpus(
        frame(spark, rows), held_out="doc_id % 5 = 0", chunk_bytes=chunk_bytes
    )
    model = fit_model(corpus, fan_out=fan_out, **options)
    assert states_by_depth(model) == Counter(map(len, reference.states))
    expected = [(n, n % 5 == 0, *reference.figures(text)) for n, text in rows]
    assert collect_sorted_rows(score_corpus(corpus, model)) == expected


def test_context_too_rare_to_broadcast_still_predicts_next_word(spark):
    rows = [(n, generate_markov_text(n) + " p1 p2 p3" * (n < 12)) for n in range(250)]
    model = fit_model(chunk_corpus(frame(spark, rows)), min_share=0.02)
    (row,) = score_corpus(
        chunk_corpus(frame(spark, [(1, "p1 p2 p3")])), model
    ).collect()
    assert row.score > row.base_score + 6
    assert row[2:] == ReferenceContextTree([text for _, text in rows]).figures(
        "p1 p2 p3"
    )


def test_scores_edge_case_rows_with_model_from_another_corpus(spark):
    rows = [(n, text and text[:2000] * 30) for n, text, _ in make_edge_case_rows()]
    reference = ReferenceContextTree([text for _, text in rows])
    model = fit_model(chunk_corpus(add_conflicting_columns(frame(spark, rows))))
    actual = collect_sorted_rows(
        score_corpus(chunk_corpus(frame(spark, make_edge_case_rows())), model)
    )
    assert len(actual) == len(make_edge_case_rows())
    assert all(
        (n, False, *reference.figures(text)) in actual
        for n, text, _ in make_edge_case_rows()
    )


def test_all_tokens_are_unknown_without_training_documents(spark):
    corpus = chunk_corpus(frame(spark, [(1, "a b"), (2, None)]), held_out="true")
    actual = collect_sorted_rows(score_corpus(corpus, fit_model(corpus)))
    assert actual == [(1, True, 3, 0, 0, 0, 0), (2, True, 1, 0, 0, 0, 0)]


def test_empty_table(spark):
    corpus = chunk_corpus(frame(spark, []))
    assert score_corpus(corpus, fit_model(corpus)).collect() == []


def test_context_improves_scores_on_held_out_documents(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(queries.read_corpus(spark, sample_dir), "doc_id", "text")
    )
    held_out = {n for n in texts if zlib.crc32(b"%d" % n) % 5 == 1}
    reference = ReferenceContextTree(
        [texts[n] for n in texts.keys() - held_out], max_depth=0
    )
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert [row[:-1] for row in rows] == [
        (n, n in held_out, *reference.figures(text)[:-1]) for n, text in texts.items()
    ]
    improved = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(improved) > 0.8 * len(improved)


def test_each_lookup_covers_less_than_half_of_corpus(spark):
    rows = [(n, generate_markov_text(n)) for n in range(120)]
    corpus = chunk_corpus(frame(spark, rows), chunk_bytes=1)
    model = fit_model(corpus)
    with patch.object(
        language_model, "count_table", wraps=count_table
    ) as count_table_spy:
        scores = score_corpus(corpus, model)
    requests = [call.args[0] for call in count_table_spy.look_up.call_args_list]
    sender_counts = [
        request.select("sender").distinct().count() for request in requests
    ]
    assert sum(sender_counts) == len(rows) > 2 * max(sender_counts)
    assert collect_sorted_rows(scores, "doc_id") == [(n,) for n, _ in rows]


@pytest.mark.parametrize(
    "numbers", [[], [3, 0, 3], [2**63 - 1, -(2**63), 1, 0, -1, 1, 2**63 - 2]]
)
def test_distinguishes_keys_differing_only_in_low_bits(numbers):
    keys = np.array(numbers, np.int64)
    unique_keys = sorted(set(numbers))
    indices, inverse = distinct(keys)
    assert (
        keys[indices].tolist() == unique_keys
        and keys[indices][inverse].tolist() == numbers
    )
    actual = build_hash_lookup(keys[indices])(np.array([*numbers, 2], np.int64))
    assert actual.tolist() == [*map(unique_keys.index, numbers), -1]
