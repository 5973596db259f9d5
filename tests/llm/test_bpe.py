"""Tests for the backtracking BPE encoder against the tokenizers library and naive BPE merging."""

import os
import random
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from launchlens.llm import queries
from launchlens.llm.bpe import Encoder, Vocabulary, decode, encode
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    digest,
    frame,
    make_edge_case_rows,
    add_conflicting_columns,
)

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "a",
    "0",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(TOKENIZER)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_bpe_merge(data, merges):
    ids = list(data)
    ranks = {
        (left, right): (rank, token) for rank, (left, right, token) in enumerate(merges)
    }
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks
    ]:
        (_, token), i = min(candidates)
        ids[i : i + 2] = [token]
    return ids


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    parts=strategies.lists(
        strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=8)
    )
)
def test_token_ids_match_library_for_arbitrary_text(encoder, library, parts):
    text = "".join(parts)
    assert encoder(text.encode()).tolist() == encode_with_library(library, text)


def test_character_classes_match_library(encoder, library):
    # A contraction remains a single token only after a letter or a digit.
    code_points = (*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200))
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encoder(text.encode()).tolist() == encode_with_library(library, text)


def test_long_unbroken_runs_match_library(encoder, library):
    rng = random.Random(4)
    for text in (
        "a" * 50_001,
        " " * 9_999,
        "=-" * 7_000,
        "".join(rng.choices("etaoin", k=50_000)),
    ):
        assert encoder(text.encode()).tolist() == encode_with_library(library, text)


def test_random_merge_tables_with_unreachable_tokens_match_reference():
    rng = random.Random(6)
    for _ in range(150):
        tokens = [bytes([byte]) for byte in range(256)]
        merges = []
        mergeable_ids = [97, 98]
        for _ in range(25):
            left, right = rng.choices(mergeable_ids, k=2)
            merged_token = tokens[left] + tokens[right]
            if len(merged_token) < 8 and merged_token not in tokens:
                merges.append((left, right, len(tokens)))
                mergeable_ids.append(len(tokens))
                tokens.append(merged_token)
        encoder = Encoder(Vocabulary(tokens, merges, {}))
        for size in range(1, 30):
            data = bytes(rng.choices(b"aab", k=size))
            assert encoder(data).tolist() == reference_bpe_merge(data, merges)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [*make_edge_case_rows(), (7, "a<|endoftext|> b", "web")]
    decoded = decode(
        encode(add_conflicting_columns(frame(spark, rows)), vocabulary), vocabulary
    )
    actual = [
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in decoded.collect()
    ]
    expected = [
        (n, tuple(encode_with_library(library, text)), text or "")
        for n, text, _ in rows
    ]
    assert Counter(actual) == Counter(expected)


def test_added_tokens_can_be_encoded_as_plain_text(spark, vocabulary):
    encoded = encode(
        frame(spark, [(1, "<|endoftext|>")], 1), vocabulary, match_added=False
    )
    assert encoded.first().token_ids == [27, 91, 437, 1659, 5239, 91, 29]


def test_decode_matches_library_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(8)
    batch = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)]
        for n in range(500)
    ]
    rows = [(ids,) for ids in [*batch, None, [64, None, -1, 65]]]
    decoded = decode(spark.createDataFrame(rows, "token_ids ARRAY<INT>"), vocabulary)
    expected = [*library.decode_batch(batch, skip_special_tokens=False), "", "ab"]
    assert [row.decoded for row in decoded.collect()] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(TOKENIZER.with_name("word_bpe_49k.json"))


def test_empty_table(spark, vocabulary):
    assert decode(encode(frame(spark, []), vocabulary), vocabulary).collect() == []


def test_query_matches_library_digests_without_shuffle(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_corpus(spark, sample_dir), "doc_id", "text"
    ):
        ids = encode_with_library(library, text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed).hexdigest(), digest(text)))
    result = queries.token_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("each_value") == 1
    )
    assert collect_sorted_rows(result) == expected
