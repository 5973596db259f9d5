"""Backtracking byte-level BPE that produces the same tokens as standard pairwise merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (van Antwerpen and Neubeck, 2024). The encoder therefore takes
the longest Aho-Corasick match at the current position, tries shorter tokens until one is compatible
with the previous token, and backtracks if none is. It never revisits an exhausted position, so it
runs in time linear in the length of the text.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame

from launchlens.llm.columns import TEXT_BYTES_EXPR, restore_columns, stash_columns
from launchlens.llm.tasks import map_values

# Splits text into pieces (pre-tokens) before BPE. Tokens never cross a piece boundary.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16.0. The `tokenizers` library pre-tokenizes with that
# version, so it treats them as symbols.
_NEWER_UNICODE_RANGES = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D"
    " 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F"
    " 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA"
    " 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24"
    " 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED"
    " 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479"
)

# Bytes that a tokenizer file stores as is. All other bytes are mapped to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Per-task cache limits. They bound memory use and do not affect results.
_PAIR_CACHE_SIZE = 1 << 18
_PIECE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_CHARS = 64


class Vocabulary(NamedTuple):
    """Token bytes indexed by id, merges (left, right, result) in rank order, and added tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE vocabulary from a `tokenizers` JSON file.

        Only the calling process reads the file. Unsupported options raise a `ValueError`.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_byte = dict(enumerate(unprintable, 0x100))
        ids = spec["model"]["vocab"]
        added = {
            token["content"]: token["id"] for token in spec.get("added_tokens", ())
        }
        tokens = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for name, token in (ids | added).items():
            is_added = name in added
            tokens[token] = (
                name.encode() if is_added else name.translate(to_byte).encode("latin-1")
            )
        raw_merges = spec["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        _validate_merge_order(tokens, merges)
        return cls(tokens, merges, added)


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "ignore_merges")),
        *map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token.get(option)
            for token in spec.get("added_tokens", ())
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _validate_merge_order(
    tokens: list[bytes], merges: list[tuple[int, int, int]]
) -> None:
    reachable = {token for token, content in enumerate(tokens) if len(content) == 1}
    if len(reachable) < 256:
        raise ValueError("The vocabulary must have a token for every byte")
    for left, right, token in merges:
        if left not in reachable or right not in reachable:
            raise ValueError("A merge must come after the merges that make its parts")
        reachable.add(token)


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a function that splits text with `_PRETOKENIZE_PATTERN`.

    Excluding `_NEWER_UNICODE_RANGES` is slower, so it is only done for texts that may need it.
    """
    ranges = regex.sub(
        r"(\w+) ?", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    strict_pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{ranges}]]", _PRETOKENIZE_PATTERN
    )
    fast_re = regex.compile(_PRETOKENIZE_PATTERN)
    strict_re = regex.compile(strict_pattern, regex.VERSION1)
    prefilter_re = regex.compile(f"[{ranges[0]}-{ranges[-1]}]")
    return lambda text: (strict_re if prefilter_re.search(text) else fast_re).findall(
        text
    )


class MergeTable:
    """Records the merge that produces each reachable token, to check adjacent-pair compatibility."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens, merges, _ = vocabulary
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        # Maps each token to (rank, left, right). Single-byte tokens have rank -1.
        self.made = {
            token: (-1, 0, 0)
            for token, content in enumerate(tokens)
            if len(content) == 1
        }
        for rank, (left, right, token) in enumerate(merges):
            if (
                left in self.made
                and right in self.made
                and self.compatible(left, right, rank)
            ):
                self.made[token] = rank, left, right

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below `rank_limit` would join bytes of `left` and `right`.

        Undoes the merges that produced the two tokens in reverse order. This visits every pair that
        was ever adjacent at their boundary, along with the rank at which it was replaced.
        """
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self.made[left]
            right_rank, right_head, _ = self.made[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge takes priority here.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class BacktrackingEncoder:
    """Encodes one piece using a token automaton, prefix fallbacks and a pair-compatibility cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        merges = MergeTable(vocabulary)
        # Pair compatibility is computed lazily and cached.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(merges.compatible)
        self._lengths = [len(content) for content in vocabulary.tokens]
        self._shorter = [None] * len(vocabulary.tokens)
        self._automaton = ahocorasick.Automaton()
        word_to_id = {
            vocabulary.tokens[token].decode("latin-1"): token for token in merges.made
        }
        for word, token in word_to_id.items():
            self._automaton.add_word(word, (len(word) - 1, token))
            prefixes = (word[:size] for size in range(len(word) - 1, 0, -1))
            self._shorter[token] = next(
                (word_to_id[p] for p in prefixes if p in word_to_id), None
            )
        self._automaton.make_automaton()

    def encode(self, piece: str) -> bytes:
        """Return the token ids of a piece, packed as 32-bit integers."""
        word = piece.encode().decode("latin-1")
        lengths = self._lengths
        next_prefix = self._shorter
        is_compatible = self._compatible
        size = len(word)
        # The longest untried token starting at each position.
        candidates = [None] * size
        for end, (offset, token) in self._automaton.iter(word):
            candidates[end - offset] = token
        token_ids, position = [], 0
        while position < size:
            token = candidates[position]
            if token is None:
                position -= lengths[token_ids.pop()]
                continue
            candidates[position] = next_prefix[token]
            if not token_ids or is_compatible(token_ids[-1], token):
                token_ids.append(token)
                position += lengths[token]
        return array("i", token_ids).tobytes()


class Encoder:
    """Encodes UTF-8 text to token ids, matching added tokens first and pre-tokenizing the rest."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._fresh = BacktrackingEncoder(vocabulary).encode
        self._cached = lru_cache(_PIECE_CACHE_SIZE)(self._fresh)
        self._pieces = _build_pretokenizer()
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        ).split

    def __call__(self, text: bytes) -> np.ndarray:
        decoded = text.decode(errors="replace")
        encode_cached = self._cached
        encode_uncached = self._fresh
        packed = []
        for part in self._around_added(decoded) if self._added else [decoded]:
            if part in self._added:
                packed.append(array("i", [self._added[part]]).tobytes())
            else:
                packed += [
                    (
                        encode_cached(piece)
                        if len(piece) <= _MAX_CACHED_PIECE_CHARS
                        else encode_uncached(piece)
                    )
                    for piece in self._pieces(part)
                ]
        return np.frombuffer(b"".join(packed), np.int32)


class Decoder:
    """Decodes token ids to text using a contiguous buffer of token bytes and an offset table."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._content = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._offsets = np.cumsum([0, *map(len, vocabulary.tokens)])

    def __call__(self, token_ids: Sequence[int]) -> str:
        ids = np.asarray(token_ids, np.int64)
        ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)]
        ends = self._offsets[ids + 1]
        sizes = ends - self._offsets[ids]
        byte_indices = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        return self._content[byte_indices].tobytes().decode(errors="replace")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, match_added: bool = True
) -> DataFrame:
    """Tokenize each row's full `text` into a `token_ids` column, without a shuffle.

    Added tokens, such as an end-of-text marker, are matched as single tokens. If `match_added` is
    false, they are encoded as ordinary text. Null or empty text yields no tokens, and invalid UTF-8
    is replaced with U+FFFD. Document ids are not read, so rows with null or duplicate ids are
    encoded independently. Other columns pass through, and empty input returns no rows.
    """
    effective_vocab = vocabulary if match_added else vocabulary._replace(added={})
    return docs.withColumn(
        "token_ids",
        _map_with_vocabulary(
            docs, TEXT_BYTES_EXPR, effective_vocab, Encoder, "ARRAY<INT>"
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, including added tokens, into a `decoded` column.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Other columns pass through, and empty input returns no rows.
    """
    ids_expr = "array_compact(coalesce(CAST(token_ids AS ARRAY<BIGINT>), array()))"
    return df.withColumn(
        "decoded", _map_with_vocabulary(df, ids_expr, vocabulary, Decoder, "STRING")
    )


def encode_with_digests(
    docs: DataFrame, vocabulary: Vocabulary, *, keep_ids: bool = True
) -> DataFrame:
    """Run `encode` and `decode` in one pass, adding counts and checksums to verify the tokens.

    Adds `n_tokens`, `ids_sha256` (over the ids as little-endian 32-bit integers) and
    `decoded_sha256` (over the decoded text). If `keep_ids` is false, `token_ids` is null.
    """

    def run_round_trip(encoder: Encoder, decoder: Decoder, text: bytes) -> tuple:
        ids = encoder(text)
        digests = (
            sha256(data).hexdigest()
            for data in (ids.astype("<u4"), decoder(ids).encode())
        )
        return len(ids), *digests, ids if keep_ids else None

    def build_mapper(vocab: Vocabulary) -> Callable:
        return partial(run_round_trip, Encoder(vocab), Decoder(vocab))

    fields = {
        "n_tokens": "BIGINT",
        "ids_sha256": "STRING",
        "decoded_sha256": "STRING",
        "token_ids": "ARRAY<INT>",
    }
    result_type = f"STRUCT<{', '.join(map(': '.join, fields.items()))}>"
    encoded_df = stash_columns(
        docs,
        tokens=_map_with_vocabulary(
            docs, TEXT_BYTES_EXPR, vocabulary, build_mapper, result_type
        ),
    )
    return restore_columns(
        encoded_df, docs, **{name: f"tokens.{name}" for name in fields}
    )


def _map_with_vocabulary(
    df: DataFrame,
    input_expr: str,
    vocabulary: Vocabulary,
    build_mapper: Callable,
    result_type: str,
) -> Column:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return map_values(
        input_expr,
        lambda: build_mapper(Vocabulary(*broadcast_vocab.value)),
        result_type,
    )
