"""Store a corpus as dictionary-encoded chunks, so it is tokenized once and is cheap to transfer."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from launchlens.llm.columns import TEXT_BYTES_EXPR
from launchlens.llm.tasks import Record, batch_by_weight, map_records
from launchlens.runtime import stage

# Words are never empty, so the empty token can mark the end of one text and the start of the next.
_END_TOKEN = b""
END_HASH = np.uint64(xxh3_64_intdigest(_END_TOKEN)).astype(np.int64)

_CHUNK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, lengths ARRAY<BIGINT>, words BINARY,"
    " codes BINARY, train_tokens BIGINT"
)


def pack(numbers: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes (byte stream split) and compress them."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    values = numbers.astype(np.int64, copy=False)
    planes = (
        (values >> 8 * index if index else values).astype(np.uint8)
        for index in range(width)
    )
    return bytes([width]) + zstandard.compress(b"".join(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the integers serialized by `pack`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        numbers <<= 8
        numbers |= plane
    return numbers


class Chunk(NamedTuple):
    """Concatenated documents. `codes` index into `words`, the hashes of the distinct tokens."""

    words: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def whole(cls, record: Record) -> Chunk:
        lengths = np.array(record.lengths, np.int64)
        return cls(np.frombuffer(record.words, np.int64), unpack(record.codes), lengths)

    @classmethod
    def training(cls, record: Record) -> Chunk:
        """Deserialize a chunk, excluding held-out documents."""
        words, codes, lengths = cls.whole(record)
        train_mask = ~np.array(record.held_out)
        return cls(words, codes[np.repeat(train_mask, lengths)], lengths[train_mask])

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def chunk_corpus(
    docs: DataFrame, *, held_out: str = "false", chunk_bytes: int = 6 << 20
) -> DataFrame:
    """Stage `docs` as one row per roughly `chunk_bytes` of text, without splitting documents.

    Each text is tokenized into ASCII-lowercased words plus one end token. Tokens are identified by
    a 64-bit hash. Rows matching the SQL predicate `held_out` are excluded from training.
    """
    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"coalesce({held_out}, false) AS held_out",
        f"{TEXT_BYTES_EXPR} AS text",
    )
    chunks_df = map_records(
        input_df, partial(_encode_chunks, chunk_bytes), _CHUNK_SCHEMA
    )
    # Materialize the chunk ids and boundaries, which could otherwise change on a task retry.
    return stage(
        chunks_df.selectExpr("monotonically_increasing_id() AS chunk", "*"), "chunks"
    )


def _encode_chunks(chunk_bytes: int, records: Iterator[Record]) -> Iterator[tuple]:
    for docs in batch_by_weight(records, lambda doc: len(doc.text) + 64, chunk_bytes):
        # The trailing space makes the split emit the empty end token.
        texts = pa.array(
            [(doc.text.lower() + b" ").lstrip() for doc in docs], pa.large_binary()
        )
        tokens = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        lengths = tokens.value_lengths().to_pylist()
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        # Assign small codes to frequent words for better compression.
        by_frequency = np.argsort(-np.bincount(codes), kind="stable")
        yield (
            [doc.doc_id for doc in docs],
            [doc.held_out for doc in docs],
            lengths,
            hashes[by_frequency].tobytes(),
            pack(np.argsort(by_frequency)[codes]),
            sum(length for doc, length in zip(docs, lengths) if not doc.held_out),
        )
