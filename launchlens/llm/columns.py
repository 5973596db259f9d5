"""SQL expressions and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions.sqltext import array_literal, literal

WHITESPACE = r"\x20\x09-\x0D"
TEXT_EXPR = "coalesce(string(text), '')"
TEXT_BYTES_EXPR = f"binary({TEXT_EXPR})"

# Composite key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last.
# The cast matches its type after staging, so a window and a later join on it share one shuffle.
DOCUMENT_KEY_EXPR = (
    f"CAST(struct(doc_id IS NULL, doc_id, xxhash64({TEXT_EXPR}))"
    " AS STRUCT<unnamed: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>)"
)


def _to_column(value: str | Column) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _passthrough_aliases(docs: DataFrame) -> list[str]:
    return [
        "text" if name.lower() == "text" else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def stash_columns(docs: DataFrame, **temp_columns: str | Column) -> DataFrame:
    """Add `temp_columns` and alias every input column except `text` to avoid name collisions."""
    return docs.select("*", *map(_to_column, temp_columns.values())).toDF(
        *_passthrough_aliases(docs), *temp_columns
    )


def restore_columns(
    stashed_df: DataFrame, docs: DataFrame, **results: str | Column
) -> DataFrame:
    """Undo `stash_columns(docs)`. Each of `results` replaces a same-named column or is appended."""
    projection = [
        (
            (name.lower(), results.pop(name.lower()))
            if name.lower() in results
            else (name, alias)
        )
        for name, alias in zip(docs.columns, _passthrough_aliases(docs))
    ]
    return stashed_df.select(
        *(
            _to_column(value).alias(name)
            for name, value in [*projection, *results.items()]
        )
    )


def deterministic_uniform(*keys: str) -> str:
    """Return SQL for a pseudorandom number in [0, 1) derived only from `keys`, so retries match."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {literal(2.0**53)})"


def large_array_literal(values: Sequence[object], element_type: str) -> str:
    """Return SQL for a large constant array parsed as one token. Values must not contain commas."""
    return f"CAST(split({literal(','.join(map(str, values)))}, ',') AS ARRAY<{element_type}>)"


def find_range_index(key: str, starts: Sequence[object], key_type: str) -> str:
    """Return SQL that binary-searches sorted `starts` for the last index with start <= `key`.

    The expression evaluates to 0 if there is no such index.
    """
    steps = array_literal(1 << bit for bit in reversed(range(len(starts).bit_length())))
    can_advance = f"get({large_array_literal(starts, key_type)}, found + step) <= {key}"
    return f"aggregate({steps}, 0, (found, step) -> if({can_advance}, found + step, found))"
