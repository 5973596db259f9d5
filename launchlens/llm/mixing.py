"""Mix sources to target weights using systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.sqltext import array_literal, to_columns, literal
from launchlens.llm.columns import (
    DOCUMENT_KEY_EXPR,
    TEXT_EXPR,
    WHITESPACE,
    restore_columns,
    stash_columns,
    deterministic_uniform,
)
from launchlens.llm.repeats import add_global_row_number
from launchlens.operators.ranking import number_rows
from launchlens.operators.rows import join_totals
from launchlens.runtime import stage

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY_EXPR = "struct(string(source) AS source)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.selectExpr("string(source) AS source").distinct()
    weight_expr = (
        f"{array_literal(map(float, cycle))}[int((position - 1) % {len(cycle)})]"
    )
    return number_rows(sources, [F.asc_nulls_last("source")]).selectExpr(
        "source", f"{weight_expr} AS weight"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` of each row to include in the mix.

    The result also has `doc_id`, `source`, `size` in words, the source's `source_size` and
    `target`, and the `document` join key used by `apply_mix`.

    A budget of `share` times the total word count is split among the sources in `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times the source size, and the
    excess is redistributed by weight. A document's expected number of copies is target / source
    size. These are accumulated within each source from a single random offset, and a document is
    sampled once for each integer the running sum crosses at that document. Documents are sorted by
    size, so a source deviates from its target by less than the size of its longest document.

    Size ties are broken by a seeded hash, so results are deterministic regardless of partitioning.
    Null text has size 0, and null is treated as a separate source. A source with no words or no
    positive weight gets no copies. Duplicate rows and rows with null IDs count as ordinary
    documents. Other columns are ignored, and empty input returns no rows.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    doc_sizes = docs.selectExpr(
        f"{DOCUMENT_KEY_EXPR} AS document",
        f"{_SOURCE_KEY_EXPR} AS origin",
        f"bigint(regexp_count({TEXT_EXPR}, r'[^{WHITESPACE}]+')) AS size",
    )
    order_by = to_columns(
        "origin", "size", f"xxhash64({literal(seed)}, document)", "document"
    )
    numbered = add_global_row_number(doc_sizes, order_by)
    sources = numbered.groupBy("origin").agg(
        *to_columns("sum(size) AS source_size", "min(position) AS first_position")
    )
    targets = _allocate_source_targets(sources, weights, share, max_epochs)

    # Accumulate only the fractional rate, so rounding error in a long sum cannot add a whole copy.
    def build_cumulative_expr(n_docs_expr: str) -> str:
        return f"floor(({n_docs_expr}) * (rate % 1) + {deterministic_uniform(literal(seed), 'origin')})"

    extra_copies_expr = f"{build_cumulative_expr('position - first_position + 1')} - {build_cumulative_expr('position - first_position')}"
    return join_totals(numbered, targets, ["origin"]).selectExpr(
        "document.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        f"floor(rate) + {extra_copies_expr} AS copies",
        "document",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` unchanged according to `plan`, which must be built from `docs`.

    Copies are split evenly among rows with the same ID, source and text (nulls compare equal). Row
    numbers determine which duplicates get an extra copy, so duplicates never need to be shuffled
    to a single task.
    """
    join_keys = ["document", "origin"]
    copy_counts = stage(
        plan.selectExpr("document", f"{_SOURCE_KEY_EXPR} AS origin", "copies")
        .groupBy(*join_keys)
        .agg(*to_columns("sum(copies) AS copies", "count(*) AS repeats"))
        .filter("copies > 0"),
        "taken",
    )
    keyed = stash_columns(docs, document=DOCUMENT_KEY_EXPR, origin=_SOURCE_KEY_EXPR)
    sampled = keyed.join(
        copy_counts.filter("copies % repeats = 0"), join_keys
    ).selectExpr("*", "0L AS position")
    uneven_counts = copy_counts.filter("copies % repeats > 0")
    if not uneven_counts.isEmpty():
        sampled = sampled.unionByName(
            add_global_row_number(keyed.join(uneven_counts, join_keys), join_keys)
        )
    row_copies_expr = "int((copies + position % repeats) DIV repeats)"
    return restore_columns(
        sampled.selectExpr("*", f"explode(array_repeat(0, {row_copies_expr}))"), docs
    )


def _allocate_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from sources at their cap."""
    positive_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(*to_columns(f"{_SOURCE_KEY_EXPR} AS origin"))
        .agg(*to_columns("sum(double(weight)) AS weight"))
    )
    max_epochs_expr = literal(float(max_epochs))
    sources = stage(
        sources.join(positive_weights, "origin", "left").selectExpr(
            *sources.columns,
            "coalesce(weight, 0) AS weight",
            f"{max_epochs_expr} * source_size AS ceiling",
        ),
        "sources",
    )
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        allocation_expr = f"{literal(words_per_weight)} * weight"
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            *to_columns(
                "sum(source_size)",
                f"count_if({allocation_expr} >= ceiling)",
                f"sum(if({allocation_expr} >= ceiling, ceiling, 0))",
                f"sum(if({allocation_expr} >= ceiling, 0, weight))",
            )
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
    return sources.selectExpr(
        "origin",
        "source_size",
        "first_position",
        f"least({allocation_expr}, ceiling) AS target",
        f"if(source_size > 0, least({allocation_expr} / source_size, {max_epochs_expr}), 0) AS rate",
    )
