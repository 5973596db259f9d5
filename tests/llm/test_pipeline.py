"""Per-stage and end-to-end tests for the corpus pipeline. All texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from launchlens.runtime import stage
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.failures import losing_executors
from tests.llm.corpora import (
    digest,
    frame,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
)

TOXIC, CLEAN = range(20), range(20, 140)
NEAR_DUPLICATE_ID = 500


def body(doc_id):
    return generate_random_text(doc_id, 60, vocabulary=200)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """A corpus of toxic texts, clean texts sharing a footer and a case/spacing near-duplicate."""
    root = tmp_path_factory.mktemp("corpus")
    rows = [(n, f"slimetoad {body(n)} grubworm", "web") for n in TOXIC]
    rows += [
        (n, f"{body(n)}\nAll rights reserved", "books" if n < 40 else "web")
        for n in CLEAN
    ]
    rows += [(NEAR_DUPLICATE_ID, body(25).upper().replace(" ", "  "), "books")]
    docs = frame(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(root / "documents.parquet"))
    docs.selectExpr("doc_id", "int(doc_id < 20) AS toxic").write.parquet(
        f"{root}/labels.parquet"
    )
    return str(root)


@pytest.fixture(scope="module")
def tokens(spark, corpus_dir):
    return corpus_pipeline.run_pipeline(spark, corpus_dir)


def test_output_is_unaffected_by_executor_loss_and_partitioning(
    spark, corpus_dir, tokens, configure
):
    configure({"shuffle.partitions": 3, "autoBroadcastJoinThreshold": "-1"})
    with losing_executors(spark):
        assert collect_sorted_rows(
            corpus_pipeline.run_pipeline(spark, corpus_dir)
        ) == collect_sorted_rows(tokens)


def test_pipeline_applies_every_stage(tokens):
    rows = tokens.collect()
    copies = Counter(row.doc_id for row in rows)
    assert set(copies) <= set(CLEAN)
    assert all(row.decoded_sha256 == digest(body(row.doc_id)) for row in rows)
    assert all(len(row.token_ids) == row.n_tokens >= 60 for row in rows)
    # The books source is allocated 5/7 of 120 documents but is capped at three copies of its 20.
    assert [copies[n] for n in range(20, 40)] == [3] * 20 and len(rows) == 120


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[1:4])
def test_texts_are_not_reshuffled_after_join(spark, corpus_dir, configure, name, apply):
    configure({"autoBroadcastJoinThreshold": "-1"})
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert (
        "Exchange"
        not in get_physical_plan(apply(spark, docs, corpus_dir)).split("SortMergeJoin")[
            0
        ]
    )


def test_line_removal_updates_n_chars(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    cleaned = corpus_pipeline.remove_common_lines(spark, docs, corpus_dir).collect()
    assert len(cleaned) == docs.count() and all(
        row.n_chars == len(row.text) for row in cleaned
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_tables(
    spark, corpus_dir, name, apply, rows
):
    docs = add_conflicting_columns(frame(spark, rows))
    result = stage(apply(spark, docs, corpus_dir), name)
    output_ids = Counter(collect_sorted_rows(result, "doc_id"))
    input_ids = Counter(row[:1] for row in rows)
    assert apply is corpus_pipeline.encode_tokens or result.dtypes == docs.dtypes
    if apply in (corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix_sources):
        assert set(output_ids) <= set(input_ids) and bool(output_ids) == bool(input_ids)
    else:
        assert output_ids == input_ids
