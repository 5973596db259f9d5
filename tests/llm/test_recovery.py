"""Every operator that shuffles recovers from partial shuffle output loss. All texts are synthetic."""

import pytest

from launchlens.llm import (
    chat,
    exact,
    language_model,
    lines,
    mixing,
    queries,
    sharding,
    simhash,
)
from launchlens.llm.chunks import chunk_corpus
from launchlens.runtime import stage
from tests.failures import losing_some_outputs
from tests.llm.corpora import frame, generate_random_text


@pytest.fixture(scope="module")
def docs(spark):
    """Duplicate groups with a common footer, plus one repeated row making up a third of the table."""
    rows = [
        (n, f"{generate_random_text(n % 150, 30, 50)}\nfooter", f"source{n % 4}")
        for n in range(200)
    ]
    return stage(frame(spark, rows + [(None, "one row again", None)] * 100, 6), "docs")


def merged_digests(docs):
    return exact.exact_duplicates(docs, fan_in=2, compare_texts=False)


def shards(docs):
    return sharding.assign_shards(docs, 4, ranges_per_shard=8)


def mixed(docs):
    return mixing.apply_mix(docs, queries.plan_default_mix(docs))


def scores(docs):
    corpus = chunk_corpus(docs)
    return language_model.score_corpus(corpus, language_model.fit_model(corpus))


def conversations(docs):
    # Synthetic conversations: each document is one turn.
    turns_df = docs.selectExpr(
        "doc_id DIV 20 AS conv_id",
        "doc_id % 20 AS turn",
        "if(doc_id % 2 = 0, 'user', 'assistant') AS role",
        "text",
    )
    return chat.verify_round_trip(chat.format_turns(turns_df, block_turns=8))


@pytest.mark.parametrize(
    "operator",
    [
        merged_digests,
        exact.exact_duplicates,
        lines.drop_common_lines,
        simhash.drop_near_duplicates,
        shards,
        mixed,
        scores,
        conversations,
    ],
)
def test_result_is_unchanged_after_partial_shuffle_loss(
    spark, docs, configure, operator
):
    configure(
        {
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.coalescePartitions.enabled": "false",
        }
    )
    with losing_some_outputs(spark) as count_recomputed_outputs:
        result_df = operator(docs)
        original_rows = sorted(result_df.collect(), key=repr)
    assert original_rows and count_recomputed_outputs() == 0
    assert sorted(result_df.collect(), key=repr) == original_rows
    assert count_recomputed_outputs() > 0
