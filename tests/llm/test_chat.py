"""Tests for chat templates, turn order and loss masks. All conversations are synthetic."""

import pytest
from hypothesis import given, settings, strategies

from launchlens.functions.sqltext import to_columns
from launchlens.llm.chat import format_turns, verify_round_trip, build_training_texts
from launchlens.llm.templates import CHATML_TEMPLATE, HEADINGS_TEMPLATE, ChatTemplate
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import digest, add_conflicting_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
FRAGMENTS = ["\\", "0", "1", "#", "### ", ": ", ":", "</turn", ">", "\n"]
FRAGMENTS += [CHATML_TEMPLATE.opening, CHATML_TEMPLATE.closing]
TRICKY_TEXT = strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


@pytest.mark.parametrize("template", [HEADINGS_TEMPLATE, CHATML_TEMPLATE])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    messages=strategies.lists(strategies.tuples(TRICKY_TEXT, TRICKY_TEXT), max_size=4)
)
def test_text_and_role_cannot_inject_turn_markers(template, messages):
    formatted = "".join(
        segment for turn in messages for segment, _ in template.segments(*turn)
    )
    assert (
        formatted.count(template.opening)
        == formatted.count(template.closing)
        == len(messages)
    )
    assert list(template.read_turns([formatted])) == messages
    assert list(template.read_turns(iter(formatted))) == messages


def test_template_defines_loss_mask():
    assert HEADINGS_TEMPLATE.segments("assistant", "a\\</turn>") == [
        ("### assistant: ", False),
        ("a\\0\\2", True),
        ("</turn>", False),
        ("\n", False),
    ]
    loss_segments = [
        text for text, loss in CHATML_TEMPLATE.segments("assistant", "hi") if loss
    ]
    assert loss_segments == ["hi", "<|im_end|>"]
    assert not any(loss for _, loss in CHATML_TEMPLATE.segments("user", "hi"))


@pytest.mark.parametrize("closing", ["", "\n\n", "\\end", "0>"])
def test_rejects_ambiguous_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate("<turn>", ": ", closing)


@pytest.mark.parametrize("block_turns", [1, 3, 1024])
def test_validates_turn_order_across_blocks(spark, block_turns):
    expected = {
        "suaua": (True, True, None),
        "uattau": (True, False, None),
        "a": (False, False, 0),
        "uauaaua": (False, False, 4),
        "uasua": (False, False, 2),
        "uxa": (False, False, 1),
    }
    rows = [
        (conv_id, 2 * i - 3, ROLES[code], "words")
        for conv_id, role_codes in enumerate(expected)
        for i, code in enumerate(role_codes)
    ]
    summary = verify_round_trip(
        format_turns(turns(spark, rows[::-1]), block_turns=block_turns)
    )
    actual = collect_sorted_rows(
        summary, "conv_id", "valid", "complete", "first_illegal_position"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, 0, None, "no role"),
        (1, 1, "assistant", "tie 👍"),
        (1, 1, "user", "again"),
        (1, 1, "user", "again"),
        (1, 2, "assistant", None),
        (1, None, "assistant", "### \\" * 100_000),
        (None, 0, "user", ""),
    ]
    formatted = format_turns(
        add_conflicting_columns(turns(spark, rows[::-1])), block_turns=2
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows[:-1]
    )
    loss_text = "tie 👍" + "### \\" * 100_000
    assert [row[:5] for row in collect_sorted_rows(verify_round_trip(formatted))] == [
        (None, 1, digest("user\n\n"), 0, digest("")),
        (1, 6, digest(transcript), len(loss_text), digest(loss_text)),
    ]


def test_round_trip_is_independent_of_partitioning_and_row_order(spark):
    rows = [
        (n, i, ROLES["ua"[i % 2]], f"\\{n} {i}") for n in range(9) for i in range(n)
    ]
    formatted = format_turns(turns(spark, rows), block_turns=4)
    final_turns = collect_sorted_rows(formatted.filter("final"), "conv_id", "position")
    assert final_turns == [(n, n - 1) for n in range(1, 9)]
    expected = [
        (
            n,
            n,
            digest("".join(f"{role}\n{text}\n" for m, _, role, text in rows if m == n)),
        )
        for n in range(1, 9)
    ]
    reordered = formatted.coalesce(1).sortWithinPartitions(
        *to_columns("conv_id", "position = 1")
    )
    for df in (formatted, formatted.repartition(5), reordered):
        assert [
            row[:3] for row in collect_sorted_rows(verify_round_trip(df))
        ] == expected


def test_training_texts_include_loss_spans(spark):
    rows = [(1, i, ROLES[code], f"é{i}") for i, code in enumerate("uauaa")]
    first, second = sorted(
        build_training_texts(format_turns(turns(spark, rows)), max_turns=4).collect()
    )
    assert first.valid and [first.text[a:b] for a, b in first.loss_spans] == [
        "é1",
        "é3",
    ]
    assert tuple(second) == (1, 1, False, "### assistant: é4</turn>\n", [(15, 17)])


def test_large_conversation_is_distributed_across_tasks(spark, configure):
    configure({"adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'hi' AS text",
    )
    formatted = format_turns(df, block_turns=99).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    checks = "count(DISTINCT task)", "count(*)", "every(valid AND position = turn)"
    assert tuple(formatted.selectExpr(*checks).first()) == (8, 20_000, True)


def test_empty_table(spark):
    assert verify_round_trip(format_turns(turns(spark, []))).collect() == []
