"""Format conversations for training and validate their turn order with a state machine.

Conversations are split into blocks of turns, so a very long one is spread across many tasks.
Using only the roles, each block first computes its exit state for every possible entry state.
Chaining these summaries gives the actual entry state of each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, count, groupby, pairwise

import zstandard
from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns, literal
from launchlens.llm.columns import TEXT_EXPR
from launchlens.llm.tasks import Record, batch_by_weight, map_groups, map_records
from launchlens.llm.templates import (
    HEADINGS_TEMPLATE,
    REJECTED,
    RoleStateMachine,
    ChatTemplate,
)

_BLOCK_KEY = ("conv_id", "block")
_TURN_ORDER = ("turn", "role")
_FORMATTED_SCHEMA = (
    "conv_id BIGINT, position BIGINT, final BOOLEAN, turn BIGINT, role STRING, state STRING,"
    " valid BOOLEAN, complete BOOLEAN, segments ARRAY<STRUCT<text: STRING, loss: BOOLEAN>>"
)
_RUN_CHARS = 1 << 20
_RUN_SCHEMA = (
    "conv_id BIGINT, position BIGINT, whole BOOLEAN, said BINARY, trained BINARY, n_turns BIGINT,"
    " loss_chars BIGINT, formatted_chars BIGINT, complete BOOLEAN, first_illegal BIGINT"
)
_ROUND_TRIP_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,"
    " formatted_chars BIGINT, valid BOOLEAN, complete BOOLEAN, first_illegal_position BIGINT"
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS_TEMPLATE,
    *,
    block_turns: int = 1024,
) -> DataFrame:
    """Format each (`conv_id`, `turn`, `role`, `text`) row as text `segments` with loss flags.

    `position` is the turn's zero-based index in its conversation, `final` marks the last turn, and
    `state` is the machine's state after the turn. `valid` means all turns so far were legal, and
    `complete` means the conversation may end here. Illegal turns are still formatted, so the caller
    decides whether to drop or truncate the conversation.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are separate
    turns. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be positive")
    normalized_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn) DIV {block_turns}, {2**63 - 1}) AS block",
        "true AS is_turn",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        f"{TEXT_EXPR} AS text",
    )
    summaries_df = map_groups(
        normalized_df.select(*_BLOCK_KEY, *_TURN_ORDER).repartition(*_BLOCK_KEY),
        _BLOCK_KEY,
        _TURN_ORDER,
        partial(_summarise_block, template.machine),
        "conv_id BIGINT, block BIGINT, turns BIGINT, exits MAP<STRING, STRING>",
    )
    entry_states_df = map_groups(
        summaries_df.repartition("conv_id"),
        ["conv_id"],
        ["block"],
        partial(_chain_blocks, template.machine),
        "conv_id BIGINT, block BIGINT, is_turn BOOLEAN, position BIGINT, state STRING,"
        " final_position BIGINT",
    )
    return map_groups(
        normalized_df.unionByName(
            entry_states_df, allowMissingColumns=True
        ).repartition(*_BLOCK_KEY),
        _BLOCK_KEY,
        ["is_turn", *_TURN_ORDER, "text"],
        partial(_format_block, template),
        _FORMATTED_SCHEMA,
    )


def build_training_texts(formatted_df: DataFrame, *, max_turns: int = 256) -> DataFrame:
    """Concatenate the output of `format_turns` into a `text` and `loss_spans` per conversation.

    Spans are half-open code point ranges [`start`, `end`). To bound row size, a conversation longer
    than `max_turns` turns is split into multiple rows, numbered by `part`.
    """
    segments_expr = (
        "flatten(sort_array(collect_list(struct(position, segments))).segments)"
    )
    end_expr = "done.chars + length(piece.text)"
    spans_expr = f"""aggregate(
        pieces,
        struct(0 AS chars, CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>) AS spans),
        (done, piece) -> struct(
            {end_expr} AS chars,
            if(piece.loss, array_append(done.spans, struct(done.chars AS start, {end_expr} AS end)),
               done.spans) AS spans)).spans"""
    return (
        formatted_df.groupBy(
            *to_columns("conv_id", f"position DIV {literal(max_turns)} AS part")
        )
        .agg(*to_columns("every(valid) AS valid", f"{segments_expr} AS pieces"))
        .selectExpr(
            "* EXCEPT (pieces)",
            "array_join(pieces.text, '') AS text",
            f"{spans_expr} AS loss_spans",
        )
    )


def verify_round_trip(
    formatted_df: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    r"""Parse the output of `format_turns` to verify that each conversation round-trips losslessly.

    `turns_sha256` covers role, \n, text, \n of each parsed turn. `loss_chars` and `loss_sha256`
    cover all text that contributes to the loss, unescaped. Input rows may be in any order.

    Runs of consecutive turns are parsed before the shuffle, and a run that covers a whole
    conversation is hashed there too. SHA-256 must be computed sequentially, so the runs of a longer
    conversation are compressed and streamed through a single task, which only hashes them.
    """
    turns = formatted_df.drop("turn", "role", "state")
    runs_df = map_records(
        turns, partial(_parse_runs, template), _RUN_SCHEMA
    ).repartition("conv_id")
    return map_groups(
        runs_df, ["conv_id"], ["position"], _merge_runs, _ROUND_TRIP_SCHEMA
    )


def _summarise_block(
    machine: RoleStateMachine, turns: Iterator[Record]
) -> Iterator[tuple]:
    exit_states, n_turns = {state: state for state in machine.moves}, 0
    for turn in turns:
        exit_states = {
            entry: machine.step(state, turn.role)
            for entry, state in exit_states.items()
        }
        n_turns += 1
    yield turn.conv_id, turn.block, n_turns, list(exit_states.items())


def _chain_blocks(
    machine: RoleStateMachine, blocks: Iterator[Record]
) -> Iterator[tuple]:
    position, state = 0, machine.start
    for block, next_block in pairwise(chain(blocks, [None])):
        final_position = None if next_block else position + block.turns - 1
        yield block.conv_id, block.block, False, position, state, final_position
        position = position + block.turns
        state = dict(block.exits).get(state, REJECTED)


def _format_block(template: ChatTemplate, records: Iterator[Record]) -> Iterator[tuple]:
    header, machine = next(records), template.machine
    state = header.state
    for position, turn in enumerate(records, header.position):
        state = machine.step(state, turn.role)
        position_fields = position, position == header.final_position
        status_fields = state, state != REJECTED, state in machine.accepting
        segments = template.segments(turn.role, turn.text)
        yield turn.conv_id, *position_fields, turn.turn, turn.role, *status_fields, segments


def _parse_runs(template: ChatTemplate, turns: Iterator[Record]) -> Iterator[tuple]:
    # Gaps and islands: position minus row number is constant across consecutive turns.
    row_numbers = count()
    for _, consecutive in groupby(
        turns, lambda turn: (turn.conv_id, turn.position - next(row_numbers))
    ):
        for run in batch_by_weight(consecutive, _count_formatted_chars, _RUN_CHARS):
            yield _parse_run(template, run)


def _count_formatted_chars(turn: Record) -> int:
    return sum(len(segment["text"]) for segment in turn.segments)


def _parse_run(template: ChatTemplate, run: list[Record]) -> tuple:
    """Parse a run into its counts, turn text and loss text.

    Both texts are hashed if the run covers a whole conversation, and compressed otherwise.
    """
    segments = [segment for turn in run for segment in turn.segments]
    formatted_text = "".join(segment["text"] for segment in segments)
    parsed_turns = [
        f"{role}\n{text}\n" for role, text in template.read_turns([formatted_text])
    ]
    loss_text = template.unescape(
        "".join(segment["text"] for segment in segments if segment["loss"])
    )
    is_whole = run[0].position == 0 and run[-1].final
    texts = "".join(parsed_turns).encode(), loss_text.encode()
    payloads = [
        sha256(text).digest() if is_whole else zstandard.compress(text)
        for text in texts
    ]
    counts = len(parsed_turns), len(loss_text), len(formatted_text)
    status_fields = run[-1].complete, next(
        (turn.position for turn in run if not turn.valid), None
    )
    return run[0].conv_id, run[0].position, is_whole, *payloads, *counts, *status_fields


def _merge_runs(runs: Iterator[Record]) -> Iterator[tuple]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    first_illegal = None
    for run in runs:
        if not run.whole:
            turns_hash.update(zstandard.decompress(run.said))
            loss_hash.update(zstandard.decompress(run.trained))
        n_turns += run.n_turns
        loss_chars += run.loss_chars
        formatted_chars += run.formatted_chars
        if first_illegal is None:
            first_illegal = run.first_illegal
    digests = (
        (run.said, run.trained)
        if run.whole
        else (turns_hash.digest(), loss_hash.digest())
    )
    summary_fields = (
        n_turns,
        digests[0].hex(),
        loss_chars,
        digests[1].hex(),
        formatted_chars,
    )
    yield run.conv_id, *summary_fields, first_illegal is None, run.complete, first_illegal
