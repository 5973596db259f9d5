"""Declarative chat templates that define role order, turn formatting and loss masking."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

# Terminal state entered after an invalid turn.
REJECTED = "rejected"


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine: `moves[state][role]` is the next state; unlisted ones are invalid."""

    start: str
    moves: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]

    def step(self, state: str, role: str) -> str:
        return self.moves.get(state, {}).get(role, REJECTED)


# An optional system turn, then alternating user and assistant turns; the assistant may call tools.
ALTERNATING_ROLES = RoleStateMachine(
    start="new",
    moves={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=frozenset({"answered"}),
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that formats each turn as `opening`, role, `separator`, text, `closing`, `gap`.

    In text, a backslash is escaped as `\0`, `opening` as `\1` and `closing` as `\2`; in a role,
    `separator` is also escaped as `\3`. This prevents turn injection and makes `read_turns`
    lossless. Training loss covers the text of `loss_roles` turns, plus their closing marker if
    `loss_on_closing` is set.
    """

    opening: str
    separator: str
    closing: str
    gap: str = "\n"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    loss_on_closing: bool = False
    machine: RoleStateMachine = ALTERNATING_ROLES

    def __post_init__(self) -> None:
        for marker in (self.opening, self.separator, self.closing):
            if not marker or "\\" in marker or marker[0].isdigit():
                raise ValueError(
                    f"{marker!r} is empty or could be mistaken for an escape"
                )
        for marker in (self.separator, self.closing):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} overlaps itself, so it cannot mark an end"
                )

    @cached_property
    def _controls(self) -> tuple[str, ...]:
        return "\\", self.opening, self.closing, self.separator

    def _escape(self, text: str, controls: tuple[str, ...]) -> str:
        pattern = "|".join(map(re.escape, controls))
        return re.sub(pattern, lambda match: f"\\{controls.index(match[0])}", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\([0-3])", lambda match: self._controls[int(match[1])], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Format one turn as non-empty text segments, each paired with its loss flag."""
        is_loss_role = role in self.loss_roles
        turn_segments = [
            (
                f"{self.opening}{self._escape(role, self._controls)}{self.separator}",
                False,
            ),
            (self._escape(text, self._controls[:-1]), is_loss_role),
            (self.closing, is_loss_role and self.loss_on_closing),
            (self.gap, False),
        ]
        return [segment for segment in turn_segments if segment[0]]

    def read_turns(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse (role, text) turns from formatted text, which may be split at any position."""
        buffer = ""
        for chunk in chunks:
            *turns, buffer = (buffer + chunk).split(self.closing + self.gap)
            for turn in turns:
                role, separator, text = turn.removeprefix(self.opening).partition(
                    self.separator
                )
                if not separator or not turn.startswith(self.opening):
                    raise ValueError(f"Not a turn: {turn[:80]!r}")
                yield self.unescape(role), self.unescape(text)
        if buffer:
            raise ValueError(f"Unfinished turn: {buffer[:80]!r}")


HEADINGS_TEMPLATE = ChatTemplate(opening="### ", separator=": ", closing="</turn>")
CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>", separator="\n", closing="<|im_end|>", loss_on_closing=True
)
