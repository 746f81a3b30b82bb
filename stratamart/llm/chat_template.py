"""Declarative chat templates that define turn delimiters, loss masking and the allowed order of roles."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

START = "start"
REJECTED = "rejected"

_ESCAPE = "\\"


@dataclass(frozen=True)
class TurnDelimiters:
    """The control strings around a turn's text, and whether the text and closing string contribute to the loss."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format and the state machine that validates its turn order.

    ``begin`` precedes the first turn. A role missing from ``roles`` is written out by name, between ``other_role`` and
    the opening delimiter of ``other``. ``transitions`` maps a state and role to the next state, starting at ``START``;
    any undefined transition leads to the absorbing state ``REJECTED``. A conversation should end in a ``final`` state.

    To prevent turn injection, a backslash in a text is escaped as ``\\0;`` and the n-th control string as ``\\n;``.
    """

    begin: str
    roles: Mapping[str, TurnDelimiters]
    other_role: str
    other: TurnDelimiters
    transitions: Mapping[str, Mapping[str, str]]
    final: frozenset[str]

    def __post_init__(self):
        openings = [
            self.begin,
            self.other_role,
            *(delimiters.opening for delimiters in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening of its own")
        for control in self.controls:
            if control.isdigit() or not re.fullmatch(r"[^\;]+", control):
                raise ValueError(
                    f"The control string {control!r} could be taken for a part of an escape"
                )
            for other in self.controls:
                overlaps_suffix = any(
                    other.startswith(control[offset:])
                    for offset in range(1, len(control))
                )
                if overlaps_suffix or (other != control and other in control):
                    raise ValueError(
                        f"The control strings {control!r} and {other!r} can overlap"
                    )

    @property
    def controls(self) -> list[str]:
        """The distinct control strings."""
        delimiters = (
            value
            for pair in (*self.roles.values(), self.other)
            for value in (pair.opening, pair.closing)
        )
        return list(dict.fromkeys([self.begin, *delimiters, self.other_role]))

    @property
    def states(self) -> list[str]:
        """The distinct states of the state machine."""
        target_states = (
            state
            for role_transitions in self.transitions.values()
            for state in role_transitions.values()
        )
        return list(dict.fromkeys([START, *self.transitions, *target_states, REJECTED]))

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        next_state = F.when(state == REJECTED, REJECTED)
        for source_state, role_transitions in self.transitions.items():
            for allowed_role, target_state in role_transitions.items():
                next_state = next_state.when(
                    (state == source_state) & (role == allowed_role), target_state
                )
        return next_state.otherwise(REJECTED)

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and control strings in the text."""
        for index, control in enumerate([_ESCAPE, *self.controls]):
            text = F.replace(text, F.lit(control), F.lit(f"{_ESCAPE}{index};"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        for index, control in reversed(list(enumerate([_ESCAPE, *self.controls]))):
            text = F.replace(text, F.lit(f"{_ESCAPE}{index};"), F.lit(control))
        return text


# An optional system turn, then alternating user and assistant turns. Only assistant text contributes to the loss.
INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnDelimiters("[SYS]", "[/SYS]"),
        "user": TurnDelimiters("[INST]", "[/INST]"),
        "assistant": TurnDelimiters("[REPLY]", "</s>", loss_on_text=True),
    },
    other_role="[ROLE]",
    other=TurnDelimiters("[SAYS]", "[/SAYS]"),
    transitions={
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final=frozenset({"answered"}),
)
