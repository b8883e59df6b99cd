"""State machine for well-formed conversations, and the edit operations used to repair them.

Roles are compared by their first character. A well-formed conversation is either empty, or an optional system message
followed by one or more user/assistant exchanges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from heliovane.llm.survivors import Transition

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
OPEN_STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
VALID_ROLE_PAIRS = ("su", "ua", "au")
FAULTS = ("blank", "duplicate", "truncated")
_INSERTS_TO_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keep costs zero; ``truncated`` is an added penalty for retaining a truncated message."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                f"No cost may be negative, and an insertion cannot be free: {self}."
            )

    @property
    def margin(self) -> int:
        """Maximum cost advantage of one state over another, which can join its path with two inserts and a delete."""
        return 2 * self.insert + self.delete


class Edit(NamedTuple):
    """A Delete, Insert, Keep or Rerole operation and the role it assigns. Edits sort by name."""

    edit: str
    new_role: str | None
    cost: int


class TransitionTable(dict):
    """Lazily computed per-state transitions for one message, keyed by (role initial, fault, required state).

    A transition's label lists its edits. The required state must be reached after the message; None allows any state.
    """

    def __init__(self, costs: EditCosts) -> None:
        super().__init__()
        self._costs = costs

    def __missing__(
        self, key: tuple[str, str | None, int | None]
    ) -> dict[int, list[Transition]]:
        self[key] = {
            state: _min_cost_transitions(self._ways_over(state, *key))
            for state in OPEN_STATES
        }
        return self[key]

    def closing(self) -> dict[int, list[Transition]]:
        """Return each state's transition to ``END``."""
        return {
            state: [Transition(END, n_inserts * self._costs.insert)]
            for state, n_inserts in _INSERTS_TO_END.items()
        }

    def _ways_over(
        self,
        state: int,
        role_initial: str,
        fault: str | None,
        required_state: int | None,
    ) -> Iterator[Transition]:
        for n_inserts in range(max(_INSERTS_TO_END.values()) + 1):
            state_after_inserts, leading_inserts = self._insert(state, n_inserts)
            for target, message_edit in self._choices(
                state_after_inserts, role_initial, fault
            ):
                edits = (*leading_inserts, message_edit)
                if required_state == END:
                    target, edits = END, (
                        *edits,
                        *self._insert(target, _INSERTS_TO_END[target])[1],
                    )
                if required_state in (None, target):
                    yield Transition(target, sum(edit.cost for edit in edits), edits)

    def _insert(self, state: int, n_inserts: int) -> tuple[int, list[Edit]]:
        edits = []
        for _ in range(n_inserts):
            role, state = _next_speaker(state)
            edits.append(Edit("Insert", role, self._costs.insert))
        return state, edits

    def _choices(
        self, state: int, role_initial: str, fault: str | None
    ) -> Iterator[tuple[int, Edit]]:
        yield state, Edit("Delete", None, self._costs.delete)
        if fault in (None, "truncated"):
            penalty, (role, target) = (
                self._costs.truncated if fault else 0
            ), _next_speaker(state)
            yield target, Edit("Rerole", role, self._costs.rerole + penalty)
            if role_initial == role[0]:
                yield target, Edit("Keep", None, penalty)
            elif role_initial == "s" and state == START:
                yield AFTER_SYSTEM, Edit("Keep", None, penalty)


def _next_speaker(state: int) -> tuple[str, int]:
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _min_cost_transitions(transitions: Iterator[Transition]) -> list[Transition]:
    """Return the minimum-cost transition to each target state, sorted by edit sequence."""
    best_by_target: dict[int, Transition] = {}
    for transition in sorted(
        transitions, key=lambda transition: (transition.cost, transition.label)
    ):
        best_by_target.setdefault(transition.target, transition)
    return sorted(best_by_target.values(), key=lambda transition: transition.label)
