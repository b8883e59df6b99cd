"""A state machine of valid chat role sequences, and the minimum-cost edits that make a conversation valid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# The state is the role of the last message. A conversation is complete when it ends with an assistant message.
STATES = ("start", "system", "user", "assistant", "tool")
START = STATES.index("start")
COMPLETE = STATES.index("assistant")
ALLOWED_TRANSITIONS = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
# Alternative role names used by public chat datasets.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit operation. ``label`` assigns a role to a turn whose role is null or unknown."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    label: float = 0.5

    def __post_init__(self) -> None:
        if min(self.merge, self.insert, self.relabel, self.label) <= 0:
            raise ValueError("Every edit must cost something.")


class TurnTransition(NamedTuple):
    """The edits for one transition: merge the turn into the previous message, or insert empty messages before it."""

    merged: bool
    inserted: tuple[str, ...]


class TurnAutomaton:
    """Represents each turn as a cost matrix indexed by the states before and after it.

    The minimum repair cost of a sequence of turns is the min-plus product of their matrices. The product is
    associative, so a long conversation can be processed in chunks and still get a globally optimal repair.
    """

    def __init__(self, costs: RepairCosts) -> None:
        self.moves: dict[tuple[int, int], TurnTransition] = {}
        transition_costs = np.full((len(STATES), len(STATES)), np.inf)
        for source, state in enumerate(STATES):
            for role, inserted in _shortest_insertions(state).items():
                transition_costs[source, STATES.index(role)] = costs.insert * len(
                    inserted
                )
                self.moves[source, STATES.index(role)] = TurnTransition(False, inserted)
            if source != START and costs.merge <= transition_costs[source, source]:
                transition_costs[source, source], self.moves[source, source] = (
                    costs.merge,
                    TurnTransition(True, ()),
                )
        # A null or unknown role is encoded as START, which no valid role maps to.
        labeling_costs = costs.relabel * (1 - np.eye(len(STATES)))
        labeling_costs[START] = costs.label
        self.turn_costs = transition_costs[None, :, :] + labeling_costs[:, None, :]
        self.endings = [
            (*_shortest_insertions(state)["assistant"], "assistant") for state in STATES
        ]
        self.endings[COMPLETE] = ()
        self.ending_costs = costs.insert * np.array(
            [len(ending) for ending in self.endings]
        )

    def cheapest_states(
        self,
        cost_matrices: Sequence[np.ndarray],
        start_state: int,
        end_state: int | None,
    ) -> list[int]:
        """Return a minimum-cost state path, endpoints included. If ``end_state`` is None, ending costs also apply."""
        path_costs = np.where(np.arange(len(STATES)) == start_state, 0.0, np.inf)
        backpointers = []
        for matrix in cost_matrices:
            candidate_costs = path_costs[:, None] + matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            path_costs = candidate_costs.min(axis=0)
        states = [
            (
                int((path_costs + self.ending_costs).argmin())
                if end_state is None
                else end_state
            )
        ]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]


def role_code(role: str | None) -> int:
    """Return a role's state index, ignoring case and surrounding whitespace, or ``START`` if it is null or unknown."""
    name = (role or "").strip().lower()
    name = ROLE_ALIASES.get(name, name)
    return STATES.index(name) if name in STATES else START


def min_plus_product(cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum total cost between each pair of states when ``cost_matrices`` are applied in order."""
    product = cost_matrices[0]
    for matrix in cost_matrices[1:]:
        product = (product[:, :, None] + matrix).min(axis=1)
    return product


def _shortest_insertions(state: str) -> dict[str, tuple[str, ...]]:
    """Map each role reachable from ``state`` to the shortest sequence of messages to insert before it."""
    insertions = {role: () for role in ALLOWED_TRANSITIONS[state]}
    for role in (queue := list(insertions)):
        for next_role in ALLOWED_TRANSITIONS[role]:
            if next_role not in insertions:
                insertions[next_role] = (*insertions[role], role)
                queue.append(next_role)
    return insertions
