"""An online Viterbi search that emits each transition as soon as it is final.

Each state keeps one survivor, its lowest-cost path. The paths form a reference-counted tree of backpointers, so a
branch is freed when its last survivor is dropped. Once the oldest level has a single node, all survivors descend from
it, so its transition is emitted and the level is released. Memory use depends only on the unresolved suffix.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A transition to the ``target`` state."""

    target: int
    cost: int
    label: Any = None


@dataclass(slots=True, eq=False)
class _PathNode:
    parent: _PathNode | None
    move: Transition
    cost: int
    level: list[_PathNode]
    references: int = 1


class SurvivorPaths:
    """Tracks the lowest-cost path from ``start`` to each state.

    Ties go to the path that takes the earlier-listed transition where the paths first diverge. Survivors are stored in
    that order, which breaks ties lexicographically without traversing the unresolved suffixes.

    ``margin`` must be an upper bound on the future cost advantage of any state over any other. A survivor that exceeds
    the lowest cost by more than that can neither win nor tie, and is pruned so that the others can coalesce.
    """

    def __init__(self, start: int, margin: float) -> None:
        self._margin = margin
        self._alive = [_PathNode(None, Transition(start, 0), 0, [])]
        self._levels: deque[list[_PathNode]] = deque()

    def advance(
        self, transitions: Mapping[int, Sequence[Transition]]
    ) -> list[Transition]:
        """Extend each path by one of its state's ``transitions`` and return the newly finalized transitions."""
        best_by_state: dict[int, tuple[int, _PathNode, Transition]] = {}
        for node in self._alive:
            for transition in transitions.get(node.move.target, ()):
                cost, current_best = node.cost + transition.cost, best_by_state.get(
                    transition.target
                )
                if current_best is None or cost < current_best[0]:
                    # Candidates arrive in tie-breaking order; reinsert the key to preserve that order in the dict.
                    best_by_state.pop(transition.target, None)
                    best_by_state[transition.target] = cost, node, transition
        cost_limit = min(cost for cost, _, _ in best_by_state.values()) + self._margin
        level = []
        for cost, parent, transition in best_by_state.values():
            if cost <= cost_limit:
                parent.references += 1
                level.append(_PathNode(parent, transition, cost, level))
        for node in self._alive:
            _release_node(node)
        self._alive = level.copy()
        self._levels.append(level)
        return self._coalesced()

    def standings(self) -> list[Transition]:
        """Return each survivor as a single transition from the start state, in tie-breaking order."""
        return [Transition(node.move.target, node.cost) for node in self._alive]

    def n_unresolved(self) -> int:
        """Return the number of nodes in the backpointer tree."""
        return sum(map(len, self._levels))

    def _coalesced(self) -> list[Transition]:
        finalized = []
        while self._levels and len(self._levels[0]) == 1:
            ancestor = self._levels.popleft().pop()
            ancestor.parent = None
            finalized.append(ancestor.move)
        return finalized


def _release_node(node: _PathNode) -> None:
    node.references -= 1
    while not node.references:
        node.level.remove(node)
        node = node.parent
        node.references -= 1
