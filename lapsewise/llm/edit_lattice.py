"""Find the minimum-cost edits that make a conversation segment well-formed, using bidirectional Dijkstra.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant pairs. Each
lattice node is a (position, state) pair: the number of rows consumed and the state of the repaired conversation.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

START, PRIMED, ASKED, ANSWERED, CLOSED = STATES = range(5)
# For each non-terminal state: the expected role, the next state, and the turns needed to close the conversation.
EXPECTED_ROLE = {START: "user", PRIMED: "user", ASKED: "assistant", ANSWERED: "user"}
NEXT_STATE = {START: ASKED, PRIMED: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
TURNS_TO_CLOSE = {START: 0, PRIMED: 2, ASKED: 1, ANSWERED: 0}

# A pattern encodes each row's role as s, u, a or o (other), uppercased if truncated. Invalid rows use this symbol.
INVALID_SYMBOL = "-"

KEEP, REROLE, DELETE, INSERT = "KRDI"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free, except for the penalty on retaining a ``truncated`` row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost something, and the surcharge cannot be negative."
            )


class Edge(NamedTuple):
    """A weighted edge between two nodes. ``audit`` holds the operations it appends to the edit script."""

    start: tuple[int, int]
    end: tuple[int, int]
    cost: int
    audit: str


class EditLattice:
    """Graph of (position, state) nodes for positions 0 to ``length``. Zero-cost edges must lead to a greater node."""

    def __init__(self, length: int, edges: Iterable[Edge]) -> None:
        self.length = length
        self._onward = defaultdict(list)
        self._backward = defaultdict(list)
        for start, end, cost, edits in edges:
            self._onward[_node_index(start)].append((_node_index(end), cost, edits))
            self._backward[-_node_index(end)].append((-_node_index(start), cost, edits))

    @classmethod
    def of_rows(cls, pattern: str, costs: EditCosts) -> EditLattice:
        """Build the lattice of all possible edits to the rows encoded by ``pattern``."""
        return cls(len(pattern), _generate_edit_edges(pattern, costs))

    def cheapest(self, entry_state: int, exit_state: int) -> tuple[int, str] | None:
        """Return the cost and edit script of the shortest path through the lattice, or None if there is no path.

        Ties go to the lexicographically smallest script. The search continues until the minimum costs of the two
        frontiers sum to more than the best path found, so all equal-cost paths are considered. The reverse search
        negates its node indices. Among nodes at equal distance, both searches therefore settle the near end of a
        zero-cost edge first, which ensures that each node is settled with its smallest script.
        """
        heaps = [(0, _node_index((0, entry_state)), "")], [
            (0, -_node_index((self.length, exit_state)), "")
        ]
        settled, best, reverse = ({}, {}), None, False
        while all(heaps) and (
            best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]
        ):
            cost, node, script = heapq.heappop(heaps[reverse])
            if node in settled[reverse]:
                continue
            settled[reverse][node] = cost, script
            for neighbor, edge_cost, edits in (
                self._backward if reverse else self._onward
            )[node]:
                new_script = edits + script if reverse else script + edits
                heapq.heappush(heaps[reverse], (cost + edge_cost, neighbor, new_script))
                if opposite := settled[not reverse].get(-neighbor):
                    candidate = cost + edge_cost + opposite[0], (
                        opposite[1] + new_script
                        if reverse
                        else new_script + opposite[1]
                    )
                    best = min(best or candidate, candidate)
            reverse = not reverse
        return best

    def passages(self) -> list[tuple[int, int, int, str]]:
        """Return (entry state, exit state, cost, edit script) for the shortest path between each connected state pair."""
        paths = (
            (entry_state, exit_state, self.cheapest(entry_state, exit_state))
            for entry_state in EXPECTED_ROLE
            for exit_state in STATES
        )
        return [
            (entry_state, exit_state, *path)
            for entry_state, exit_state, path in paths
            if path
        ]


def replay_edits(
    pattern: str, script: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield the source row position (None if inserted) and new role (None if unchanged) of each repaired turn."""
    position = 0
    for edit in script:
        if edit != DELETE:
            yield None if edit == INSERT else position, (
                None if edit == KEEP else EXPECTED_ROLE[state]
            )
            state = (
                PRIMED
                if edit == KEEP and pattern[position] in "sS"
                else NEXT_STATE[state]
            )
        position += edit != INSERT


def _generate_edit_edges(pattern: str, costs: EditCosts) -> Iterator[Edge]:
    for position, symbol in enumerate(pattern):
        penalty = costs.truncated * symbol.isupper()
        if symbol in "sS":
            yield Edge((position, START), (position + 1, PRIMED), penalty, KEEP)
        for state, next_state in NEXT_STATE.items():
            yield Edge((position, state), (position, next_state), costs.insert, INSERT)
            yield Edge((position, state), (position + 1, state), costs.delete, DELETE)
            if symbol.lower() == EXPECTED_ROLE[state][0]:
                yield Edge((position, state), (position + 1, next_state), penalty, KEEP)
            elif symbol != INVALID_SYMBOL:
                yield Edge(
                    (position, state),
                    (position + 1, next_state),
                    costs.rerole + penalty,
                    REROLE,
                )
    for state, n_turns in TURNS_TO_CLOSE.items():
        yield Edge(
            (len(pattern), state),
            (len(pattern), CLOSED),
            n_turns * costs.insert,
            n_turns * INSERT,
        )


def _node_index(node: tuple[int, int]) -> int:
    return node[0] * len(STATES) + node[1]
