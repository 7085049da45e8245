"""Minimum-cost repair of role sequences, using dynamic programming over a turn automaton.

The automaton's state is the role of the previous message. Each observed turn is either merged into
that message or starts a new one, preceded by any empty messages needed for a valid transition.
In both cases the turn may be relabelled. Turns are never dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

START_STATE = 0


@dataclass(frozen=True)
class TurnAutomaton:
    """State machine of allowed role transitions. ``None`` represents the start of a conversation."""

    transitions: tuple[tuple[str | None, str], ...] = (
        (None, "system"),
        (None, "user"),
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
        ("assistant", "tool"),
        ("tool", "assistant"),
    )
    final_roles: tuple[str, ...] = ("assistant",)

    @property
    def roles(self) -> tuple[str, ...]:
        """Distinct roles in order of first appearance. This order also breaks ties between repairs."""
        return tuple(dict.fromkeys(role for _, role in self.transitions))


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit operation. ``label`` applies instead of ``relabel`` when the role is null or unknown."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5
    label: int = 1


@dataclass(frozen=True)
class TurnEdit:
    """Edit for one turn: the empty messages ``inserted`` before it, its assigned ``role``, and whether it is merged."""

    cost: float
    inserted: tuple[str, ...]
    role: str | None
    merged: bool
    relabelled: bool


@dataclass(frozen=True)
class RepairPlan:
    """One edit per turn, plus any empty messages appended to end the conversation."""

    cost: int
    moves: tuple[TurnEdit, ...]
    closing: tuple[str, ...]


class RoleRepair:
    """Find minimum-cost repairs using precomputed edits for each observed role and pair of states.

    States and observed roles are 1-based indices into ``automaton.roles``. State 0 is the start
    state, and role id 0 denotes an unknown role.
    """

    def __init__(self, automaton: TurnAutomaton, costs: RepairCosts):
        self._states = (None, *automaton.roles)
        self._costs = costs
        self._routes = {
            state: _find_shortest_paths(automaton, state) for state in self._states
        }
        self._moves = [
            [
                [
                    self._cheapest_move(observed_role, state, role)
                    for role in self._states
                ]
                for state in self._states
            ]
            for observed_role in self._states
        ]
        self._matrices = np.array(
            [[[edit.cost for edit in row] for row in edits] for edits in self._moves],
            float,
        )
        self._closings = [
            self._closing(state, automaton.final_roles) for state in self._states
        ]
        self._closing_costs = np.array(
            [costs.insert * len(closing) for closing in self._closings], float
        )

    def plan(
        self,
        role_ids: Sequence[int],
        entry_state: int = START_STATE,
        exit_state: int | None = None,
    ) -> RepairPlan:
        """Plan a repair from ``entry_state`` to ``exit_state``, or to the conversation's end if that is ``None``."""
        is_last = exit_state is None
        exit_costs = self._closing_costs if is_last else self._only(exit_state)
        cost, states = self._cheapest_path(
            entry_state, self._matrices[list(role_ids)], exit_costs
        )
        edits = tuple(
            self._moves[role][src][dst]
            for role, src, dst in zip(role_ids, states[:-1], states[1:], strict=True)
        )
        return RepairPlan(
            int(cost), edits, self._closings[states[-1]] if is_last else ()
        )

    def transfer_costs(self, role_ids: Sequence[int]) -> np.ndarray:
        """Return the minimum cost of these turns between every pair of states, as a min-plus matrix product."""
        return reduce(
            lambda left, right: (left[:, :, None] + right).min(axis=1),
            self._matrices[list(role_ids)],
        )

    def borders(self, transfer_costs: np.ndarray) -> list[int]:
        """Return the states at all part boundaries, including both ends, on the overall minimum-cost path."""
        n_states = len(self._states)
        return self._cheapest_path(
            START_STATE,
            transfer_costs.reshape(-1, n_states, n_states),
            self._closing_costs,
        )[1]

    def _cheapest_path(
        self, entry_state: int, cost_matrices: np.ndarray, exit_costs: np.ndarray
    ) -> tuple[float, list[int]]:
        costs = self._only(entry_state)
        backpointers = np.empty(cost_matrices.shape[:2], np.uint8)
        for step, cost_matrix in enumerate(cost_matrices):
            candidate_costs = costs[:, None] + cost_matrix
            costs, backpointers[step] = candidate_costs.min(
                axis=0
            ), candidate_costs.argmin(axis=0)
        total_costs = costs + exit_costs
        states = [int(total_costs.argmin())]
        for predecessors in backpointers[::-1]:
            states.append(int(predecessors[states[-1]]))
        return total_costs.min(), states[::-1]

    def _only(self, state: int) -> np.ndarray:
        return np.where(np.arange(len(self._states)) == state, 0, np.inf)

    def _cheapest_move(
        self, observed_role: str | None, state: str | None, role: str | None
    ) -> TurnEdit:
        relabelled = role != observed_role
        relabel_cost = relabelled * (
            self._costs.relabel if observed_role else self._costs.label
        )
        candidates = [TurnEdit(np.inf, (), role, False, relabelled)]
        if role is not None and role == state:
            candidates.append(
                TurnEdit(relabel_cost + self._costs.merge, (), role, True, relabelled)
            )
        if role in self._routes[state]:
            inserted = self._routes[state][role][:-1]
            candidates.append(
                TurnEdit(
                    relabel_cost + self._costs.insert * len(inserted),
                    inserted,
                    role,
                    False,
                    relabelled,
                )
            )
        return min(candidates, key=lambda edit: edit.cost)

    def _closing(
        self, state: str | None, final_roles: Sequence[str]
    ) -> tuple[str, ...]:
        paths = (
            [()]
            if state in final_roles
            else [
                path
                for end_role, path in self._routes[state].items()
                if end_role in final_roles
            ]
        )
        if not paths:
            raise ValueError(f"No conversation can end after {state or 'its start'}")
        return min(paths, key=len)


def _find_shortest_paths(
    automaton: TurnAutomaton, state: str | None
) -> dict[str, tuple[str, ...]]:
    """Find the shortest path from ``state`` to each reachable role (target included) by breadth-first search."""
    paths, queue = {}, [(state, ())]
    for current, path in queue:
        for src, dst in automaton.transitions:
            if src == current and dst not in paths:
                paths[dst] = (*path, dst)
                queue.append((dst, paths[dst]))
    return paths
