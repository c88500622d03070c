"""Minimum-cost edits that make roles alternate, computed as min-plus products over a grammar.

A finite automaton accepts the valid role sequences. For each pair of start and end states, the
transfer matrix of a sequence of turns holds the minimum cost of editing those turns to make that
transition. A grammar rule's matrix is the product of its two children's matrices, so a subsequence
shared by many conversations is solved only once.

Edit scripts from the same state to different states are never prefixes of each other. Ties can
therefore be broken without materializing the scripts: each entry is encoded as
``cost * NUM_STATES + rank``, where ``rank`` is the script's lexicographic rank within its row.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from signalyard.llm.pair_grammar import compress

NUM_STATES = 5
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(NUM_STATES)
# A turn's symbol is role_index * len(FAULTS) + fault_index; None covers any other value.
ROLE_INITIALS = (None, "s", "u", "a")
FAULTS = (None, "blank", "duplicate", "truncated")
END_SYMBOL = len(ROLE_INITIALS) * len(FAULTS)

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
}
# A third consecutive insertion would reach the same state as the first.
_MAX_INSERTS = 2
_INFINITE_COST = 1 << 56


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping is free; ``truncated`` is a penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "costs cannot be negative, and an insertion cannot be free"
            )


class Edit(NamedTuple):
    """An edit code (the initial of Keep, Rerole, Delete or Insert), the assigned role if any, and the cost."""

    edit: str
    role: str | None
    cost: int


class TransferMatrices:
    """Transfer matrices and backpointers for every rule of a grammar built from ``sequences``.

    ``leaves`` holds the matrix of each terminal symbol. ``_ropes`` holds the backpointers: the
    intermediate state between a rule's two children.
    """

    def __init__(self, leaves: np.ndarray, sequences: Sequence[Sequence[int]]):
        self._alphabet = len(leaves)
        self._rules, self._roots = compress(sequences, self._alphabet)
        children = np.array(self._rules, np.int64).reshape(-1, 2)
        self._matrices = np.resize(
            leaves, (self._alphabet + len(children), NUM_STATES, NUM_STATES)
        )
        self._ropes = np.zeros((len(children), NUM_STATES, NUM_STATES), np.int8)
        for rules in self._levels():
            products, self._ropes[rules] = _min_plus_multiply(
                *self._matrices[children[rules].T]
            )
            self._matrices[self._alphabet + rules] = products

    def matrices(self) -> np.ndarray:
        """Return the transfer matrix of each sequence."""
        return self._matrices[self._roots]

    def path(
        self, sequence_index: int, from_state: int, to_state: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(symbol, from_state, to_state)`` along the minimum-cost path through a sequence."""
        stack = [(self._roots[sequence_index], from_state, to_state)]
        while stack:
            symbol, from_state, to_state = step = stack.pop()
            if symbol < self._alphabet:
                yield step
            else:
                rule = symbol - self._alphabet
                (left, right), mid_state = self._rules[rule], self._ropes.item(
                    rule, from_state, to_state
                )
                stack += (right, mid_state, to_state), (left, from_state, mid_state)

    def _levels(self) -> Iterator[np.ndarray]:
        """Group rule indices by height, so that each level depends only on earlier levels."""
        heights = [0] * self._alphabet
        for left, right in self._rules:
            heights.append(1 + max(heights[left], heights[right]))
        rule_heights = np.array(heights[self._alphabet :])
        return (
            np.flatnonzero(rule_heights == height + 1) for height in range(max(heights))
        )


def build_single_turn_edits(
    costs: EditCosts,
) -> tuple[np.ndarray, dict[tuple[int, int, int], list[Edit]]]:
    """Return each symbol's transfer matrix and the best edit script per ``(symbol, from_state, to_state)``."""
    matrices = np.full(
        (END_SYMBOL + 1, NUM_STATES, NUM_STATES), _INFINITE_COST * NUM_STATES
    )
    scripts = {}
    for symbol, from_state in product(range(END_SYMBOL + 1), range(DONE)):
        paths = sorted(
            _enumerate_edit_scripts(symbol, from_state, costs),
            key=lambda path: (_script_cost(path[0]), _format_edit_codes(path[0])),
        )
        best_scripts = {to_state: script for script, to_state in reversed(paths)}
        sorted_codes = sorted(map(_format_edit_codes, best_scripts.values()))
        for to_state, script in best_scripts.items():
            matrices[symbol, from_state, to_state] = _script_cost(
                script
            ) * NUM_STATES + sorted_codes.index(_format_edit_codes(script))
            scripts[symbol, from_state, to_state] = script
    return matrices, scripts


def _script_cost(script: list[Edit]) -> int:
    return sum(op.cost for op in script)


def _format_edit_codes(script: list[Edit]) -> str:
    return "".join(op.edit for op in script)


def _enumerate_edit_scripts(
    symbol: int, state: int, costs: EditCosts
) -> Iterator[tuple[list[Edit], int]]:
    """Yield every edit script for a turn (optional insertions, then one edit) with its end state."""
    insertions = []
    for _ in range(_MAX_INSERTS + 1):
        expected_role = "assistant" if state == AFTER_USER else "user"
        if symbol != END_SYMBOL:
            role_initial = ROLE_INITIALS[symbol // len(FAULTS)]
            fault = FAULTS[symbol % len(FAULTS)]
            penalty = costs.truncated if fault == "truncated" else 0
            yield [*insertions, Edit("D", None, costs.delete)], state
            if fault not in ("blank", "duplicate"):
                yield [
                    *insertions,
                    Edit("R", expected_role, costs.rerole + penalty),
                ], _TRANSITIONS[state, expected_role[0]]
                if (state, role_initial) in _TRANSITIONS:
                    yield [*insertions, Edit("K", None, penalty)], _TRANSITIONS[
                        state, role_initial
                    ]
        elif state in (START, AFTER_ASSISTANT):
            yield insertions, DONE
        insertions = [*insertions, Edit("I", expected_role, costs.insert)]
        state = _TRANSITIONS[state, expected_role[0]]


def _min_plus_multiply(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min-plus products of two batches of matrices and each entry's best intermediate state."""
    left_costs, left_ranks = np.divmod(left[:, :, :, None], NUM_STATES)
    right_costs, right_ranks = np.divmod(right[:, None], NUM_STATES)
    path_keys = (
        (left_costs + right_costs) * NUM_STATES + left_ranks
    ) * NUM_STATES + right_ranks
    costs, tie_breakers = np.divmod(path_keys.min(axis=2), NUM_STATES * NUM_STATES)
    ranks = tie_breakers.argsort(axis=2).argsort(axis=2)
    return np.minimum(costs, _INFINITE_COST) * NUM_STATES + ranks, path_keys.argmin(
        axis=2
    )
