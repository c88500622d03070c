"""Learn a credential format as a probabilistic automaton.

Examples of a format are stored in a prefix tree with counts, and states whose suffix distributions
are statistically indistinguishable are merged (Carrasco and Oncina, "Learning stochastic regular
grammars by means of a state merging method", 1994).
"""

import math
import pickle
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from os.path import commonprefix

import numpy as np

# Characters that formats treat as interchangeable. Any other character forms its own class.
CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
ASCII_SIZE = 128
_CLASS_BY_CHARACTER = {
    character: members for members in CHARACTER_CLASSES for character in members
}
_END_SYMBOL = ""


class State:
    """An automaton state with its transitions and next-symbol counts, including the end symbol.

    Children are created lazily, so long examples use no more memory than their text.
    """

    def __init__(self, sequences: list[Sequence[str]], depth: int):
        self._depth = depth
        self._onward = defaultdict(list)
        for sequence in sequences:
            self._onward[
                sequence[depth] if depth < len(sequence) else _END_SYMBOL
            ].append(sequence)
        self.counts = Counter(
            {symbol: len(group) for symbol, group in self._onward.items()}
        )

    @cached_property
    def children(self) -> dict[str, "State"]:
        groups = self._onward.items()
        return {
            symbol: State(group, self._depth + 1)
            for symbol, group in groups
            if symbol != _END_SYMBOL
        }


def build_prefix_tree(sequences: Iterable[Sequence[str]]) -> State:
    return State(list(sequences), 0)


def merge_states(root: State, significance: float) -> list[State]:
    """Merge the compatible states of a prefix tree and return the remaining states, root first.

    At each step, the frontier state with the highest count is merged into the closest compatible
    retained state, or is itself retained if there is none.
    """
    retained = [root]
    while frontier := [
        (parent, symbol, child)
        for parent in retained
        for symbol, child in parent.children.items()
        if child not in retained
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].counts.total())
        matches = [
            target
            for target in retained
            if _are_compatible(target, state, significance)
        ]
        if matches:
            parent.children[symbol] = min(
                matches, key=lambda target: _max_frequency_difference(target, state)
            )
            _merge_subtree(parent.children[symbol], state)
        else:
            retained.append(state)
    return retained


def _max_frequency_difference(left: State, right: State) -> float:
    left_total = left.counts.total()
    right_total = right.counts.total()
    return max(
        abs(left.counts[s] / left_total - right.counts[s] / right_total)
        for s in left.counts | right.counts
    )


def _are_compatible(target: State, subtree: State, significance: float) -> bool:
    """Check that frequencies in both states and their descendants agree within the Hoeffding bound."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        bound = hoeffding_factor * (
            left.counts.total() ** -0.5 + right.counts.total() ** -0.5
        )
        # The sample is too small for this state or its descendants to differ significantly.
        if hoeffding_factor * right.counts.total() ** -0.5 >= 1:
            continue
        if _max_frequency_difference(left, right) > bound:
            return False
        stack += (
            (left.children[s], child)
            for s, child in right.children.items()
            if s in left.children
        )
    return True


def _merge_subtree(target: State, subtree: State) -> None:
    stack = [(target, subtree)]
    while stack:
        destination, source = stack.pop()
        destination.counts.update(source.counts)
        children, source.children = source.children, {}
        for symbol, child in children.items():
            if destination.children.setdefault(symbol, child) is not child:
                stack.append((destination.children[symbol], child))


class FormatAutomaton:
    """An automaton learned from ASCII ``examples`` that assigns a probability to every string.

    The examples' common prefix (``stem``) is matched literally and the rest by ``CHARACTER_CLASSES``.
    Cycles lose length information, so a string's length must also be in ``lengths``, which defaults
    to the range spanned by the examples.
    """

    def __init__(
        self,
        examples: Sequence[str],
        lengths: range | None = None,
        significance: float = 0.001,
    ):
        self.stem = commonprefix(list(examples))
        prefix_length = len(self.stem)
        tree = build_prefix_tree(
            [
                *example[:prefix_length],
                *(
                    _CLASS_BY_CHARACTER.get(char, char)
                    for char in example[prefix_length:]
                ),
            ]
            for example in sorted(examples)
        )
        states = merge_states(tree, significance)
        self.lengths = lengths or range(
            min(map(len, examples)), max(map(len, examples)) + 1
        )
        self.state_count = len(states)
        self._next = np.zeros((len(states), ASCII_SIZE), np.int32)
        self._bits = np.full((len(states), ASCII_SIZE), -np.inf)
        self._end_bits = np.full(len(states), -np.inf)
        for state_id, state in enumerate(states):
            # Literal prefix characters are written after their class, so they take precedence.
            for symbol in sorted(state.counts, key=len, reverse=True):
                log_prob = math.log2(state.counts[symbol] / state.counts.total())
                if symbol == _END_SYMBOL:
                    self._end_bits[state_id] = log_prob
                else:
                    codes = list(symbol.encode())
                    self._bits[state_id, codes] = log_prob - math.log2(len(codes))
                    self._next[state_id, codes] = states.index(state.children[symbol])

    def to_bytes(self) -> bytes:
        """Serialize the automaton's tables without its class, which executors may be unable to import."""
        return zlib.compress(pickle.dumps(vars(self)))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "FormatAutomaton":
        automaton = cls.__new__(cls)
        vars(automaton).update(pickle.loads(zlib.decompress(serialized)))
        return automaton

    def log_likelihood(self, strings: np.ndarray) -> np.ndarray:
        """Return the base-2 log probability of each row of character codes."""
        result = np.full(len(strings), -np.inf)
        if strings.shape[1] not in self.lengths:
            return result
        rows = np.arange(len(strings))
        states = np.zeros(len(strings), np.int32)
        log_probs = np.zeros(len(strings))
        for column in strings.T:
            codes = column[rows]
            log_probs += self._bits[states, codes]
            # Most strings reach zero probability within a few characters, so prune them early.
            active = np.isfinite(log_probs)
            rows = rows[active]
            states = self._next[states, codes][active]
            log_probs = log_probs[active]
            if not len(rows):
                break
        result[rows] = log_probs + self._end_bits[states]
        return result
