"""Re-Pair compression (Larsson and Moffat, "Off-line dictionary-based compression", 2000)."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

Pair = tuple[int, int]
_SEPARATOR = -1


class Grammar(NamedTuple):
    """Symbol ``alphabet_size + n`` expands to ``rules[n]``, and ``roots[i]`` to sequence ``i``."""

    rules: list[Pair]
    roots: list[int]


def compress(sequences: Iterable[Sequence[int]], alphabet_size: int) -> Grammar:
    """Build a shared grammar for non-empty ``sequences`` of symbols in ``range(alphabet_size)``.

    The most frequent adjacent pair is replaced with a new symbol until no pair occurs twice. The
    remaining symbols of each sequence are then combined into a balanced binary tree.
    """
    linked, rules = _LinkedSequences(sequences), []

    def add_rule(pair: Pair) -> int:
        rules.append(pair)
        return alphabet_size + len(rules) - 1

    heap = sorted((-len(positions), pair) for pair, positions in linked.places.items())
    while heap:
        priority, pair = heapq.heappop(heap)
        count = len(linked.places[pair])
        if count < 2 or _SEPARATOR in pair:
            continue
        # Counts only decrease, so a stale entry can simply be requeued with its current count.
        pending_pairs = (
            linked.replace(pair, add_rule(pair)) if count == -priority else [pair]
        )
        for pending_pair in pending_pairs:
            heapq.heappush(heap, (-len(linked.places[pending_pair]), pending_pair))

    roots = []
    for symbols in linked.sequences():
        while len(symbols) > 1:
            symbols = [
                add_rule(chunk) if len(chunk) == 2 else chunk[0]
                for chunk in batched(symbols, 2)
            ]
        roots += symbols
    return Grammar(rules, roots)


class _LinkedSequences:
    """Sequences stored as one doubly linked list, with an index of each pair's start positions."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._symbols = [
            _SEPARATOR,
            *(symbol for seq in sequences for symbol in (*seq, _SEPARATOR)),
        ]
        self._end = len(self._symbols) - 1
        self._before, self._after = list(range(-1, self._end)), list(
            range(1, self._end + 2)
        )
        self.places: dict[Pair, set[int]] = defaultdict(set)
        for position in range(self._end):
            self.places[self._pair_at(position)].add(position)

    def replace(self, pair: Pair, symbol: int) -> set[Pair]:
        """Replace ``pair`` with ``symbol`` from left to right, and return the newly created pairs."""
        new_pairs = set()
        for left in sorted(self.places[pair]):
            if left not in self.places[pair]:
                continue
            previous = self._before[left]
            right = self._after[left]
            for position in (previous, left, right):
                self.places[self._pair_at(position)].remove(position)
            self._symbols[left], self._after[left] = symbol, self._after[right]
            self._before[self._after[right]] = left
            for position in (previous, left):
                self.places[self._pair_at(position)].add(position)
                new_pairs.add(self._pair_at(position))
        return new_pairs

    def sequences(self) -> Iterator[list[int]]:
        position, sequence = 0, []
        while position < self._end:
            position = self._after[position]
            if self._symbols[position] == _SEPARATOR:
                yield sequence
                sequence = []
            else:
                sequence.append(self._symbols[position])

    def _pair_at(self, position: int) -> Pair:
        return self._symbols[position], self._symbols[self._after[position]]
