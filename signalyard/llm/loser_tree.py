"""K-way merge using a loser tree (Knuth, "The art of computer programming", 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge ascending ``runs`` into one sorted stream, buffering one item per run.

    Each internal node stores the run that lost the comparison at that node. Advancing the winning
    run repeats only the comparisons on its path to the root: one per level.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + n_runs) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
