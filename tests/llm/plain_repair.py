"""Pure-Python reference for conversation repair that builds full edit scripts turn by turn."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import pairwise

ALLOWED_ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    violations = []
    for i, (role, text) in enumerate(turns):
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_space_chars:
            violations.append("blank")
        elif (role, text) in turns[:i]:
            violations.append("duplicate")
        else:
            violations.append(None if non_space_chars[-1] in ".!?" else "truncated")
    return violations


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return ``(cost, audit, lines)`` for the minimum-cost repair.

    Uses dynamic programming, keeping the best full edit script per state (the last role's initial).
    """

    def extend_paths(
        paths: dict, edit: str, cost: int, roles: list[str], text: str
    ) -> list[tuple]:
        return [
            (role[0], (path_cost + cost, audit + edit, (*lines, f"{role}:{text}")))
            for state, (path_cost, audit, lines) in paths
            for role in roles
            if role and role[0] in ALLOWED_ROLE_TRANSITIONS[state]
        ]

    def with_insertions(paths: list[tuple]) -> list[tuple]:
        for _ in range(3):
            paths = [*paths, *extend_paths(paths, "I", 3, ["user", "assistant"], "")]
        return paths

    paths = [("", (0, "", ()))]
    for (role, text), violation in zip(turns, find_violations(turns), strict=True):
        paths, penalty = with_insertions(paths), 3 * (violation == "truncated")
        candidates = [
            (state, (cost + 4, audit + "D", lines))
            for state, (cost, audit, lines) in paths
        ]
        if violation in (None, "truncated"):
            candidates += extend_paths(paths, "K", penalty, [role], text)
            candidates += extend_paths(
                paths, "R", 3 + penalty, ["user", "assistant"], text
            )
        paths = list(dict(sorted(candidates, reverse=True)).items())
    return min(path for state, path in with_insertions(paths) if state in ("", "a"))


def reference_audits(rows: list[tuple]) -> Counter:
    """Compute the expected audit of each conversation from ``(conv_id, turn, role, text)`` rows."""
    conversations = defaultdict(list)
    audits = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns = [(role, text) for *_, role, text in sorted(conv_rows)]
        turn_numbers = {number for has_number, number, *_ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = [
            find_violations(turns).count(name)
            for name in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        )
        cost, audit, lines = find_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        audits[
            conv_id, gaps, *violation_counts, invalid_transitions, cost, audit, digest
        ] += 1
    return audits
