"""Pure-Python reference template matcher: compare every document n-gram with every benchmark item."""

import re
from collections import Counter, defaultdict

from signalyard.llm.templates import NUMBER_WORDS, PRONOUNS, UNITS

WEIGHT_SCALE = 10**9


def _classify_token(word: str) -> str:
    value = word.upper()
    slot_checks = {
        "number": word[0].isdigit() or value in NUMBER_WORDS,
        "unit": value in UNITS,
        "pronoun": value in PRONOUNS,
        "name": word[0].isupper() and word[1:2].islower(),
    }
    return next(
        (slot_type for slot_type, matches in slot_checks.items() if matches), value
    )


def read(text: str, literal: bool) -> list[tuple[str, str]]:
    """Tokenize ASCII text into ``(shape, value)`` pairs. Slot shapes are lowercase."""
    tokens = []
    for separator, word in re.findall(r"([^A-Za-z0-9]*)([A-Za-z]+|[0-9]+)", text):
        shape = word.upper() if literal else _classify_token(word)
        if (
            shape in ("name", "number")
            and separator in (" ", "-")
            and tokens
            and tokens[-1][0] == shape
        ):
            word = tokens.pop()[1] + separator + word
        tokens.append((shape, word.upper()))
    return tokens


def _extract_ngrams(
    tokens: list[tuple], n: int, literal: bool
) -> list[tuple[int, tuple]]:
    shapes = [shape for shape, _ in tokens]
    ngrams = enumerate(tuple(shapes[i : i + n]) for i in range(len(shapes) - n + 1))
    return [
        (i, ngram)
        for i, ngram in ngrams
        if literal or sum(not s.islower() for s in ngram) >= 2
    ]


def _is_consistent_mapping(aligned_tokens: list[tuple[str, str, str]]) -> bool:
    def count_conflicts(mapping: set[tuple]) -> int:
        return len(mapping) - len(dict(mapping))

    def get_substitutions(slot_type: str) -> set[tuple]:
        return {(old, new) for shape, old, new in aligned_tokens if shape == slot_type}

    name_conflicts = count_conflicts(
        {(old, new.split()[-1]) for old, new in get_substitutions("name")}
    )
    name_conflicts += count_conflicts(
        {(new, old.split()[-1]) for old, new in get_substitutions("name")}
    )
    num_slots = sum(shape.islower() for shape, *_ in aligned_tokens)
    return (
        name_conflicts
        + count_conflicts(get_substitutions("unit"))
        + count_conflicts(get_substitutions("number")) / 2
        <= 0.05 * num_slots
    )


def _compute_coverage(
    item: list[tuple], doc: list[tuple], literal: bool, template_counts: Counter
) -> float:
    n = min(8, len(item))
    weights = [WEIGHT_SCALE] * len(item)
    positions_by_offset = defaultdict(set)
    doc_ngrams = _extract_ngrams(doc, n, literal)
    for item_start, ngram in _extract_ngrams(item, n, literal):
        positions = range(item_start, item_start + n)
        for pos in positions if template_counts[ngram] > 3 else ():
            weights[pos] = min(weights[pos], WEIGHT_SCALE // template_counts[ngram])
        for doc_start in (
            doc_start for doc_start, doc_ngram in doc_ngrams if doc_ngram == ngram
        ):
            positions_by_offset[doc_start - item_start].update(positions)
    covered = {
        pos
        for offset, positions in positions_by_offset.items()
        if _is_consistent_mapping(
            [(*item[pos], doc[pos + offset][1]) for pos in positions]
        )
        for pos in positions
    }
    weight = sum(weights[pos] for pos in covered)
    return (
        weight / sum(weights)
        if weight >= 13 * WEIGHT_SCALE or weight / sum(weights) >= 0.7
        else 0
    )


def reference_contamination(
    docs: list[str], items: list[str]
) -> list[tuple[int, int, float]]:
    """Return ``(document index, matched item count, max coverage)`` per contaminated document."""
    best_coverage, seen = defaultdict(dict), set()
    for literal, convert_case in ((True, str), (False, str), (False, str.upper)):
        forms = dict(enumerate(read(convert_case(item), literal) for item in items))
        templates = {
            (literal, *(shape for shape, _ in form)): form for form in forms.values()
        }
        template_counts = Counter(
            ngram
            for template in templates.keys() - seen
            for ngram in {
                gram for _, gram in _extract_ngrams(templates[template], 8, literal)
            }
        )
        for doc_id, doc in enumerate(read(text, literal) for text in docs):
            for item, form in forms.items():
                is_new = (literal, *(shape for shape, _ in form)) not in seen
                if is_new and (literal or len(form) >= 5):
                    if coverage := _compute_coverage(
                        form, doc, literal, template_counts
                    ):
                        best_coverage[doc_id][item] = max(
                            coverage, best_coverage[doc_id].get(item, 0)
                        )
        seen |= templates.keys()
    return sorted(
        (doc_id, len(matches), max(matches.values()))
        for doc_id, matches in best_coverage.items()
    )
