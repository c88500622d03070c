"""Personal data (PII) detection by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords
that precede an identifier. At each anchor, a parser for that kind of PII expands the candidate to
its boundaries and validates it. Text far from any anchor is never rescanned.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from signalyard.llm.batches import apply_arrow_kernel, sanitize_text
from signalyard.llm.spans import SPANS_TYPE, Span, sort_spans


class PiiParser(NamedTuple):
    """Rules for expanding case-insensitive ``anchors`` into spans of one kind of PII.

    ``ahead`` is a regex that must match at the start of the anchor; its first capture group, if any,
    is the span. ``behind`` takes the text, the anchor offset and the end of the previous candidate of
    this kind, and returns an earlier start offset, or None if the required prefix is missing.
    ``valid`` then validates the span's text.
    """

    kind: str
    anchors: Sequence[str]
    ahead: str
    behind: Callable[[str, int, int], int | None] | None = None
    valid: Callable[[str], bool] = bool


def _find_run_start(characters: str, text: str, anchor: int, floor: int) -> int | None:
    start = anchor
    while start > floor and text[start - 1] in characters:
        start -= 1
    return start if start < anchor else None


def _find_address_start(text: str, anchor: int, floor: int) -> int | None:
    match = _STREET_NAME_PATTERN.search(
        text, max(floor, anchor - _STREET_NAME_LOOKBACK), anchor
    )
    return match and match.start()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _passes_luhn_check(value: str) -> bool:
    digits = _extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _has_digit_count_between(least: int, most: int, value: str) -> bool:
    return least <= len(_extract_digits(value)) <= most


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_FIND_LOCAL_PART_START = partial(
    _find_run_start, string.ascii_letters + string.digits + "._%+-"
)
_HOST_LABEL_PATTERN = "[A-Za-z0-9-]++"
_CUE_SUFFIX_PATTERN = r"(?i:[ _-]?(?:number|no\.?))?(?: is)?[ :#=]{1,4}"
_IBAN_PATTERN = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
_STREET_TYPES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
_STREET_NAME_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'.-]{0,19}){1,4}\Z"
)
_STREET_NAME_LOOKBACK = 90

BASE_PARSERS = (
    PiiParser(
        "email",
        ["@"],
        rf"@{_HOST_LABEL_PATTERN}(?:\.{_HOST_LABEL_PATTERN})+",
        _FIND_LOCAL_PART_START,
    ),
    PiiParser(
        "ip",
        [f".{digit}" for digit in string.digits],
        r"(?:\.[0-9]++){3}",
        partial(_find_run_start, string.digits),
        _is_ipv4,
    ),
    PiiParser(
        "card", string.digits, "[0-9](?:[ -]?[0-9]++)+", valid=_passes_luhn_check
    ),
    PiiParser(
        "phone",
        [f"+{digit}" for digit in string.digits],
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=partial(_has_digit_count_between, 9, 15),
    ),
)
CUED_PARSERS = (
    PiiParser(
        "mailbox",
        ["%40", "[at]", "(at)", " [at]", " (at)"],
        rf"(?i)(?:%40| ?[\[(]at[\])] ?){_HOST_LABEL_PATTERN}(?:(?:\.| ?[\[(]dot[\])] ?){_HOST_LABEL_PATTERN})+",
        _FIND_LOCAL_PART_START,
    ),
    PiiParser("login", ["://"], r"://([^\s/?#@]++)@"),
    PiiParser(
        "host",
        [f":{char}" for char in ":0123456789abcdef"],
        r"[0-9A-Fa-f:]{2,40}+(?!\w)",
        partial(_find_run_start, string.hexdigits),
        _is_ipv6,
    ),
    PiiParser(
        "street",
        [f" {name.lower()}" for name in _STREET_TYPES],
        rf" (?:{'|'.join(_STREET_TYPES)})\b",
        _find_address_start,
    ),
    PiiParser(
        "tel",
        ["tel:", "sms:", "telephone", "phone", "mobile", "fax"],
        rf"\b(?i:telephone|tel|sms|phone|mobile|fax){_CUE_SUFFIX_PATTERN}(\(?[0-9][ ().0-9-]+[0-9])",
        valid=partial(_has_digit_count_between, 7, 15),
    ),
    PiiParser(
        "iban",
        ["iban"],
        rf"\b(?i:iban){_CUE_SUFFIX_PATTERN}({_IBAN_PATTERN})\b",
        valid=_is_iban,
    ),
    PiiParser(
        "account",
        ["account", "acct", "routing"],
        rf"\b(?i:account|acct\.?|routing){_CUE_SUFFIX_PATTERN}([0-9](?:[ -]?[0-9]++)+)",
        valid=partial(_has_digit_count_between, 6, 17),
    ),
    PiiParser(
        "ssn",
        ["ssn", "social security"],
        rf"\b(?i:ssn|social security){_CUE_SUFFIX_PATTERN}((?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}})\b",
    ),
)
PARSERS = BASE_PARSERS + CUED_PARSERS
BASE_KINDS = tuple(parser.kind for parser in BASE_PARSERS)


def find_personal_data(
    docs: DataFrame, parsers: Sequence[PiiParser] = PARSERS
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row of ``docs`` (``doc_id``, ``text``), without a shuffle.

    Candidates of the same kind are matched leftmost first and do not overlap. A candidate that fails
    validation is dropped, and its text is not rescanned for that kind. Spans of different kinds may
    overlap; they are sorted by start offset, then by the order of ``parsers``. Use
    ``redact_documents`` to redact them.

    Null and empty texts have no spans, and texts are never truncated. Null ids and duplicate rows
    pass through, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", sanitize_text())
    return apply_arrow_kernel(
        texts, "text", partial(_scan_texts, parsers), f"spans {SPANS_TYPE}"
    )


def _scan_texts(
    parsers: Sequence[PiiParser], texts: pa.Array
) -> list[list[list[Span]]]:
    parsers_by_anchor = defaultdict(list)
    for parser in parsers:
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(
                (parser, re.compile(parser.ahead, re.ASCII))
            )
    automaton = ahocorasick.Automaton()
    for anchor, anchor_parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()
    kinds = [parser.kind for parser in parsers]
    return [
        [
            sort_spans(_expand_anchors(automaton, text), kinds)
            for text in texts.to_pylist()
        ]
    ]


def _expand_anchors(automaton: ahocorasick.Automaton, text: str) -> list[Span]:
    # Map each code point to one ASCII character so that offsets match the original text.
    lowered = text.encode("ascii", "replace").lower().decode()
    spans, last_end_by_kind = [], defaultdict(int)
    for last_index, (length, parsers) in automaton.iter(lowered):
        anchor = last_index + 1 - length
        for parser, pattern in parsers:
            floor = last_end_by_kind[parser.kind]
            if anchor < floor or not (match := pattern.match(text, anchor)):
                continue
            candidate_start = (
                parser.behind(text, anchor, floor) if parser.behind else anchor
            )
            if candidate_start is None:
                continue
            start, end = (
                match.span(1) if pattern.groups else (candidate_start, match.end())
            )
            last_end_by_kind[parser.kind] = end
            if parser.valid(text[start:end]):
                spans.append((parser.kind, start, end))
    return spans
