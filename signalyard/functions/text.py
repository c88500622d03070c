"""Text expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    split,
    when,
)

WORD_PATTERN = r"[\p{L}\p{Nd}]+"
SEARCH_TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"


def tokens(text: Column, pattern: str) -> Column:
    """Tokenize ``text`` by extracting matches of ``pattern`` and then lowercasing them."""
    return array_remove(split(join_tokens(text, pattern), " "), "")


def join_tokens(text: Column, pattern: str) -> Column:
    """Return the ``tokens`` of ``text`` as a space-separated string."""
    return lower(array_join(regexp_extract_all(text, lit(pattern), 0), " "))


def is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)


def anchor_regex(regex: str) -> str:
    """Anchor ``regex`` so that it must match the entire string, including newlines."""
    return rf"(?s)\A(?:{regex})\z"


def before_last_hyphen(text: Column) -> Column:
    """Return the substring before the last hyphen, or an empty string if there is no hyphen."""
    return regexp_extract(text, r"(?s)\A(.*)-", 1)


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, using the first match."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)
