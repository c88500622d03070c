"""Column expressions for parsing URLs. All components are empty if a URL is null or lacks ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    translate,
    url_decode,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Matches a percent sign unless it encodes an unreserved character (a letter, a digit or one of "-._~").
_PRESERVED_PERCENT_PATTERN = r"(?i)%(?!2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _normalize_host(url: Column) -> Column:
    return regexp_replace(
        lower(_extract_url_part(url, 1)), r"(?s)\A.*@|\.?(:[0-9]*)?\z", ""
    )


def _normalize_path_query(url: Column) -> Column:
    path = regexp_replace(concat(lit("/"), url_path(url)), r"/(?:\.?/)++", "/")
    escaped = regexp_replace(
        concat(path, _extract_url_part(url, 3)), _PRESERVED_PERCENT_PATTERN, "%25"
    )
    return lower(url_decode(replace(escaped, lit("+"), lit("%2B"))))


def canonical_url(url: Column) -> Column:
    """Normalize a URL to lower-case ``host/path?query`` so that equivalent URLs compare equal.

    Removes the scheme, user info, port, fragment, the host's trailing dot, and empty and ``.`` path
    segments. Percent-encoded unreserved characters are decoded.
    """
    return concat(_normalize_host(url), _normalize_path_query(url))


def surt_key(url: Column) -> Column:
    """Return the canonical URL as a web archive SURT sort key: ``com,example)/path``, without ``www``."""
    labels = split(regexp_replace(_normalize_host(url), r"\Awww[0-9]*\.", ""), r"\.")
    return concat(
        array_join(reverse(labels), ","), lit(")"), _normalize_path_query(url)
    )
