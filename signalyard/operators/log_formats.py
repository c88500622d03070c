"""Parse log events into columns using ordered regex patterns and enrich them with log store fields."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_format,
    explode_outer,
    get,
    isnotnull,
    regexp_replace,
    split,
    transform,
    when,
)

from signalyard.functions.json_values import typed_literal
from signalyard.functions.text import case_when
from signalyard.functions.times import utc_day

INDEX_DATE_FORMAT = "MM.dd.yyyy"
_GUARD_PREFIX = "has_"
# Delimits the capture groups of a match. Randomized to avoid collisions with message content.
_FIELD_DELIMITER = "\x1f" + uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class LogFormat:
    """Parsing rules for lines with a given ``log_host``.

    Attributes:
        name: The ``log_host`` value.
        patterns: Regular expressions, tried in order, that may match anywhere and span lines.
            A named group ``(?P<field>...)`` populates the column ``field``. Wrap an optional group
            in one named ``has_field`` to distinguish a missing value (null) from an empty string.
        strict: Whether to flag events that match no pattern as unparsed. They are kept either way.
        names_app: Whether to write the format name to the ``app`` column.
        continuation: A regular expression matching lines that continue the previous event.
    """

    name: str
    patterns: tuple[str, ...]
    strict: bool = False
    names_app: bool = True
    continuation: str | None = None


def _named_group_indexes(pattern: str) -> dict[str, int]:
    return dict(re.compile(pattern).groupindex)


def _to_spark_regex(pattern: str) -> str:
    """Enable DOTALL and strip group names: Spark uses indexes, and Java forbids underscores in names."""
    return "(?s)" + re.sub(r"\(\?P<\w+>", "(", pattern)


def captured_fields(formats: Sequence[LogFormat]) -> list[str]:
    """Return the names of all columns that ``formats`` can populate, in order of first appearance."""
    names = (
        name
        for fmt in formats
        for pattern in fmt.patterns
        for name in _named_group_indexes(pattern)
    )
    return [name for name in dict.fromkeys(names) if not name.startswith(_GUARD_PREFIX)]


def has_format(formats: Sequence[LogFormat]) -> Column:
    """Return whether a row's ``log_host`` matches one of ``formats``. The result is never null."""
    return col("log_host").isNotNull() & col("log_host").isin(
        [fmt.name for fmt in formats]
    )


def parse_events(events: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    """Add a string column for each captured field, plus a ``parsed`` flag.

    A captured value overwrites an existing column of the same name, such as ``message``. If nothing
    is captured, an existing column keeps its value and a new column is null.

    Extracting fields individually would evaluate a pattern once per field. Instead, a single
    ``regexp_replace`` serializes the pattern index and all capture groups to a delimited string,
    which is then split into fields.
    """
    patterns = [pattern for fmt in formats for pattern in fmt.patterns]
    serialized = case_when(
        (col("log_host") == fmt.name, _serialize_first_match(fmt.patterns, patterns))
        for fmt in formats
    )
    names = list(
        dict.fromkeys(
            name for pattern in patterns for name in _named_group_indexes(pattern)
        )
    )
    group_indexes = [
        [_named_group_indexes(pattern).get(name) for name in names]
        for pattern in patterns
    ]

    def align_groups(parts: Column) -> Column:
        indexes = get(
            typed_literal(group_indexes, "array<array<int>>"), get(parts, 1).cast("int")
        )
        return transform(indexes, lambda index: get(parts, index + 1))

    def extract_field(field: str) -> Column:
        value = get("_groups", names.index(field))
        if _GUARD_PREFIX + field in names:
            value = when(
                ~get("_groups", names.index(_GUARD_PREFIX + field)).eqNullSafe(""),
                value,
            )
        return coalesce(value, field) if field in events.columns else value

    # Codegen for all formats would produce a single method too large for the JVM to compile.
    # A higher-order function keeps the patterns out of that method, however many there are.
    groups = explode_outer(
        transform(array(split(serialized, _FIELD_DELIMITER)), align_groups)
    )
    fields = {field: extract_field(field) for field in captured_fields(formats)}
    is_parsed = isnotnull("_groups") | ~has_format(
        [fmt for fmt in formats if fmt.strict]
    )
    parsed_events = events.withColumn("_groups", groups).withColumns(
        {**fields, "parsed": is_parsed}
    )
    return parsed_events.drop("_groups")


def _serialize_first_match(patterns: Sequence[str], all_patterns: list[str]) -> Column:
    """Replace the first matching pattern's match in ``message`` with its index and capture groups."""

    def serialize_match(pattern: str) -> Column:
        backreferences = (
            f"${index + 1}" for index in range(re.compile(pattern).groups)
        )
        template = _FIELD_DELIMITER.join(
            ["", str(all_patterns.index(pattern)), *backreferences, ""]
        )
        return regexp_replace("message", _to_spark_regex(pattern), template)

    cases = (
        (col("message").rlike(_to_spark_regex(pattern)), serialize_match(pattern))
        for pattern in patterns[:-1]
    )
    return case_when(cases, default=serialize_match(patterns[-1]) if patterns else None)


def index_name(host: Column | str, ts: Column | str) -> Column:
    """Return the index name for a host and UTC day."""
    return concat_ws("-", host, date_format(utc_day(ts), INDEX_DATE_FORMAT))


def enrich_events(events: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    """Add ``received_from``, ``received_at``, ``app`` and ``index_name``.

    For rows with a known format, the shipper's ``host`` and ``log_host`` are set to null. Other rows
    keep both, since nothing else identifies them, and have a null ``received_at``.
    """
    is_known_format = has_format(formats)
    has_app_name = has_format([fmt for fmt in formats if fmt.names_app])
    return events.withColumns(
        {
            "received_from": col("host"),
            "received_at": when(is_known_format, col("read_at")),
            "app": when(has_app_name, col("log_host")),
            "index_name": index_name("host", "read_at"),
            "host": when(~is_known_format, col("host")),
            "log_host": when(~is_known_format, col("log_host")),
        }
    )
