"""Epoch-based time arithmetic that is independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
)

from signalyard.functions.numbers import floor_to

MICROS = 1_000_000
DAY_S = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_time(ts: Column | str, interval_s: Column | int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned interval of ``interval_s`` seconds."""
    return timestamp_seconds(floor_to(unix_seconds(ts), interval_s))


def floor_millis(ts: Column | str, interval_s: int) -> Column:
    """Return ``floor_time`` as epoch milliseconds."""
    return floor_to(unix_millis(ts), interval_s * 1000)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_S).cast("int"))


def format_compact_utc(ts: Column | str) -> Column:
    """Format ``ts`` as ``20250119T235959+0000``, truncated to seconds."""
    second_of_day = pmod(unix_seconds(ts), DAY_S)
    hhmmss = (
        floor(second_of_day / 3600) * 10_000
        + floor(second_of_day % 3600 / 60) * 100
        + second_of_day % 60
    )
    date_prefix = date_format(utc_day(ts), "yyyyMMdd'T'")
    return concat(date_prefix, lpad(hhmmss.cast("string"), 6, "0"), lit("+0000"))


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_micros(dt: datetime) -> int:
    """Convert ``dt`` to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(to_micros(dt)))


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range from ``start`` to ``end``. None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def holds(self, column: str) -> Column:
        """Return a range predicate on ``column`` that can be pushed down to the scan."""
        meets_lower_bound = (
            lit(True)
            if self.start is None
            else col(column) >= timestamp_literal(self.start)
        )
        return (
            meets_lower_bound
            if self.end is None
            else meets_lower_bound & (col(column) <= timestamp_literal(self.end))
        )

    def touches(self, index: int, interval_micros: int) -> bool:
        """Check whether the range overlaps the epoch-aligned interval with this index and length."""
        meets_lower_bound = (
            self.start is None or index >= to_micros(self.start) // interval_micros
        )
        return meets_lower_bound and (
            self.end is None or index <= to_micros(self.end) // interval_micros
        )
