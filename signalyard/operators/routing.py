"""Route tagged records to daily time slices."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    get,
    lit,
    unix_micros,
    unix_seconds,
)

from signalyard.functions.numbers import floor_to
from signalyard.functions.text import case_when, anchor_regex
from signalyard.functions.times import DAY_S, MICROS, format_compact_utc, utc_day


@dataclass(frozen=True)
class Route:
    """An output destination for records with matching tags.

    Attributes:
        name: The name of the output file set.
        pattern: A dot-separated tag pattern, where ``*`` matches any text within one segment and a
            ``**`` segment matches zero or more segments.
        wait_s: Allowed lateness: how long a daily slice stays open after the day ends.
    """

    name: str
    pattern: str
    wait_s: int

    def matches(self, tag: Column) -> Column:
        def segment_to_regex(segment: str) -> str:
            if segment == "**":
                return r"(?:\..*)?"
            return r"\." + "[^.]*".join(map(re.escape, segment.split("*")))

        regex = "".join(map(segment_to_regex, self.pattern.split(".")))
        return concat(lit("."), tag).rlike(anchor_regex(regex))


def route_records(records: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add ``route``, ``slice``, ``time_text`` and ``late``, dropping records that match no route.

    The first matching route is used. A record is late if it arrived after its slice closed; it is
    still assigned to the slice for its event time.
    """
    if not routes:
        raise ValueError("give at least one route")
    route_index = case_when(
        (route.matches(col("tag")), index) for index, route in enumerate(routes)
    )
    wait_s = get(lit([route.wait_s for route in routes]), col("_route"))
    cutoff_s = floor_to(unix_seconds("ts"), DAY_S) + DAY_S + wait_s
    routing_cols = {
        "route": get(lit([route.name for route in routes]), col("_route")),
        "slice": date_format(utc_day("ts"), "yyyyMMdd"),
        "time_text": format_compact_utc("ts"),
        "late": unix_micros("arrived_at") > cutoff_s * MICROS,
    }
    routed = records.withColumn("_route", route_index).filter(col("_route").isNotNull())
    return routed.withColumns(routing_cols).drop("_route")
