"""Detect outages: periods when a dashboard entry shows DOWN.

Outages are the gaps between intervals in which a container is ready. Intervals are never exploded
into one row per time step, so a year without samples costs no more to process than a minute.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from signalyard.functions.numbers import ceil_to
from signalyard.functions.text import case_when
from signalyard.functions.times import DAY_S, MICROS, TimeRange, to_micros
from signalyard.operators.dashboards import (
    ENTRY_KEY,
    SERIES_KEY,
    Dashboard,
    first_seen_entries,
    map_series_to_panels,
    filter_to_used_metrics,
)
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import latest_time
from signalyard.operators.panels import PANEL_STEP_S
from signalyard.operators.series import (
    as_series,
    to_validity_intervals,
    filter_to_lookback_range,
)
from signalyard.scratch import materialize

_STEP_US = PANEL_STEP_S * MICROS
_MIN_TIMESTAMP_US = -(2**63)


def find_outages(
    samples: DataFrame, dashboards: Sequence[Dashboard], end: datetime | None = None
) -> DataFrame:
    """Return ``(dashboard, namespace, name, first_t, last_t, instants, ongoing)`` for each outage.

    An entry is monitored from when it is first seen until ``end`` (default: the latest sample time),
    even if it stops reporting. It is down at any instant when no series in its availability panel is 1.
    """
    end = end or latest_time(samples, "ts")
    end_us = to_micros(end) // _STEP_US * _STEP_US
    samples = filter_to_lookback_range(samples, TimeRange(end=end))
    monitored = [
        replace(
            dashboard,
            panels=tuple(panel for panel in dashboard.panels if panel.default_zero),
        )
        for dashboard in dashboards
    ]
    entries = materialize(first_seen_entries(samples, monitored))
    readiness = filter_to_used_metrics(
        samples, [panel for dashboard in monitored for panel in dashboard.panels]
    )
    ready = to_validity_intervals(as_series(readiness), PANEL_STEP_S).filter(
        "value = 1"
    )
    uptime = _merge_intervals(
        skew_join(
            ready,
            materialize(map_series_to_panels(readiness, entries, monitored)),
            SERIES_KEY,
        )
    )

    # Sentinel uptime intervals before and after the monitored period bound leading and trailing gaps.
    start_sentinel = _run(
        lit(_MIN_TIMESTAMP_US), ceil_to(unix_micros("first_ts"), _STEP_US) - _STEP_US
    )
    end_sentinel = _run(lit(end_us + _STEP_US), lit(end_us + _STEP_US))
    intervals = uptime.unionByName(
        entries.select(*ENTRY_KEY, inline(array(start_sentinel, end_sentinel)))
    )
    gaps = intervals.withColumn(
        "gap",
        _run(_max_preceding_end(*ENTRY_KEY) + _STEP_US, col("first_us") - _STEP_US),
    )
    gap_start = col("gap.first_us")
    gap_end = col("gap.last_us")
    dashboard_name = case_when(
        (col("variable") == dashboard.menu.name, dashboard.name)
        for dashboard in monitored
    )
    return gaps.filter(gap_start <= gap_end).select(
        dashboard_name.alias("dashboard"),
        "namespace",
        col("selection").alias("name"),
        timestamp_micros(gap_start).alias("first_t"),
        timestamp_micros(gap_end).alias("last_t"),
        (call_function("div", gap_end - gap_start, lit(_STEP_US)) + 1).alias(
            "instants"
        ),
        (gap_end == end_us).alias("ongoing"),
    )


def _run(first_us: Column, last_us: Column) -> Column:
    return struct(
        first_us.cast("bigint").alias("first_us"),
        last_us.cast("bigint").alias("last_us"),
    )


def _max_preceding_end(*keys: str) -> Column:
    """Return the maximum end time of the group's preceding intervals, ordered by start time."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("first_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("last_us").over(window)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each entry's overlapping or adjacent intervals, partitioning by day to keep tasks small."""
    partition_keys = (*ENTRY_KEY, "day")
    starts_new_interval = (
        col("first_us") > _max_preceding_end(*partition_keys) + _STEP_US
    )
    return (
        intervals.groupBy(*ENTRY_KEY, "first_us")
        .agg(F.max("last_us").alias("last_us"))
        .withColumn("day", floor(col("first_us") / (DAY_S * MICROS)))
        .withColumn("opens", starts_new_interval)
        .withColumn(
            "stretch",
            count_if("opens").over(
                Window.partitionBy(*partition_keys).orderBy("first_us")
            ),
        )
        .groupBy(*partition_keys, "stretch")
        .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
        .drop("day", "stretch")
    )
