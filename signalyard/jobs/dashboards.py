"""Incremental refresh of stored dashboards by time range.

A refresh reads only the samples in its lookback range and rewrites only the 15-minute partitions
that overlap its time range. Results do not depend on how time is split across refreshes.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, lit, max_by, unix_micros

from signalyard.functions.times import MICROS, TimeRange, timestamp_literal
from signalyard.operators.dashboards import (
    ENTRY_KEY,
    Dashboard,
    evaluate_dashboards,
    first_seen_entries,
)
from signalyard.operators.panels import PANEL_STEP_S, FleetPanel
from signalyard.operators.series import time_grid, filter_to_lookback_range
from signalyard.scratch import materialize, scratch_step
from signalyard.session import small_tasks
from signalyard.sources.commits import Load
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec

DEFAULT_LOOKBACK = timedelta(minutes=5)
SAMPLES_PER_TASK = 500_000
_PARTITION_MICROS = 900 * MICROS
_TIME_PARTITION_EXPR = f"floor(unix_micros(t) / {_PARTITION_MICROS})"
_REFRESHES = "refreshes"

PANEL_LINES = TableSpec(
    "dashboard string, panel string, namespace string, selection string, line string, "
    "t timestamp, value double, status string",
    key=("dashboard", "namespace", "selection", "panel", "line", "t"),
    partition_by=_TIME_PARTITION_EXPR,
    order_by=("dashboard", "namespace", "selection"),
)
FLEET_LINES = TableSpec(
    "panel string, line string, t timestamp, value double, refresh int",
    key=("panel", "line", "t"),
    partition_by=_TIME_PARTITION_EXPR,
    order_by=("panel",),
)
# Upserts keep the row with the highest age (negated first_ts), preserving the earliest timestamp.
_LINE_STARTS = TableSpec(
    "panel string, line string, first_ts timestamp, age bigint",
    ("panel", "line"),
    ("age",),
)
_MENU_ENTRIES = TableSpec(
    "variable string, namespace string, selection string, first_ts timestamp, age bigint",
    ENTRY_KEY,
    ("age",),
)


def default_time_range(end: datetime | None = None) -> TimeRange:
    """Return the default dashboard time range, ending at ``end`` or the current time."""
    end = end or datetime.now(UTC)
    return TimeRange(end - DEFAULT_LOOKBACK, end)


def refresh_dashboards(
    samples: DataFrame,
    namespace: Namespace,
    dashboards: Sequence[Dashboard],
    during: TimeRange = TimeRange(),
) -> KeyedTable:
    """Evaluate ``dashboards`` and atomically overwrite the range ``during`` in ``panel_lines``.

    Dashboard variable entries persist across refreshes, so they stay visible after their samples stop.
    """
    table = namespace.create_table("panel_lines", PANEL_LINES)
    entries_table = namespace.create_table("menu_entries", _MENU_ENTRIES)
    first_seen_df = first_seen_entries(
        filter_to_lookback_range(samples, during), dashboards
    )
    entries_table.upsert(
        first_seen_df.withColumn("age", -unix_micros("first_ts")), unique=True
    )
    with scratch_step(namespace.spark), small_tasks(samples.sparkSession):
        _replace_range(
            table,
            evaluate_dashboards(samples, dashboards, during, entries_table.scan()),
            during,
        )
    return table


class PanelStore:
    """Stores the fleet-wide time series for ``panels`` in the ``fleet_lines`` table."""

    def __init__(self, namespace: Namespace, panels: Mapping[str, FleetPanel]):
        self._panels = panels
        self._lines = namespace.create_table("fleet_lines", FLEET_LINES)
        self._starts = namespace.create_table("line_starts", _LINE_STARTS)

    def refresh(
        self,
        samples: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> None:
        """Recompute the panels from ``start`` to ``end`` (default: the last five minutes)."""
        default_range = default_time_range(end)
        time_range = TimeRange(start or default_range.start, default_range.end)
        lookback_df = filter_to_lookback_range(samples, time_range)
        refresh_id = (self._lines.progress(_REFRESHES) or 0) + 1

        def evaluate_panel(name: str, panel: FleetPanel) -> DataFrame:
            lines = (
                panel.lines(lookback_df)
                .filter(time_range.holds("t"))
                .withColumn("panel", lit(name))
            )
            return (
                self._with_zeros(name, lines, time_range)
                if panel.default_zero
                else lines
            )

        num_tasks = lookback_df.count() // SAMPLES_PER_TASK
        with scratch_step(samples.sparkSession), small_tasks(
            samples.sparkSession, tasks=num_tasks
        ):
            panels_df = reduce(
                DataFrame.unionByName,
                (evaluate_panel(*item) for item in self._panels.items()),
            )
            output_df = panels_df.withColumn("refresh", lit(refresh_id))
            _replace_range(
                self._lines, output_df, time_range, Load(_REFRESHES, refresh_id)
            )

    def read(self, during: TimeRange = TimeRange()) -> DataFrame:
        """Return ``(panel, line, t, value, refresh)``, with the ID of the refresh that wrote each row."""
        return self._lines.scan(_list_partitions_in_range(self._lines, during)).filter(
            during.holds("t")
        )

    def legends(self, during: TimeRange = TimeRange()) -> DataFrame:
        """Return the point count and the latest, average and maximum value of each stored series."""
        legends_df = (
            self.read(during)
            .groupBy("panel", "line")
            .agg(
                count("*").alias("instants"),
                F.max("t").alias("last_t"),
                max_by("value", "t").alias("current_value"),
                avg("value").alias("avg_value"),
                F.max("value").alias("max_value"),
            )
        )
        with small_tasks(self._lines.spark):
            return materialize(legends_df)

    def _with_zeros(self, name: str, lines: DataFrame, during: TimeRange) -> DataFrame:
        """Zero-fill gaps after each series' first timestamp, even if its samples stopped long ago."""
        lines = materialize(lines)
        first_seen_df = lines.groupBy("panel", "line").agg(F.min("t").alias("first_ts"))
        self._starts.upsert(
            first_seen_df.withColumn("age", -unix_micros("first_ts")), unique=True
        )
        first_ts = greatest("first_ts", timestamp_literal(during.start)).alias(
            "first_ts"
        )
        last_ts = timestamp_literal(during.end).alias("last_ts")
        bounds_df = self._starts.lookup(panel=name).select(
            "panel", "line", first_ts, last_ts
        )
        grid_df = time_grid(bounds_df, PANEL_STEP_S)
        # Force a sort-merge join: the points compress so well that Spark would broadcast millions.
        return grid_df.join(lines.hint("merge"), list(FLEET_LINES.key), "left").fillna(
            {"value": 0.0}
        )


def _list_partitions_in_range(table: KeyedTable, during: TimeRange) -> list[str]:
    return [
        name
        for name in table.partitions()
        if during.touches(int(name), _PARTITION_MICROS)
    ]


def _replace_range(
    table: KeyedTable, rows: DataFrame, during: TimeRange, load: Load | None = None
) -> None:
    affected_partitions = _list_partitions_in_range(table, during)
    sorted_partitions = sorted(affected_partitions, key=int)
    out_of_range_df = table.scan(sorted_partitions[:1] + sorted_partitions[-1:]).filter(
        ~during.holds("t")
    )
    table.replace(rows.unionByName(out_of_range_df), affected_partitions, load)
