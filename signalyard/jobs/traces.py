"""Span storage and the daily table of service dependency links."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from signalyard.functions.times import (
    DAY_S,
    EPOCH,
    MICROS,
    TimeRange,
    timestamp_literal,
    utc_day,
)
from signalyard.operators.joins import skew_join
from signalyard.operators.traces import (
    LINK_KEY,
    SpanFilter,
    daily_links,
    links_for_day,
    merge_spans,
)
from signalyard.scratch import materialize_with_count
from signalyard.sources.bucketed import BucketedTable
from signalyard.sources.inputs import SCHEMAS
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec

SERVICE_LINKS = TableSpec(
    "day date, parent_service string, child_service string, calls bigint, errors bigint",
    key=("day", *LINK_KEY),
    partition_by="day",
)
_DAILY_LINKS = replace(
    SERVICE_LINKS, schema=f"{SERVICE_LINKS.schema}, days_touched int"
)
_UNDATED_PARTITION = "undated"
# Up to this many trace IDs use an IN filter, which can be pushed down; larger sets use a join.
MAX_LISTED_TRACES = 1000


class SpanStore:
    """Span reports partitioned by day, with an index from each trace to the days it appears on.

    A trace can cover any number of days, so no fixed lookback would find all parent spans. The index
    is bucketed by trace, so lookups need no shuffle. Reports are bucketed by trace and span, which
    co-locates each span's reports for merging while spreading a large trace across all buckets.

    Loads are append-only. Merging ignores duplicate rows, so a load is safe to retry.
    """

    def __init__(self, namespace: Namespace, buckets: int | None = None):
        def make_table(name: str, schema: str, *key: str) -> BucketedTable:
            return BucketedTable(
                namespace.spark, f"{namespace.path}/{name}", schema, key, buckets
            )

        self._reports = make_table(
            "spans", SCHEMAS["trace_spans"], "trace_id", "span_id"
        )
        self._trace_days = make_table("days_of_traces", "trace_id bigint", "trace_id")
        self.links = namespace.create_table("daily_links", _DAILY_LINKS)

    def load(self, reports: DataFrame) -> None:
        """Append ``reports`` by UTC day, using the undated partition for null timestamps."""
        with_day = reports.withColumn(
            "day", coalesce(utc_day("ts").cast("string"), lit(_UNDATED_PARTITION))
        )
        # Write the index first so that every stored report is always indexed.
        self._trace_days.append(with_day.select("trace_id", "day").distinct())
        self._reports.append(with_day)

    def days(self) -> list[date]:
        return [
            date.fromisoformat(name)
            for name in self._reports.days()
            if name != _UNDATED_PARTITION
        ]

    def days_of(self, trace_ids: DataFrame | list[int]) -> DataFrame:
        """Return each ``day`` with a report for ``trace_ids`` (a list or a DataFrame with ``trace_id``)."""
        entries = _filter_by_traces(self._trace_days.read(), trace_ids)
        return (
            entries.filter(col("day") != _UNDATED_PARTITION)
            .select(col("day").cast("date"))
            .distinct()
        )

    def traces_on(self, days: Collection[date]) -> DataFrame:
        return self._trace_days.read([day.isoformat() for day in days]).select(
            "trace_id"
        )

    def reports_on(self, days: Collection[date]) -> DataFrame:
        """Return the reports for ``days``, plus all undated reports."""
        return self._reports.read(
            [_UNDATED_PARTITION, *(day.isoformat() for day in days)]
        ).drop("day")

    def link_day(self, day: date) -> None:
        """Overwrite the ``links`` partition for ``day``, reading only the days its traces appear on."""
        trace_days = self._touched_by(self.traces_on([day]))
        links = links_for_day(merge_spans(self.reports_on(trace_days)), day)
        self.links.replace(
            links.withColumn("days_touched", lit(len(trace_days))), [day.isoformat()]
        )

    def fetch(self, trace_ids: DataFrame | list[int]) -> DataFrame:
        """Return all merged spans for ``trace_ids`` (a list or a DataFrame with ``trace_id``).

        Only the days containing those traces are read. Small lookups also prune index buckets and
        use the sorted files' statistics to skip reports from other traces.
        """
        if isinstance(trace_ids, DataFrame):
            distinct_ids, count = materialize_with_count(
                trace_ids.select(col("trace_id").cast("bigint")).distinct()
            )
            trace_ids = (
                distinct_ids
                if count > MAX_LISTED_TRACES
                else [tid for (tid,) in distinct_ids.collect()]
            )
        return merge_spans(
            _filter_by_traces(
                self.reports_on(self._touched_by(trace_ids)), trace_ids, skewed=True
            )
        )

    def search(self, wanted: SpanFilter) -> DataFrame:
        """Return complete traces with a span matching ``wanted``, flagging those spans as ``matched``.

        If the filter has a time range, only the days containing traces from that range are searched.
        """
        days = self.days()
        if wanted.during != TimeRange():
            epoch_days = {day: (day - EPOCH.date()).days for day in days}
            days_in_range = [
                day
                for day in days
                if wanted.during.touches(epoch_days[day], DAY_S * MICROS)
            ]
            days = self._touched_by(self.traces_on(days_in_range))
        matched_spans = merge_spans(self.reports_on(days)).filter(wanted.holds())
        return self.fetch(matched_spans).withColumn("matched", wanted.holds())

    def _touched_by(self, trace_ids: DataFrame | list[int]) -> list[date]:
        return [day for (day,) in self.days_of(trace_ids).collect()]


def _filter_by_traces(
    df: DataFrame, trace_ids: DataFrame | list[int], skewed: bool = False
) -> DataFrame:
    """Filter ``df`` to ``trace_ids``. Set ``skewed`` if a single trace may have very many rows."""
    if not isinstance(trace_ids, DataFrame):
        return df.filter(col("trace_id").isin(trace_ids))
    if skewed:
        return skew_join(df, trace_ids, ["trace_id"], "left_semi")
    return df.join(trace_ids.select("trace_id"), "trace_id", "left_semi")


def store_service_links(
    reports: DataFrame, namespace: Namespace, day: date | None = None
) -> KeyedTable:
    """Overwrite the ``service_links`` table for ``day``, or for all days if it is omitted."""
    table = namespace.create_table("service_links", SERVICE_LINKS)
    if day is None:
        table.replace(daily_links(reports))
        return table
    # A parent span may fall on another day, so read every trace that appears on this day in full.
    midnight = datetime.combine(day, time())
    on_day = (col("ts") >= timestamp_literal(midnight)) & (
        col("ts") < timestamp_literal(midnight + timedelta(1))
    )
    trace_ids = reports.filter(on_day).select("trace_id").distinct()
    links = daily_links(skew_join(reports, trace_ids, ["trace_id"], "left_semi"))
    table.replace(links.filter(col("day") == day), [day.isoformat()])
    return table
