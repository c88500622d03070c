"""Span merging, service dependency links and trace tree summaries.

Spans are joined to their parents on trace and span id. A trace is only collected in one place
after a size check shows it is small, so a trace may have any number of spans.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    percentile_approx,
)

from signalyard.functions.times import TimeRange, utc_day
from signalyard.operators.graphs import resolve_roots, shortest_hops
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize

LINK_KEY = ("parent_service", "child_service")
QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


@dataclass(frozen=True)
class SpanFilter:
    """Conditions that must all match on a single merged span. Unset conditions are ignored."""

    service: str | None = None
    operation: str | None = None
    min_duration_us: int | None = None
    is_error: bool | None = None
    during: TimeRange = TimeRange()

    def holds(self) -> Column:
        """Build the filter predicate. A null value never satisfies a condition."""
        predicate = self.during.holds("ts")
        for name in ("service", "operation", "is_error"):
            if getattr(self, name) is not None:
                predicate &= col(name) == getattr(self, name)
        if self.min_duration_us is not None:
            predicate &= col("duration_us") >= self.min_duration_us
        return coalesce(predicate, lit(False))


def merge_spans(reports: DataFrame) -> DataFrame:
    """Merge duplicate, partial or conflicting reports into one row per span, regardless of order."""
    return reports.groupBy("trace_id", "span_id").agg(
        F.min("parent_id").alias("parent_id"),
        F.min("service").alias("service"),
        F.min("operation").alias("operation"),
        F.min("ts").alias("ts"),
        F.max("duration_us").alias("duration_us"),
        (count_if("is_error") > 0).alias("is_error"),
    )


def service_calls(children: DataFrame, spans: DataFrame) -> DataFrame:
    """Join ``children`` to their parents in ``spans`` and return the cross-service calls, with
    both service names."""
    parents = spans.selectExpr(
        "trace_id", "span_id AS parent_id", "service AS parent_service"
    )
    child_spans = children.withColumnRenamed("service", "child_service")
    return skew_join(child_spans, parents, ["trace_id", "parent_id"]).filter(
        "parent_service != child_service"
    )


def _dated_calls(reports: DataFrame) -> DataFrame:
    spans = merge_spans(reports)
    return service_calls(spans.filter("ts IS NOT NULL"), spans).withColumn(
        "day", utc_day("ts")
    )


def daily_links(reports: DataFrame) -> DataFrame:
    """Count ``calls`` and ``errors`` per service pair and UTC day of the child span."""
    return (
        _dated_calls(reports)
        .groupBy("day", *LINK_KEY)
        .agg(count("*").alias("calls"), count_if("is_error").alias("errors"))
    )


def links_for_day(spans: DataFrame, day: date) -> DataFrame:
    """Compute ``daily_links`` for one day, reusing the key partitioning of the merged ``spans``.

    Only the children are shuffled. They are pre-aggregated by parent and service, so no parent
    becomes a hot key.
    """
    child_counts = (
        spans.filter(utc_day("ts") == day)
        .groupBy(
            "trace_id",
            col("parent_id").alias("span_id"),
            col("service").alias("child_service"),
        )
        .agg(count("*").alias("calls"), count_if("is_error").alias("errors"))
    )
    return (
        spans.selectExpr("trace_id", "span_id", "service AS parent_service")
        .join(child_counts, ["trace_id", "span_id"])
        .filter("parent_service != child_service")
        .groupBy(lit(day).alias("day"), *LINK_KEY)
        .agg(F.sum("calls").alias("calls"), F.sum("errors").alias("errors"))
    )


def daily_link_latency(
    reports: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Count ``calls`` and estimate their duration quantiles per service pair and day."""
    estimates = percentile_approx(
        "duration_us", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (estimates[i].alias(name) for i, name in enumerate(quantiles))
    timed_calls = _dated_calls(reports).filter("duration_us IS NOT NULL")
    return timed_calls.groupBy("day", *LINK_KEY).agg(
        count("*").alias("calls"), *quantile_cols
    )


def _to_parent_links(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        "trace_id AS tree", "span_id AS node", "parent_id AS target"
    )


def bridge_unnamed_spans(reports: DataFrame) -> DataFrame:
    """Count ``calls``, ``bridged`` calls and ``errors`` per service pair, linking each span to its
    nearest ancestor with a non-null service."""
    spans = materialize(merge_spans(reports).drop("operation", "ts", "duration_us"))
    bridges = resolve_roots(
        _to_parent_links(spans.filter("service IS NULL"))
    ).selectExpr("tree AS trace_id", "node AS parent_id", "target", "true AS bridged")
    children = skew_join(
        spans.dropna(subset=["service", "parent_id"]),
        bridges,
        ["trace_id", "parent_id"],
        "left",
    ).withColumn("parent_id", expr("IF(bridged, target, parent_id)"))
    return (
        service_calls(children, spans)
        .groupBy(*LINK_KEY)
        .agg(
            count("*").alias("calls"),
            count("bridged").alias("bridged"),
            count_if("is_error").alias("errors"),
        )
    )


def transitive_dependencies(reports: DataFrame) -> DataFrame:
    """Return ``(service, dependency, hops)`` for every direct or transitive service dependency."""
    spans = merge_spans(reports)
    edges = service_calls(spans, spans).select(*LINK_KEY).toDF("source", "target")
    return shortest_hops(edges).toDF("service", "dependency", "hops")


def summarize_traces(reports: DataFrame) -> DataFrame:
    """Return each trace's ``max_depth`` and its counts of ``spans``, ``roots``, ``orphans``
    (missing parent), ``cyclic`` spans (in or below a cycle), ``errors`` and ``services``.
    """
    spans = materialize(merge_spans(reports).drop("operation", "ts", "duration_us"))
    counts = spans.groupBy("trace_id").agg(
        count("*").alias("spans"),
        count_if(isnull("parent_id")).alias("roots"),
        count_if("is_error").alias("errors"),
        count_distinct("service").alias("services"),
    )
    depths = (
        resolve_roots(_to_parent_links(spans))
        .groupBy(col("tree").alias("trace_id"))
        .agg(
            count("*").alias("placed"),
            count_if(col("steps") == 1).alias("tops"),
            F.max("steps").cast("int").alias("max_depth"),
        )
    )
    return counts.join(depths, "trace_id", "left").selectExpr(
        "trace_id",
        "spans",
        "roots",
        "coalesce(tops, 0) - roots AS orphans",
        "spans - coalesce(placed, 0) AS cyclic",
        "errors",
        "services",
        "max_depth",
    )
