"""Queries over ``trace_spans``, the raw distributed tracing spans."""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalyard.functions.times import TimeRange
from signalyard.jobs.traces import SpanStore, store_service_links
from signalyard.operators.traces import (
    SpanFilter,
    daily_link_latency,
    transitive_dependencies,
    bridge_unnamed_spans,
    summarize_traces,
)
from signalyard.scratch import scratch_path
from signalyard.sources.inputs import read_table
from signalyard.sources.keyed import Namespace

_SEARCH_TIME_RANGE = TimeRange(
    *(datetime.combine(date(2025, 1, 19), bound) for bound in (time.min, time.max))
)
# Match slow gateway requests on a single day, and errors in the authentication service.
SEARCH_FILTERS = (
    SpanFilter("gateway", "get", min_duration_us=100_000, during=_SEARCH_TIME_RANGE),
    SpanFilter("auth", is_error=True),
)


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trace_spans")


def service_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily caller-to-callee service links and return the stored rows."""
    namespace = Namespace(spark, scratch_path(spark, "traces"))
    return store_service_links(_reports(spark, data_dir), namespace).scan()


def service_links_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load spans in two batches, compute service links one day at a time, and return the links."""
    store = SpanStore(Namespace(spark, scratch_path(spark, "traces")))
    raw_spans = _reports(spark, data_dir)
    is_even = col("span_id") % 2 == 0
    store.load(raw_spans.filter(is_even))
    store.load(raw_spans.filter(~is_even))
    for day in store.days():
        store.link_day(day)
    return store.links.scan()


def trace_search_job(
    spark: SparkSession, data_dir: str, searches: Sequence[SpanFilter] = SEARCH_FILTERS
) -> DataFrame:
    """Store all spans and return the complete traces matching each filter in ``searches``."""
    store = SpanStore(Namespace(spark, scratch_path(spark, "traces")))
    store.load(_reports(spark, data_dir))
    search_results = (
        store.search(span_filter).selectExpr(f"{search_id} AS search_id", "*")
        for search_id, span_filter in enumerate(searches, 1)
    )
    return reduce(DataFrame.union, search_results)


def service_link_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail call latency per service link and day."""
    return daily_link_latency(_reports(spark, data_dir))


def service_links_through_unnamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service links, including those that pass through spans with no service name."""
    return bridge_unnamed_spans(_reports(spark, data_dir))


def service_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's direct and transitive dependencies with the minimum hop count."""
    return transitive_dependencies(_reports(spark, data_dir))


def trace_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trace's call tree: span count, depth, and orphaned or cyclic spans."""
    return summarize_traces(_reports(spark, data_dir))
