"""CLI commands that take paths and simple values and run the jobs with the built-in presets.

Streaming commands return their streaming queries. With ``every_s`` they run until stopped; without
it, they process the available data and exit. Both modes resume from ``checkpoint``.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.geo import Box
from signalyard.functions.times import TimeRange
from signalyard.jobs import (
    dashboards,
    logs,
    metrics,
    points,
    scaling,
    traces,
    trends,
    vehicles,
)
from signalyard.operators.log_formats import INDEX_DATE_FORMAT
from signalyard.operators.outages import find_outages
from signalyard.operators.posts import PostFilter
from signalyard.operators.preview import preview
from signalyard.operators.traces import SpanFilter
from signalyard.operators.watchlists import Watchlist
from signalyard.presets import retention
from signalyard.presets.bean_rules import BEAN_NAMINGS
from signalyard.presets.dashboards import DASHBOARDS
from signalyard.presets.fleet_panels import FLEET_PANELS
from signalyard.presets.log_formats import LOG_FORMATS
from signalyard.presets.metrics import CPU
from signalyard.presets.routes import ROUTES
from signalyard.presets.scrape_jobs import SCRAPE_JOBS
from signalyard.scratch import materialize
from signalyard.sources.batch_folders import BatchFolders
from signalyard.sources.inputs import read_input
from signalyard.sources.keyed import Namespace
from signalyard.sources.log_files import read_log_files
from signalyard.sources.log_indices import list_indices, open_log_store
from signalyard.sources.log_lookups import SEARCHABLE_FIELDS, TokenIndex
from signalyard.sources.topics import FolderTopic, open_topic
from signalyard.streaming import hashtags, log_files, messages, posts
from signalyard.streaming.logs import ingest_log_stream
from signalyard.streaming.points import keep_bucket_sums
from signalyard.streaming.rates import keep_rates
from signalyard.streaming.records import route_to_slices
from signalyard.streaming.runs import StreamRun
from signalyard.streaming.scaling import StreamingAutoscaler
from signalyard.streaming.vehicles import digest_reports

Streams = list[StreamingQuery]
_RETENTION_RULE_SETS = {
    "usual": retention.RETENTION_RULES,
    "tiered": retention.TIERED_RETENTION_RULES,
}


def publish_posts(
    spark: SparkSession,
    feed: str,
    topic: str,
    checkpoint: str,
    follow: Sequence[int] = (),
    track: Sequence[str] = (),
    location: Sequence[Box] = (),
    language: Sequence[str] = ("en",),
    every_s: float | None = None,
) -> Streams:
    """Publish posts from a feed that match an author, phrase or bounding box.

    Specify a bounding box as --location=west,south,east,north.
    """
    post_filter = PostFilter(follow, track, location, language)
    run = StreamRun(checkpoint, every_s)
    return [
        posts.publish_posts(
            spark, open_topic(feed), run, post_filter, open_topic(topic)
        )
    ]


def watch_posts(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    authors: str | None = None,
    phrases: str | None = None,
    boxes: str | None = None,
    language: Sequence[str] = ("en",),
    every_s: float | None = None,
) -> Streams:
    """Ingest posts matching large author, phrase or bounding box watchlists, with match reasons.

    The watchlists are Parquet tables with the columns user_id (authors), phrase (phrases), and
    west, south, east and north (boxes).
    """
    watchlist_dfs = (
        spark.read.parquet(path) if path else None for path in (authors, phrases, boxes)
    )
    watchlist = Watchlist(*watchlist_dfs, language)
    run = StreamRun(checkpoint, every_s)
    return [
        posts.ingest_matching_posts(
            open_topic(feed).messages(spark), run, watchlist, output
        )
    ]


def archive_posts(
    spark: SparkSession,
    topic: str,
    archive: str,
    checkpoint: str,
    every_s: float | None = None,
) -> Streams:
    """Append posts from a topic to a JSON Lines archive."""
    return [
        posts.archive_posts(
            spark, open_topic(topic), StreamRun(checkpoint, every_s), archive
        )
    ]


def count_to_table(
    spark: SparkSession,
    topic: str,
    namespace: str,
    checkpoint: str,
    table: str = "totals",
    every_s: float | None = None,
) -> Streams:
    """Maintain a topic's cumulative hashtag counts in a keyed table."""
    run = StreamRun(checkpoint, every_s)
    tables = Namespace(spark, namespace)
    return [hashtags.keep_totals(spark, open_topic(topic), run, tables, table)]


def count_to_folders(
    spark: SparkSession,
    topic: str,
    prefix: str,
    checkpoint: str,
    batch_s: int = hashtags.BATCH_INTERVAL_S,
    wait_s: int = 0,
    every_s: float | None = None,
) -> None:
    """Write a topic's hashtag counts as text files, one directory per batch."""
    writer = hashtags.BatchFolderWriter(spark, prefix, batch_s, wait_s)
    run = StreamRun(checkpoint, every_s)
    writer.start(open_topic(topic), run).awaitTermination()
    writer.finish(run)


def poll_folders(
    spark: SparkSession, prefix: str, namespace: str, top: int = 25
) -> None:
    """Add newly completed batch directories to the totals and show the top hashtags."""
    folders = BatchFolders(spark, prefix)
    tables = Namespace(spark, namespace)
    trends.poll_batch_folders(folders, tables, top).show(top, truncate=False)


def popularity(
    spark: SparkSession, namespace: str, table: str = "totals", top: int = 25
) -> None:
    """Print the word cloud JSON for the highest stored totals (--top=0 for all)."""
    print(
        trends.read_popularity(Namespace(spark, namespace), top, table).first().document
    )


def rank_live(
    spark: SparkSession,
    topic: str,
    namespace: str,
    checkpoint: str,
    top: int = 25,
    every_s: float | None = None,
) -> Streams:
    """Record a topic's top hashtags by cumulative count after each batch."""
    run = StreamRun(checkpoint, every_s)
    tables = Namespace(spark, namespace)
    return [hashtags.keep_rankings(spark, open_topic(topic), run, tables, top)]


def run_trends(
    spark: SparkSession,
    feed: str,
    topic: str,
    namespace: str,
    checkpoint: str,
    track: Sequence[str],
    storage: Literal["table", "folders"] = "table",
    top: int = 25,
) -> None:
    """Filter a feed by phrase, publish the matches, count their hashtags and show the ranking."""
    tables = Namespace(spark, namespace)
    pipeline = trends.TrendsPipeline(
        PostFilter(track=track), open_topic(topic), tables, storage
    )
    pipeline.catch_up(open_topic(feed), StreamRun(checkpoint))
    pipeline.ranking(top).show(top, truncate=False)


def ingest_log_files(
    spark: SparkSession, root: str, store: str, pattern: str = "host=*"
) -> None:
    """Ingest new entries from collected log files into the log store."""
    logs.ingest_logs(
        materialize(read_log_files(spark, root, pattern)), store, LOG_FORMATS
    )


def follow_log_files(
    spark: SparkSession,
    root: str,
    output: str,
    checkpoint: str,
    into: Literal["store", "lines"] = "store",
    pattern: str = "host=*",
    every_s: float | None = None,
) -> Streams:
    """Tail collected log files into the log store or a line table, reading each new chunk once."""
    sinks = {
        "store": log_files.to_log_store(output, LOG_FORMATS),
        "lines": log_files.to_line_table(output),
    }
    run = StreamRun(checkpoint, every_s)
    return [log_files.follow_log_files(spark, root, run, sinks[into], pattern)]


def ingest_logs(spark: SparkSession, lines: str, store: str) -> None:
    """Parse shipped log lines into structured events and write them to the log store."""
    logs.ingest_logs(read_input(spark, lines, "log_lines"), store, LOG_FORMATS)


def stream_logs(
    spark: SparkSession,
    topic: str,
    store: str,
    checkpoint: str,
    every_s: float | None = None,
) -> Streams:
    """Ingest log lines from a topic into the log store."""
    run = StreamRun(checkpoint, every_s)
    return [ingest_log_stream(spark, open_topic(topic), run, store, LOG_FORMATS)]


def index_logs(
    spark: SparkSession, store: str, field: Sequence[str] = SEARCHABLE_FIELDS
) -> None:
    """Create a token index on log store fields. Later runs keep the index up to date."""
    TokenIndex(open_log_store(spark, store, LOG_FORMATS).create()).declare(field)


def list_log_indices(spark: SparkSession, store: str, output: str) -> None:
    """Write the log store's indices and their event counts to a new directory as JSON."""
    list_indices(open_log_store(spark, store, LOG_FORMATS)).write.json(output)


def search_logs(
    spark: SparkSession,
    store: str,
    text: str,
    output: str,
    field: str = "raw_message",
    index: str | None = None,
    day: Sequence[date] = (),
) -> None:
    """Write stored events whose field contains any search term to a new directory as JSON.

    Specifying an index or days prunes all other days from the scan. Searches on an indexed field
    use the token index.
    """
    log_store = open_log_store(spark, store, LOG_FORMATS)
    logs.search_store(log_store, field, text, index, day).write.json(output)


def expire_logs(
    spark: SparkSession,
    store: str,
    prefix: str,
    date_format: str = INDEX_DATE_FORMAT,
    days: int = 30,
    now: datetime | None = None,
) -> None:
    """Remove log indices with the given prefix whose date suffix is past the retention period."""
    log_store = open_log_store(spark, store, LOG_FORMATS)
    logs.expire_logs(log_store, prefix, date_format, days, now or datetime.now(UTC))


def route_records(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    every_s: float | None = None,
) -> Streams:
    """Append tagged records from a topic to files partitioned by route and day."""
    run = StreamRun(checkpoint, every_s)
    return [route_to_slices(spark, open_topic(topic), run, ROUTES, output)]


def ingest_metrics(
    spark: SparkSession, readings: str, targets: str, namespace: str
) -> None:
    """Map MBean readings to metrics, attach scrape target labels and upsert into the sample store."""
    readings_df = read_input(spark, readings, "mbean_readings")
    targets_df = read_input(spark, targets, "scrape_targets")
    metrics.ingest_readings(
        readings_df, targets_df, Namespace(spark, namespace), BEAN_NAMINGS, SCRAPE_JOBS
    )


def refresh_dashboards(
    spark: SparkSession,
    samples: str,
    namespace: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Recompute the four service dashboards over a time range (default: the last five minutes)."""
    samples_df = read_input(spark, samples, "metric_samples")
    default_range = dashboards.default_time_range(end)
    time_range = TimeRange(start or default_range.start, default_range.end)
    dashboards.refresh_dashboards(
        samples_df, Namespace(spark, namespace), DASHBOARDS, time_range
    )


def list_outages(
    spark: SparkSession, samples: str, output: str, end: datetime | None = None
) -> None:
    """Write outage intervals for the apps on the four dashboards to a new directory as JSON."""
    find_outages(
        read_input(spark, samples, "metric_samples"), DASHBOARDS, end
    ).write.json(output)


def refresh_panels(
    spark: SparkSession,
    samples: str,
    namespace: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Recompute the fleet-wide panels over a time range (default: the last five minutes)."""
    store = dashboards.PanelStore(Namespace(spark, namespace), FLEET_PANELS)
    store.refresh(read_input(spark, samples, "metric_samples"), start, end)


def write_legends(
    spark: SparkSession,
    namespace: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Write each stored fleet series' latest, average and maximum value to a new directory as JSON."""
    store = dashboards.PanelStore(Namespace(spark, namespace), FLEET_PANELS)
    store.legends(TimeRange(start, end)).write.json(output)


def stream_rates(
    spark: SparkSession,
    topic: str,
    namespace: str,
    checkpoint: str,
    metric: str = CPU,
    every_s: float | None = None,
) -> Streams:
    """Maintain a counter's five-minute rates from a topic of samples."""
    run = StreamRun(checkpoint, every_s)
    tables = Namespace(spark, namespace)
    return [keep_rates(spark, open_topic(topic), run, tables, metric)]


def poll_scaling(
    spark: SparkSession,
    workloads: str,
    samples: str,
    namespace: str,
    at: datetime | None = None,
    workload_namespace: str | None = None,
) -> None:
    """Compute each workload's replica count at a given time and record the scaling decisions."""
    scaling.poll_autoscaler(
        read_input(spark, workloads, "workloads"),
        read_input(spark, samples, "metric_samples"),
        Namespace(spark, namespace),
        at or datetime.now(UTC),
        workload_namespace,
    )


def stream_scaling(
    spark: SparkSession,
    workloads: str,
    topic: str,
    namespace: str,
    checkpoint: str,
    every_s: float | None = None,
) -> Streams:
    """Record scaling decisions at 30-second intervals from a topic of samples."""
    workloads_df = read_input(spark, workloads, "workloads")
    autoscaler = StreamingAutoscaler(workloads_df, Namespace(spark, namespace))
    return [autoscaler.start(open_topic(topic), StreamRun(checkpoint, every_s))]


def _create_point_store(
    spark: SparkSession, namespace: str, rules: str
) -> points.PointStore:
    tables = Namespace(spark, namespace)
    return points.PointStore(
        tables, _RETENTION_RULE_SETS[rules], retention.ROLLUP_RULES
    )


def store_points(
    spark: SparkSession,
    source: str,
    namespace: str,
    rules: Literal["usual", "tiered"] = "usual",
    now: datetime | None = None,
) -> None:
    """Write data points for dot-separated metric paths to their time slots and expire old slots.

    Prints directories from earlier runs that are no longer used and can be purged.
    """
    store = _create_point_store(spark, namespace, rules)
    now = now or datetime.now(UTC)
    store.load(read_input(spark, source, "path_points"), now)
    for stale_dir in store.expire(now):
        print(stale_dir)


def fetch_graph(
    spark: SparkSession,
    namespace: str,
    pattern: str,
    start: datetime,
    output: str,
    rules: Literal["usual", "tiered"] = "usual",
    end: datetime | None = None,
    now: datetime | None = None,
) -> None:
    """Write aggregated time slots for metric paths matching a pattern to a new directory as JSON."""
    now = now or datetime.now(UTC)
    _create_point_store(spark, namespace, rules).fetch(
        pattern, start, end or now, now
    ).write.json(output)


def sum_requests(
    spark: SparkSession,
    topic: str,
    namespace: str,
    checkpoint: str,
    every_s: float | None = None,
) -> Streams:
    """Sum a topic's request data points per environment in ten-second buckets."""
    run = StreamRun(checkpoint, every_s)
    tables = Namespace(spark, namespace)
    return [
        keep_bucket_sums(
            spark, open_topic(topic), run, tables, retention.REQUEST_SUM_RULE
        )
    ]


def digest_vehicles(
    spark: SparkSession,
    topic: str,
    namespace: str,
    checkpoint: str,
    every_s: float | None = None,
) -> Streams:
    """Ingest vehicle reports from a topic into the per-vehicle and per-tile tables."""
    run = StreamRun(checkpoint, every_s)
    return [digest_reports(spark, open_topic(topic), run, Namespace(spark, namespace))]


def cluster_vehicles(spark: SparkSession, reports: str, namespace: str) -> None:
    """Cluster vehicles by proximity for each minute and store the clusters."""
    reports_df = read_input(spark, reports, "vehicle_reports")
    vehicles.store_clusters(reports_df, Namespace(spark, namespace))


def load_routes(spark: SparkSession, stops: str, names: str, namespace: str) -> None:
    """Upsert routes and their stops into keyed tables."""
    route_dfs = read_input(spark, stops, "route_stops"), read_input(
        spark, names, "route_infos"
    )
    vehicles.load_routes(*route_dfs, Namespace(spark, namespace))


def store_spans(
    spark: SparkSession, spans: str, namespace: str, buckets: int | None = None
) -> None:
    """Load spans into the span store for trace search and daily service dependency links.

    The first load fixes the bucket count, which also sets the number of tasks that read the store.
    """
    store = traces.SpanStore(Namespace(spark, namespace), buckets)
    store.load(read_input(spark, spans, "trace_spans"))


def link_stored_days(
    spark: SparkSession, namespace: str, day: Sequence[date] = ()
) -> None:
    """Rebuild service dependency links from the span store for the given days (default: all)."""
    store = traces.SpanStore(Namespace(spark, namespace))
    for span_day in day or store.days():
        store.link_day(span_day)


def search_traces(
    spark: SparkSession,
    namespace: str,
    output: str,
    service: str | None = None,
    operation: str | None = None,
    min_duration_us: int | None = None,
    failed: bool = False,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Write stored traces containing a span that matches all filters to a new directory as JSON."""
    span_filter = SpanFilter(
        service, operation, min_duration_us, failed or None, TimeRange(start, end)
    )
    traces.SpanStore(Namespace(spark, namespace)).search(span_filter).write.json(output)


def fetch_traces(
    spark: SparkSession, namespace: str, output: str, trace: Sequence[int] = ()
) -> None:
    """Write the stored traces with the given IDs to a new directory as JSON."""
    traces.SpanStore(Namespace(spark, namespace)).fetch(list(trace)).write.json(output)


def link_services(
    spark: SparkSession, spans: str, namespace: str, day: date | None = None
) -> None:
    """Rebuild service dependency links from a span table for one day (default: all days)."""
    traces.store_service_links(
        read_input(spark, spans, "trace_spans"), Namespace(spark, namespace), day
    )


def publish_records(
    spark: SparkSession,
    source: str,
    schema: str,
    topic: str,
    checkpoint: str,
    every_s: float | None = None,
) -> Streams:
    """Publish rows from a Parquet directory to a topic as JSON messages."""
    records_df = FolderTopic(source).records(spark, schema)
    return [
        messages.publish_records(
            records_df, open_topic(topic), StreamRun(checkpoint, every_s)
        )
    ]


def decode_topic(
    spark: SparkSession,
    topic: str,
    schema: str,
    output: str,
    checkpoint: str,
    every_s: float | None = None,
) -> Streams:
    """Parse a topic's JSON messages with the given schema and append them to a Parquet directory."""
    run = StreamRun(checkpoint, every_s)
    return [messages.decode_topic(spark, open_topic(topic), run, schema, output)]


def show(
    spark: SparkSession,
    table: str,
    order: Sequence[str],
    rows: int = 10,
    form: Literal["text", "json"] = "text",
) -> None:
    """Print the first rows of a Parquet table, sorted by the given columns."""
    preview_df = preview(spark.read.parquet(table), order, rows, [form]).drop("row")
    for _, line in sorted(preview_df.collect()):
        print(line)


COMMANDS = (
    publish_posts,
    watch_posts,
    archive_posts,
    count_to_table,
    count_to_folders,
    poll_folders,
    popularity,
    rank_live,
    run_trends,
    ingest_logs,
    ingest_log_files,
    follow_log_files,
    stream_logs,
    index_logs,
    list_log_indices,
    search_logs,
    expire_logs,
    route_records,
    ingest_metrics,
    refresh_dashboards,
    list_outages,
    refresh_panels,
    write_legends,
    stream_rates,
    poll_scaling,
    stream_scaling,
    store_points,
    fetch_graph,
    sum_requests,
    digest_vehicles,
    cluster_vehicles,
    load_routes,
    store_spans,
    link_stored_days,
    search_traces,
    fetch_traces,
    link_services,
    publish_records,
    decode_topic,
    show,
)
