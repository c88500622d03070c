"""Queries over ``metric_samples``, ``mbean_readings`` and ``scrape_targets``."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalyard.functions.labels import label, label_columns, label_key, public_labels
from signalyard.functions.times import DAY_S
from signalyard.jobs.dashboards import PanelStore, refresh_dashboards
from signalyard.jobs.metrics import ingest_readings
from signalyard.operators import panels
from signalyard.operators.beans import BeanNaming, map_readings_to_metrics
from signalyard.operators.dashboards import distinct_variable_entries
from signalyard.operators.ordered import latest_time, time_span
from signalyard.operators.outages import find_outages
from signalyard.operators.rates import counter_rates
from signalyard.operators.relabel import ADDRESS, relabel_targets
from signalyard.operators.series import (
    Matcher,
    aggregate_vector,
    as_named_series,
    as_series,
    deduplicate_samples,
    divide_vectors,
    coalesce_vectors,
    instant_values,
    select_samples,
)
from signalyard.operators.series_reports import (
    label_cardinality,
    linear_forecast,
    summarize_series,
)
from signalyard.presets import bean_rules, fleet_panels, metrics
from signalyard.presets.dashboards import DASHBOARDS, MENUS
from signalyard.presets.scrape_jobs import (
    METRICS_PATH,
    PROBE_TARGET,
    SCHEME,
    SCRAPE_JOBS,
)
from signalyard.scratch import scratch_path
from signalyard.sources.inputs import read_table
from signalyard.sources.keyed import Namespace
from signalyard.streaming.rates import RATES, keep_rates
from signalyard.streaming.replay import replay

MINUTE_S = 60
UNZONED_SERVICE_PODS = (
    Matcher("zone", "=", ""),
    fleet_panels.PRIMARY_EXPORTER_MATCHER,
    Matcher("pod", "=~", "(kafka|zk|worker)-.*"),
)
TOPIC_BYTES_BEAN = (
    "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=_%><>Count"
)


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _read_metric(
    spark: SparkSession, data_dir: str, metric: str, *matchers: Matcher
) -> DataFrame:
    return select_samples(_read_samples(spark, data_dir), metric, *matchers)


def _resample_by_minute(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return instant_values(
        as_named_series(_read_metric(spark, data_dir, metric)), MINUTE_S
    )


def _map_readings_to_metrics(
    spark: SparkSession, data_dir: str, naming: BeanNaming
) -> DataFrame:
    samples = map_readings_to_metrics(
        read_table(spark, data_dir, "mbean_readings"), [naming]
    )
    return samples.select("reading_id", "metric", "label_key", "ts", "value")


def _relabel_job_targets(
    spark: SparkSession, data_dir: str, jobs: list[str], *extra_columns: Column
) -> DataFrame:
    targets = read_table(spark, data_dir, "scrape_targets")
    labels = col("labels")
    return relabel_targets(targets, {job: SCRAPE_JOBS[job] for job in jobs}).select(
        "target_id",
        labels[ADDRESS].alias("address"),
        labels[SCHEME].alias("scheme"),
        labels[METRICS_PATH].alias("metrics_path"),
        label_key(public_labels(labels)).alias("label_key"),
        *extra_columns,
    )


def mbean_series_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Kafka MBean readings to labelled series."""
    return _map_readings_to_metrics(spark, data_dir, bean_rules.KAFKA)


def mbean_series_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Spark MBean readings to labelled series."""
    return _map_readings_to_metrics(spark, data_dir, bean_rules.SPARK)


def mbean_series_coordinator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ZooKeeper MBean readings to labelled series."""
    return _map_readings_to_metrics(spark, data_dir, bean_rules.ZOOKEEPER)


def mbean_series_datastore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Cassandra MBean readings to series, deriving label names from the MBeans."""
    return _map_readings_to_metrics(spark, data_dir, bean_rules.CASSANDRA)


def relabel_pod_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered pods to scrape, with their address and labels after relabelling."""
    return _relabel_job_targets(spark, data_dir, ["kubernetes-pods"])


def relabel_endpoint_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered service endpoints to scrape, with their scheme, address and labels."""
    return _relabel_job_targets(spark, data_dir, ["kubernetes-service-endpoints"])


def relabel_probe_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route probe-annotated services to the blackbox exporter, with their address as its target."""
    probe_target = col("labels")[PROBE_TARGET].alias("probe_target")
    return _relabel_job_targets(spark, data_dir, ["kubernetes-services"], probe_target)


def relabel_cluster_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the cluster-level scrape targets: API servers, nodes and cAdvisor."""
    jobs = ["kubernetes-apiservers", "kubernetes-nodes", "kubernetes-cadvisor"]
    return _relabel_job_targets(spark, data_dir, jobs, col("job"))


def metric_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the MBean readings of all components and return the stored samples."""
    readings = read_table(spark, data_dir, "mbean_readings")
    targets = read_table(spark, data_dir, "scrape_targets")
    store = Namespace(spark, scratch_path(spark, "metrics"))
    sample_table = ingest_readings(
        readings, targets, store, bean_rules.BEAN_NAMINGS, SCRAPE_JOBS
    )
    return sample_table.scan().drop("labels")


def topic_traffic_from_mbeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw MBean readings and compute the panel of bytes received per broker pod."""
    readings = read_table(spark, data_dir, "mbean_readings")
    topic_readings = readings.filter(col("bean").like(TOPIC_BYTES_BEAN))
    targets = read_table(spark, data_dir, "scrape_targets")
    scrape_jobs = {"kubernetes-pods": SCRAPE_JOBS["kubernetes-pods"]}
    store = Namespace(spark, scratch_path(spark, "metrics"))
    sample_table = ingest_readings(
        topic_readings, targets, store, [bean_rules.KAFKA], scrape_jobs
    )
    group_columns = label_columns(
        namespace="kubernetes_namespace", pod="kubernetes_pod_name"
    )
    series = panels.grouped_series(
        sample_table.scan(), group_columns, target_id=col("target_id")
    )
    vector = instant_values(series, panels.PANEL_STEP_S)
    return (
        aggregate_vector(vector, list(group_columns))
        .withColumnRenamed("total", "bytes_in")
        .drop("mean")
    )


def series_select(
    spark: SparkSession,
    data_dir: str,
    metric: str = metrics.READY,
    matchers: Sequence[Matcher] = UNZONED_SERVICE_PODS,
) -> DataFrame:
    """Return the deduplicated samples of ``metric`` whose labels satisfy ``matchers``."""
    series = as_named_series(_read_metric(spark, data_dir, metric, *matchers))
    return deduplicate_samples(series).select("label_key", "ts", "value")


def series_instant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to one-minute steps, forward-filling for at most five minutes."""
    vector = instant_values(as_named_series(_read_samples(spark, data_dir)), MINUTE_S)
    return vector.select("metric", "label_key", "t", "sample_ts", "value")


def series_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's per-minute count, sum and mean by namespace, plus its overall sum."""
    series = as_series(_read_samples(spark, data_dir), namespace=label("namespace"))
    totals = aggregate_vector(instant_values(series, MINUTE_S), ["metric", "namespace"])
    return totals.withColumn(
        "metric_total", F.sum("total").over(Window.partitionBy("metric", "t"))
    )


def series_ratio_threshold(
    spark: SparkSession, data_dir: str, percent: float = 80
) -> DataFrame:
    """Return the containers using more than ``percent`` of their memory limit at each minute."""
    usage = _resample_by_minute(spark, data_dir, metrics.MEMORY)
    ratios = divide_vectors(
        usage, _resample_by_minute(spark, data_dir, metrics.MEMORY_LIMIT)
    ).select(
        "label_key",
        "t",
        col("dividend").alias("usage_bytes"),
        col("divisor").alias("limit_bytes"),
        (col("value") * 100).alias("percent"),
    )
    return ratios.filter(col("percent") > percent)


def series_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's memory limit per minute, falling back to usage if it has no limit."""
    limits = _resample_by_minute(spark, data_dir, metrics.MEMORY_LIMIT).filter(
        "value > 0"
    )
    limit_or_usage = coalesce_vectors(
        limits, _resample_by_minute(spark, data_dir, metrics.MEMORY)
    )
    return limit_or_usage.select("label_key", "t", "metric", "value")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reset-adjusted per-second counter rates over a five-minute window at each minute."""
    counters = _read_samples(spark, data_dir).filter(col("metric").endswith("_total"))
    rates = counter_rates(as_named_series(counters), MINUTE_S).filter("samples > 1")
    return rates.select("metric", "label_key", "t", "samples", "increase", "rate")


def stream_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the samples as a stream in arrival order and return the stored CPU rates."""
    namespace = Namespace(spark, scratch_path(spark, "metrics"))
    job = partial(keep_rates, spark, namespace=namespace, metric=metrics.CPU)
    replay(_read_samples(spark, data_dir), col("_metadata.row_index"), job)
    return namespace.table("rates", RATES).scan().select("label_key", "t", "rate")


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' current, average and maximum value, as shown in a panel legend."""
    samples = _read_samples(spark, data_dir)
    latest_ts = latest_time(samples, "ts")
    return summarize_series(
        as_named_series(samples), panels.PANEL_STEP_S, latest_ts
    ).select(
        "metric",
        "label_key",
        "instants",
        "last_t",
        "current_value",
        "avg_value",
        "max_value",
    )


def disk_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each container's disk usage and forecast it one day ahead."""
    series = as_named_series(_read_metric(spark, data_dir, metrics.FILE_SYSTEM))
    return linear_forecast(series, DAY_S).select(
        "label_key",
        "samples",
        "last_ts",
        col("slope").alias("bytes_per_s"),
        col("forecast").alias("forecast_bytes"),
    )


def label_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct values and series per metric and label to find high-cardinality labels."""
    return label_cardinality(_read_samples(spark, data_dir))


def dashboard_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the namespace, app and release dashboard variables."""
    return distinct_variable_entries(_read_samples(spark, data_dir), MENUS)


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four dashboards for every variable value and return the stored panel data."""
    namespace = Namespace(spark, scratch_path(spark, "dashboards"))
    return refresh_dashboards(
        _read_samples(spark, data_dir), namespace, DASHBOARDS
    ).scan()


def dashboard_range_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all panels up to the second-to-last step, then refresh the last five minutes."""
    samples = _read_samples(spark, data_dir)
    store = PanelStore(
        Namespace(spark, scratch_path(spark, "panels")), fleet_panels.FLEET_PANELS
    )
    time_range = time_span(samples, "ts")
    store.refresh(
        samples,
        time_range.start,
        time_range.end - timedelta(seconds=panels.PANEL_STEP_S),
    )
    store.refresh(samples, end=time_range.end)
    return store.read()


def dashboard_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period when an app on the four dashboards is DOWN, up to the latest sample."""
    return find_outages(_read_samples(spark, data_dir), DASHBOARDS)


def dashboard_legends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels and return each stored series' current, average and maximum value."""
    samples = _read_samples(spark, data_dir)
    store = PanelStore(
        Namespace(spark, scratch_path(spark, "panels")), fleet_panels.FLEET_PANELS
    )
    time_range = time_span(samples, "ts")
    store.refresh(samples, time_range.start, time_range.end)
    return store.legends()


def panel_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's ready container count and UP/DOWN status over time."""
    return fleet_panels.compute_availability(_read_samples(spark, data_dir))


def panel_running_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's running containers over time, excluding secondary exporter duplicates."""
    return fleet_panels.running_containers(_read_samples(spark, data_dir))


def panel_memory_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's total container memory usage over time."""
    return fleet_panels.memory_total(_read_samples(spark, data_dir))


def panel_cpu_by_pod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboards' CPU usage metric per pod and container over time."""
    return fleet_panels.cpu_by_pod(_read_samples(spark, data_dir))


def panel_cpu_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-pod CPU usage metric for each app over time."""
    return fleet_panels.cpu_total(_read_samples(spark, data_dir))


def panel_container_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory and file system usage of each container series over time."""
    return fleet_panels.container_usage(_read_samples(spark, data_dir))


def panel_request_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean Cassandra request timeouts per pod and request type over time."""
    return fleet_panels.request_timeouts(_read_samples(spark, data_dir))


def panel_topic_bytes_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes received by each broker pod over time, summed across topics."""
    return fleet_panels.topic_bytes_in(_read_samples(spark, data_dir))


def panel_alive_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of alive workers per Spark master over time."""
    return fleet_panels.alive_workers(_read_samples(spark, data_dir))
