"""Tests that memory-intensive jobs write with small partitions. All test data is synthetic."""

from functools import partial

import pytest

from signalyard.jobs import dashboards
from signalyard.jobs.dashboards import PanelStore
from signalyard.presets.fleet_panels import FLEET_PANELS
from signalyard.presets.log_formats import get_formats_by_name
from signalyard.sources.keyed import KeyedTable
from signalyard.streaming.logs import ingest_log_stream
from signalyard.streaming.rates import keep_rates
from signalyard.streaming.scaling import StreamingAutoscaler
from tests.support import timestamp_at, executed_plan, create_df, collect_sorted_rows

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
LOG_LINES = [("zk-0", "f", 0, "zookeeper", timestamp_at(0), "INFO a")]
CPU_METRIC = "container_cpu_usage_seconds_total"
CONTAINER_LABELS = {"namespace": "n", "pod_name": "web-0", "container_name": "web"}
SAMPLES = [
    (CPU_METRIC, CONTAINER_LABELS, timestamp_at(second), float(second))
    for second in (0, 30, 60)
]
CPU_PANEL = {"cpu": FLEET_PANELS["panel_cpu_by_pod"]}


@pytest.fixture
def task_sizes(spark, monkeypatch):
    """Record the advisory partition size of each keyed table's latest write, by table name."""
    sizes = {}
    original_write = KeyedTable._write
    original_size = spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None)

    def write_and_record(table, df, *args, **kwargs):
        sizes[table.path.rpartition("/")[2]] = df.sparkSession.conf.get(
            ADVISORY_PARTITION_SIZE_KEY, None
        )
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "_write", write_and_record)
    yield sizes
    assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) == original_size


def test_default_range_refresh_uses_small_partitions(spark, namespace, task_sizes):
    PanelStore(namespace, CPU_PANEL).refresh(
        create_df(spark, SAMPLES, "metric_samples"), end=timestamp_at(60)
    )
    assert task_sizes["fleet_lines"] == "16m"


def test_full_history_refresh_uses_small_partitions_and_populates_legends(
    spark, namespace, task_sizes
):
    store = PanelStore(namespace, CPU_PANEL)
    store.refresh(
        create_df(spark, SAMPLES, "metric_samples"), timestamp_at(0), timestamp_at(3600)
    )
    assert task_sizes["fleet_lines"] == "16m"
    assert collect_sorted_rows(store.legends(), "instants", "last_t") == [
        (31, timestamp_at(330))
    ]


def test_rates_micro_batch_uses_small_partitions(spark, namespace, feed, task_sizes):
    feed(
        partial(keep_rates, spark, namespace=namespace, metric=CPU_METRIC),
        "metric_samples",
        SAMPLES,
    )
    assert task_sizes == {"counter_samples": "16m", "rates": "16m"}


def test_autoscaler_micro_batch_uses_small_partitions(
    spark, namespace, feed, task_sizes
):
    annotations = {"autoscale/up": f'{CPU_METRIC}{{namespace="n"}} > 1'}
    workloads_df = create_df(
        spark, [(1, "n", "Deployment", "web", 1, annotations)], "workloads"
    )
    feed(StreamingAutoscaler(workloads_df, namespace).start, "metric_samples", SAMPLES)
    assert task_sizes["decisions"] == "16m"


def test_log_micro_batch_uses_small_partitions(spark, tmp_path, feed, task_sizes):
    formats = get_formats_by_name("zookeeper")
    job = partial(
        ingest_log_stream, spark, store_path=f"{tmp_path}/logs", formats=formats
    )
    feed(job, "log_lines", LOG_LINES)
    assert task_sizes["logs"] == "16m"


def test_refresh_shuffle_partitions_scale_with_sample_count_not_cores(
    spark, namespace, monkeypatch
):
    sample_count = 9 * spark.sparkContext.defaultParallelism
    partition_counts = []
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(dashboards, "SAMPLES_PER_TASK", 1)
    monkeypatch.setattr(
        dashboards,
        "_replace_range",
        lambda *_: partition_counts.append(spark.conf.get(conf_key)),
    )
    samples = [
        (CPU_METRIC, CONTAINER_LABELS, timestamp_at(second), 1.0)
        for second in range(sample_count)
    ]
    PanelStore(namespace, CPU_PANEL).refresh(
        create_df(spark, samples, "metric_samples"),
        timestamp_at(0),
        timestamp_at(sample_count),
    )
    assert partition_counts == [str(sample_count)]


def test_zero_fill_does_not_broadcast_timestamps(spark, namespace):
    schema = "panel string, line string, t timestamp, value double"
    lines_df = create_df(spark, [("up", "web", timestamp_at(10), 2.0)], schema)
    filled_df = PanelStore(namespace, {})._with_zeros(
        "up", lines_df, dashboards.default_time_range(timestamp_at(20))
    )
    assert "Broadcast" not in executed_plan(filled_df)
    assert collect_sorted_rows(filled_df, "t", "value") == [
        (timestamp_at(10), 2.0),
        (timestamp_at(20), 0.0),
    ]
