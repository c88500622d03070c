"""Tests for the preset rules on literal inputs with hand-computed expected results."""

import pytest
from pyspark.sql.functions import array, col, concat_ws, lit

from signalyard.functions.geo import Box
from signalyard.functions.labels import label, label_key
from signalyard.functions.times import timestamp_literal
from signalyard.operators.beans import map_readings_to_metrics
from signalyard.operators.log_formats import parse_events
from signalyard.operators.points import roll_up
from signalyard.operators.relabel import ADDRESS, relabel_targets
from signalyard.operators.routing import route_records
from signalyard.operators.scaling import compute_scaling_decisions, replica_bounds
from signalyard.operators.series import (
    as_named_series,
    coalesce_vectors,
    instant_vector,
)
from signalyard.plans.metrics.queries import metric_ingest_job
from signalyard.presets.bean_rules import BEAN_NAMINGS
from signalyard.presets.log_formats import LOG_FORMATS
from signalyard.presets.retention import ROLLUP_RULES
from signalyard.presets.routes import ROUTES
from signalyard.presets.scrape_jobs import SCRAPE_JOBS
from tests.support import timestamp_at, create_df, collect_sorted_rows

LOG_TIMESTAMP = "2024-01-01 00:00:07,179"
LOG_LINES = [
    (
        "kafka-connector",
        f"[{LOG_TIMESTAMP}] INFO ready",
        {"log_level": "INFO", "message_time": LOG_TIMESTAMP},
    ),
    ("redis", "1:M 01 Jan 00:00:07 * ready", {"message_time": None}),
    (
        "zookeeper",
        f"{LOG_TIMESTAMP} [myid:1] - ERROR [main:Peer@12] - ready",
        {"myid": "1", "log_level": "ERROR"},
    ),
    (
        "grafana",
        't=2024-01-01T00:00:07+0000 lvl=info msg="ready"',
        {"log_level": "info"},
    ),
    (
        "prometheus",
        'time="2024-01-01T00:00:07Z" level=info msg="ready"',
        {"log_level": "info"},
    ),
    (
        "kafka",
        f"[{LOG_TIMESTAMP}] INFO [Broker 1]: ready (kafka.Server)",
        {"source": "Broker 1", "class": "kafka.Server"},
    ),
    (
        "zeppelin",
        f"INFO [{LOG_TIMESTAMP}] ({{main}} Server.java) - ready",
        {"thread": "main"},
    ),
    ("spark", f"[INFO] {LOG_TIMESTAMP} ready", {"trace_level": "INFO"}),
    ("spark", "junk", {"parsed": False, "message": "junk"}),
    ("cassandra", f"INFO  [main] {LOG_TIMESTAMP} ready", {"thread": "main"}),
    ("mariadb", "240101 0:00:07 ready", {"log_date": "240101"}),
    ("mariadb", "[Note] ready", {"severity": "Note"}),
    (
        "mongodb",
        "2024-01-01T00:00:07.179+0000 I NETWORK  [conn1] ready",
        {"component": "NETWORK", "context": "conn1"},
    ),
    (
        "fission",
        '{"log": "ready", "stream": "stdout", "time": "2024-01-01T00:00:07Z"}',
        {"stream": "stdout"},
    ),
    ("vernemq", "2024-01-01 00:00:07.179 [info] ready", {"log_level": "info"}),
    (
        "rabbitmq",
        "=INFO REPORT==== 1-Jan-2024::00:00:07 ===\nready",
        {"message": "\nready"},
    ),
    ("other", "anything", {"message": "anything"}),
]

# One broker MBean per rule not shadowed by an earlier rule, then MBeans that demonstrate the shadowing.
BROKER_BEANS = {
    "cluster<type=P, name=Under, topic=t, partition=0><>Value": "cluster_p_under partition=0,topic=t",
    "log<type=Log, name=Size, topic=t, partition=0><>Value": "log_size partition=0,topic=t",
    "controller<type=Stats, name=Active><>Count": "controller_stats_active ",
    "network<type=Channel, name=QueueSize><>Value": "network_channel_queuesize ",
    "network<type=R, name=RequestsPerSec, request=Fetch><>Count": "network_r_requests_total request=Fetch",
    "network<type=P, name=Idle, networkProcessor=2><>Count": "network_p_idle request=2",
    "network<type=R, name=TotalTimeMs, request=Fetch><>Count": "network_r_totaltimems request=Fetch",
    "network<type=S, name=Opened><>Count": "network_s_opened ",
    "server<type=B, name=BytesInPerSec, topic=t1><>Count": "server_b_bytesin_total topic=t1",
    "server<type=B, name=BytesInPerSec><>Count": "server_b_bytesin_total ",
    "server<type=F, name=Lag, clientId=c, topic=t, partition=><>Value": "server_f_lag clientId=c,topic=t",
    "server<type=F, name=Lag, topic=t, partition=3><>Count": "server_f_lag partition=3,topic=t",
    "server<type=F, name=Lag, topic=t><>Value": "server_f_lag topic=t",
    "server<type=F, name=N, clientId=c, brokerHost=h, brokerPort=9><>Count": "server_f_n broker=h:9,clientId=c",
    "server<type=F, name=MaxLag, clientId=c><>Value": "server_f_maxlag clientId=c",
    "server<type=Replica-Manager, name=Leaders><>Value": "server_replica_manager_leaders ",
    "log<type=C, name=FlushesPerSecond><>Count": "log_c_flushes_total ",
    "log<type=C, name=FlushesPerSec, topic=t><>Count": "log_c_flushes_total topic=t",
    "log<type=C, name=Dirty><>Value": "log_c_dirty_value ",
    "log<type=C, name=InPerSec, topic=t, partition=1><>Count": "log_c_in_total topic=t, partition=1",
    "log<type=C, name=Dirty><>Mean": None,
}
POD_LABEL_PREFIX = "__meta_kubernetes_pod_"
SCRAPED_POD_LABELS = {
    ADDRESS: "10.0.0.1:8080",
    f"{POD_LABEL_PREFIX}annotation_prometheus_io_scrape": "true",
}


def test_parses_sample_line_for_every_log_format(spark):
    rows = [(index, name, line) for index, (name, line, _) in enumerate(LOG_LINES)]
    events_df = parse_events(
        create_df(spark, rows, "number int, log_host string, message string"),
        LOG_FORMATS,
    )
    for event, (_, _, fields) in zip(
        sorted(events_df.collect()), LOG_LINES, strict=True
    ):
        expected = {"message": "ready", "parsed": True} | fields
        assert {name: event[name] for name in expected} == expected


def test_maps_mbeans_to_metric_names_and_labels(spark):
    expected_by_bean = {
        ("kafka", f"kafka.{bean}"): name and f"kafka_{name}"
        for bean, name in BROKER_BEANS.items()
    }
    timeouts_bean = "org.apache.cassandra.metrics<type=ClientRequest, scope=Read, name=Timeouts><>Count"
    expected_by_bean["cassandra", timeouts_bean] = (
        "cassandra_clientrequest_timeouts clientrequest=Read"
    )
    expected_by_bean["spark", "metrics<name=master.aliveWorkers><>Value"] = (
        "spark_master_aliveWorkers "
    )
    rows = [
        (reading_id, 1, *bean, timestamp_at(0), 1.0)
        for reading_id, bean in enumerate(expected_by_bean)
    ]
    metrics_df = map_readings_to_metrics(
        create_df(spark, rows, "mbean_readings"), BEAN_NAMINGS
    )
    actual = collect_sorted_rows(
        metrics_df.select("reading_id", concat_ws(" ", "metric", label_key("labels")))
    )
    assert actual == [
        (reading_id, name)
        for reading_id, name in enumerate(expected_by_bean.values())
        if name
    ]


def test_port_annotation_overrides_pod_port(spark):
    labels_with_port = SCRAPED_POD_LABELS | {
        f"{POD_LABEL_PREFIX}annotation_prometheus_io_port": "9102"
    }
    rows = [
        (n, "kubernetes-pods", labels)
        for n, labels in enumerate([labels_with_port, SCRAPED_POD_LABELS, {}])
    ]
    targets_df = relabel_targets(create_df(spark, rows, "scrape_targets"), SCRAPE_JOBS)
    actual = collect_sorted_rows(targets_df.select("target_id", label(ADDRESS)))
    assert actual == [(0, "10.0.0.1:9102"), (1, "10.0.0.1:8080")]


def test_metric_ingest_job_converts_mbean_readings_to_labelled_samples(spark, tmp_path):
    bean = "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=t1><>Count"
    pod_labels = {
        f"{POD_LABEL_PREFIX}name": "kafka-0",
        f"{POD_LABEL_PREFIX}label_app": "kafka",
        "__meta_kubernetes_namespace": "prod",
    }
    rows_by_table = {
        "mbean_readings": [
            (n, n // 2, "kafka", bean, timestamp_at(0), 5.0 + n) for n in range(4)
        ],
        "scrape_targets": [
            (0, "kubernetes-pods", SCRAPED_POD_LABELS | pod_labels),
            (1, "kubernetes-pods", pod_labels),
        ],
    }
    for name, rows in rows_by_table.items():
        create_df(spark, rows, name).write.parquet(f"{tmp_path}/{name}.parquet")
    expected_labels = "app=kafka,instance=10.0.0.1:8080,kubernetes_namespace=prod,kubernetes_pod_name=kafka-0,topic=t1"
    stored_rows = collect_sorted_rows(
        metric_ingest_job(spark, str(tmp_path)), "metric", "label_key", "ts", "value"
    )
    assert stored_rows == [
        (
            "kafka_server_brokertopicmetrics_bytesin_total",
            expected_labels,
            timestamp_at(0),
            6.0,
        )
    ]


def test_bounding_box_includes_boundary_points(spark):
    points_df = create_df(
        spark,
        [(-73.5, 40.5), (-74.0, 40.0), (-72.0, 40.5), (None, 40.5)],
        "x double, y double",
    )
    inside_df = points_df.filter(Box(-74, 40, -73, 41).contains(col("x"), col("y")))
    assert collect_sorted_rows(inside_df) == [(-74, 40), (-73.5, 40.5)]


def test_routes_match_whole_tag_segments(spark):
    rows = [
        (1, tag, timestamp_at(0), timestamp_at(0), None)
        for tag in ("docker", "docker.web.1", "dockerd")
    ]
    routed_df = route_records(create_df(spark, rows, "tagged_records"), ROUTES)
    assert [route for _, route in collect_sorted_rows(routed_df, "tag", "route")] == [
        "docker",
        "docker",
        "data",
    ]


def test_coalesce_vectors_prefers_first_vector(spark):
    def create_vector_df(metric: str, **values_by_pod: float):
        rows = [
            (metric, {"pod": pod}, timestamp_at(0), value)
            for pod, value in values_by_pod.items()
        ]
        return instant_vector(
            as_named_series(create_df(spark, rows, "metric_samples")),
            timestamp_literal(timestamp_at(0)),
        )

    combined_df = coalesce_vectors(
        create_vector_df("left", a=1.0), create_vector_df("right", a=9.0, b=2.0)
    )
    assert collect_sorted_rows(combined_df, "label_key", "value") == [
        ("pod=a", 1),
        ("pod=b", 2),
    ]


def test_rollup_selects_aggregation_by_suffix_and_requires_minimum_slots(spark):
    values_by_path = dict.fromkeys(
        ["x.load", "x.min", "x.max", "x.count"], (1.0, 2.0, 6.0)
    ) | {"y.load": (1.0, 2.0)}
    rows = [
        (path, 10, timestamp_at(10 * n), value)
        for path, values in values_by_path.items()
        for n, value in enumerate(values)
    ]
    slots_df = create_df(
        spark, rows, "path string, step_s int, slot timestamp, value double"
    )
    minute_rollups = collect_sorted_rows(
        roll_up(slots_df, lit(60), ROLLUP_RULES), "path", "value"
    )
    assert minute_rollups == [("x.count", 6), ("x.load", 3), ("x.max", 6), ("x.min", 1)]


@pytest.mark.parametrize(
    ("bounds", "replicas", "firing", "expected"),
    [
        ({"minReplicas": "1", "maxReplicas": "3"}, 2, ["up", "down"], [3, 2]),
        ({}, 50, ["up"], [51, 52]),
        ({"maxReplicas": "many"}, 1, ["down"], [0, 0]),
    ],
)
def test_autoscaler_adjusts_replicas_within_bounds_over_two_polls(
    spark, bounds, replicas, firing, expected
):
    annotations = {f"autoscale/{name}": value for name, value in bounds.items()}
    policies_df = replica_bounds(
        create_df(
            spark, [(1, "n", "Deployment", "w", replicas, annotations)], "workloads"
        )
    )
    rows = [
        (1, direction, timestamp_at(offset_s))
        for direction in firing
        for offset_s in (0, 30)
    ]
    firings_df = create_df(
        spark, rows, "workload_id bigint, direction string, t timestamp"
    )
    decisions_df = compute_scaling_decisions(
        policies_df,
        firings_df,
        array(timestamp_literal(timestamp_at(0)), timestamp_literal(timestamp_at(30))),
    )
    assert [
        replicas_after
        for _, replicas_after in collect_sorted_rows(
            decisions_df, "t", "replicas_after"
        )
    ] == expected
