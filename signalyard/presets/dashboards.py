"""Definitions of the four service dashboards (31 panels in total) and their template variables."""

from dataclasses import replace

from signalyard.operators.dashboards import Dashboard, DashboardVariable, Panel
from signalyard.operators.series import Matcher
from signalyard.presets import metrics


def _build_service_menu(name: str, label: str, app_pattern: str) -> DashboardVariable:
    app_matcher = Matcher("app", "=~", app_pattern)
    return DashboardVariable(
        name, label, metrics.JVM_INFO, (app_matcher,), "kubernetes_namespace"
    )


def _build_container_panels(*containers: str) -> tuple[Panel, ...]:
    """Build the seven panels common to all dashboards. Readiness uses only the first container."""
    ready = Panel(
        "Availability",
        metrics.READY,
        "ready",
        namespace_label="namespace",
        pod_label="pod",
        container_label="container",
        containers=containers[:1],
    )
    memory = Panel(
        "Total memory usage",
        metrics.MEMORY,
        "sum",
        namespace_label="namespace",
        pod_label="pod_name",
        container_label="container_name",
        containers=containers,
    )
    cpu = replace(memory, title="Total CPU usage", metric=metrics.CPU, combine="cpu")
    primary_exporter_matcher = Matcher("release", "!=", metrics.DUPLICATE_RELEASE)
    return (
        replace(ready, default_zero=True),
        replace(
            ready, title="Running containers", matchers=(primary_exporter_matcher,)
        ),
        memory,
        cpu,
        replace(cpu, title="CPU usage", lines_by=("pod_name",)),
        replace(memory, title="Memory usage", lines_by=None),
        replace(
            memory, title="File system usage", metric=metrics.FILE_SYSTEM, lines_by=None
        ),
    )


_REQUEST_TIMEOUTS_PANEL = Panel(
    "Request timeouts",
    metrics.REQUEST_TIMEOUTS,
    "mean",
    namespace_label="kubernetes_namespace",
    selection_label="app",
    lines_by=("kubernetes_pod_name", "clientrequest"),
)
_TOPIC_BYTES_IN_PANEL = Panel(
    "Topic bytes in",
    metrics.TOPIC_BYTES_IN,
    "sum",
    namespace_label="kubernetes_namespace",
    pod_label="kubernetes_pod_name",
    matchers=(Matcher("topic", "!=", ""),),
    lines_by=("kubernetes_pod_name",),
)
_ALIVE_WORKERS_PANEL = Panel(
    "Alive workers",
    metrics.ALIVE_WORKERS,
    "sum",
    namespace_label="kubernetes_namespace",
    pod_label="kubernetes_pod_name",
    selection_label="release",
    lines_by=None,
)

DASHBOARDS = (
    Dashboard(
        "cassandra",
        _build_service_menu("cassandra_app", "app", "cassandra-.*"),
        pod_lead="",
        panels=(*_build_container_panels("cassandra"), _REQUEST_TIMEOUTS_PANEL),
    ),
    Dashboard(
        "kafka",
        _build_service_menu("kafka_app", "app", "kafka-.*"),
        pod_lead="",
        panels=(*_build_container_panels("kafka"), _TOPIC_BYTES_IN_PANEL),
    ),
    Dashboard(
        "spark",
        _build_service_menu("spark_release", "release", "spark-.*"),
        pod_lead=".*-",
        panels=(
            *_build_container_panels("spark-master", "worker"),
            _ALIVE_WORKERS_PANEL,
        ),
    ),
    Dashboard(
        "zookeeper",
        _build_service_menu("zookeeper_release", "release", "zk-.*"),
        pod_lead="zk-",
        panels=_build_container_panels("zookeeper"),
    ),
)

MENUS = (
    DashboardVariable("namespace", "namespace"),
    *(dashboard.menu for dashboard in DASHBOARDS),
)
