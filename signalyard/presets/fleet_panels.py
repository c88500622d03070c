"""The nine kinds of panel, each as a function from raw samples to the lines of the whole fleet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, when

from signalyard.functions.labels import label, label_columns
from signalyard.functions.text import before_last_hyphen
from signalyard.operators import panels
from signalyard.operators.panels import FleetPanel
from signalyard.operators.series import Matcher, select_samples
from signalyard.presets import metrics

PRIMARY_EXPORTER_MATCHER = Matcher("release", "!=", metrics.DUPLICATE_RELEASE)


def _build_app_group_keys(pod: str, container: str) -> dict[str, Column]:
    app = before_last_hyphen(label(pod))
    return {"namespace": label("namespace"), "app": app, container: label(container)}


def compute_availability(samples: DataFrame) -> DataFrame:
    """Each app's ready containers and status, between its first and its last sample."""
    return panels.availability(
        select_samples(samples, metrics.READY),
        _build_app_group_keys("pod", "container"),
    )


def ready_containers(samples: DataFrame) -> DataFrame:
    """Each app's ready containers, at every instant where one of its series has a value."""
    group = _build_app_group_keys("pod", "container")
    vector = panels.panel_vector(select_samples(samples, metrics.READY), group)
    return vector.groupBy(*group, "t").agg(count_if(col("value") == 1).alias("ready"))


def running_containers(samples: DataFrame) -> DataFrame:
    """Each app's running containers, without the second exporter's copies."""
    ready = select_samples(samples, metrics.READY, PRIMARY_EXPORTER_MATCHER)
    counts = panels.ready_counts(ready, _build_app_group_keys("pod", "container"))
    return counts.withColumnRenamed("ready", "running")


def memory_total(samples: DataFrame) -> DataFrame:
    """Each app's total container memory."""
    group = _build_app_group_keys("pod_name", "container_name")
    totals = panels.panel_totals(select_samples(samples, metrics.MEMORY), group)
    return totals.select(*group, "t", col("total").alias("memory_bytes"))


def cpu_by_pod(samples: DataFrame) -> DataFrame:
    """The dashboards' CPU figure for every pod and container."""
    group = label_columns("namespace", "pod_name", "container_name")
    return panels.cpu_usage(select_samples(samples, metrics.CPU), group)


def cpu_total(samples: DataFrame) -> DataFrame:
    """The sum of its pods' CPU figures for every app."""
    return (
        cpu_by_pod(samples)
        .withColumn("app", before_last_hyphen(col("pod_name")))
        .filter("app != ''")
        .groupBy("namespace", "app", "container_name", "t")
        .agg(F.sum("cpu").alias("cpu"))
    )


def container_usage(samples: DataFrame) -> DataFrame:
    """The memory and file-system use of every container series."""
    usage = samples.filter(col("metric").isin(metrics.MEMORY, metrics.FILE_SYSTEM))
    group = label_columns("namespace", "pod_name", "container_name")
    resource = (
        when(col("metric") == metrics.MEMORY, "memory")
        .otherwise("fs")
        .alias("resource")
    )
    vector = panels.panel_lines(usage, group)
    return vector.select(
        resource, "label_key", "t", *group, col("value").alias("bytes")
    )


def request_timeouts(samples: DataFrame) -> DataFrame:
    """The data store's mean request timeouts per pod and request type."""
    group = label_columns(namespace="kubernetes_namespace", app="app")
    lines = label_columns(pod="kubernetes_pod_name", request_type="clientrequest")
    totals = panels.panel_totals(
        select_samples(samples, metrics.REQUEST_TIMEOUTS), group, **lines
    )
    return totals.select(*group, *lines, "t", col("mean").alias("timeouts"))


def topic_bytes_in(samples: DataFrame) -> DataFrame:
    """The bytes that each broker pod has received over all its topics."""
    by_topic = select_samples(
        samples, metrics.TOPIC_BYTES_IN, Matcher("topic", "!=", "")
    )
    group = label_columns(namespace="kubernetes_namespace", pod="kubernetes_pod_name")
    return panels.panel_totals(by_topic, group).select(
        *group, "t", col("total").alias("bytes_in")
    )


def alive_workers(samples: DataFrame) -> DataFrame:
    """The live workers of every compute master."""
    group = label_columns(
        namespace="kubernetes_namespace", release="release", pod="kubernetes_pod_name"
    )
    of_own_release = col("pod").contains(concat(lit("-"), "release", lit("-")))
    vector = panels.panel_lines(select_samples(samples, metrics.ALIVE_WORKERS), group)
    workers = col("value").alias("workers")
    return vector.filter(of_own_release).select("label_key", "t", *group, workers)


_APP_KEY_COLUMNS = ("namespace", "app")
FLEET_PANELS = {
    "panel_availability": FleetPanel(
        ready_containers, (*_APP_KEY_COLUMNS, "container"), "ready", default_zero=True
    ),
    "panel_running_containers": FleetPanel(
        running_containers, (*_APP_KEY_COLUMNS, "container"), "running"
    ),
    "panel_memory_total": FleetPanel(
        memory_total, (*_APP_KEY_COLUMNS, "container_name"), "memory_bytes"
    ),
    "panel_cpu_by_pod": FleetPanel(
        cpu_by_pod, ("namespace", "pod_name", "container_name"), "cpu"
    ),
    "panel_cpu_total": FleetPanel(
        cpu_total, (*_APP_KEY_COLUMNS, "container_name"), "cpu"
    ),
    "panel_container_usage": FleetPanel(
        container_usage, ("resource", "label_key"), "bytes"
    ),
    "panel_request_timeouts": FleetPanel(
        request_timeouts, (*_APP_KEY_COLUMNS, "pod", "request_type"), "timeouts"
    ),
    "panel_topic_bytes_in": FleetPanel(
        topic_bytes_in, ("namespace", "pod"), "bytes_in"
    ),
    "panel_alive_workers": FleetPanel(alive_workers, ("label_key",), "workers"),
}
