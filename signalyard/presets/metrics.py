"""Metric names used by the built-in panels and reports."""

READY = "kube_pod_container_status_ready"
MEMORY = "container_memory_usage_bytes"
MEMORY_LIMIT = "container_spec_memory_limit_bytes"
FILE_SYSTEM = "container_fs_usage_bytes"
CPU = "container_cpu_usage_seconds_total"
JVM_INFO = "jvm_info"
ALIVE_WORKERS = "spark_master_aliveWorkers"
REQUEST_TIMEOUTS = "cassandra_clientrequest_timeouts"
TOPIC_BYTES_IN = "kafka_server_brokertopicmetrics_bytesin_total"

# Release label of a secondary exporter that emits duplicate readiness series.
DUPLICATE_RELEASE = "prom"
