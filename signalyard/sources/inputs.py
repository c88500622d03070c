"""Declared schemas of the input data."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "post_messages": "msg_id bigint, ts timestamp, value string",
    "log_lines": (
        "host string, source string, byte_offset bigint, log_host string, read_at timestamp, "
        "message string"
    ),
    "tagged_records": (
        "record_id bigint, tag string, ts timestamp, arrived_at timestamp, record string"
    ),
    "metric_samples": "metric string, labels map<string,string>, ts timestamp, value double",
    "mbean_readings": (
        "reading_id bigint, target_id bigint, component string, bean string, ts timestamp, "
        "value double"
    ),
    "scrape_targets": "target_id bigint, job string, labels map<string,string>",
    "workloads": (
        "workload_id bigint, namespace string, kind string, name string, replicas int, "
        "annotations map<string,string>"
    ),
    "path_points": "point_id bigint, path string, ts timestamp, value double, arrived_at timestamp",
    "vehicle_reports": (
        "report_id bigint, vehicle_id string, ts timestamp, longitude double, latitude double, "
        "heading int, route_id string, run_id string, seconds_since_report int"
    ),
    "route_infos": "route_id string, display_name string",
    "route_stops": (
        "route_id string, order_id int, stop_id string, longitude double, latitude double, "
        "display_name string"
    ),
    "trace_spans": (
        "trace_id bigint, span_id bigint, parent_id bigint, service string, operation string, "
        "ts timestamp, duration_us bigint, is_error boolean"
    ),
}


def read_input(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read Parquet files at ``path`` with the schema ``SCHEMAS[schema_name]``."""
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return read_input(spark, f"{data_dir}/{name}.parquet", name)
