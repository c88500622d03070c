"""Queries over ``log_lines`` (lines shipped from log files) and ``tagged_records``."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from signalyard.functions.times import utc_day
from signalyard.operators.log_classifier import FormatClassifier, line_shape
from signalyard.operators.log_formats import (
    INDEX_DATE_FORMAT,
    LogFormat,
    captured_fields,
    enrich_events,
    has_format,
    parse_events,
)
from signalyard.operators.multiline import (
    LINE_KEY,
    deduplicate_lines,
    merge_multiline_events,
    line_count,
)
from signalyard.operators.ordered import latest_time
from signalyard.presets.log_formats import LOG_FORMATS, get_formats_by_name
from signalyard.presets.routes import ROUTES
from signalyard.scratch import materialize, scratch_path
from signalyard.sources.inputs import read_table
from signalyard.streaming.logs import ingest_log_stream
from signalyard.streaming.records import read_slices, route_to_slices
from signalyard.streaming.replay import replay

STACK_TRACE_FORMATS = ("kafka-connector", "zookeeper", "cassandra")
HOLDOUT_MODULUS = 5
# Lines whose byte offset is a multiple of this are ingested last, to simulate late arrivals.
LATE_ARRIVAL_MODULUS = 7
SEARCHES = (
    ("raw_message", "Timeout refused"),
    ("raw_message", "QuotaException BLÖCKE"),
    ("received_from", "ZK"),
)
# Retention period in days for each index name prefix.
INDEX_RETENTION_DAYS = (("", 30), ("connect-", 7))
_SOURCE_COLUMNS = ("received_from AS host", "file AS source", "byte_offset")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _parse_log_lines(lines: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    events = merge_multiline_events(lines, formats).withColumn("file", col("source"))
    return parse_events(events, formats)


def _parse_selected_formats(
    spark: SparkSession, data_dir: str, *format_names: str
) -> DataFrame:
    formats = get_formats_by_name(*format_names)
    return _parse_log_lines(
        _lines(spark, data_dir).filter(has_format(formats)), formats
    )


def log_multiline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stack traces and multiline reports into single events."""
    events = merge_multiline_events(_lines(spark, data_dir), LOG_FORMATS)
    num_lines = line_count().alias("lines")
    return events.select(*LINE_KEY, "log_host", "read_at", num_lines, "message")


def log_structure_all_formats(
    spark: SparkSession, data_dir: str, formats: Sequence[LogFormat] = LOG_FORMATS
) -> DataFrame:
    """Parse a mixed-format log table into events, with a column for each field any format captures."""
    fields = [name for name in captured_fields(formats) if name != "message"]
    return _parse_log_lines(_lines(spark, data_dir), formats).select(
        "host",
        "file",
        "byte_offset",
        "log_host",
        "read_at",
        *fields,
        "message",
        "parsed"
    )


def log_structure_stack_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three log formats that contain stack traces into columns."""
    return _parse_selected_formats(spark, data_dir, *STACK_TRACE_FORMATS).select(
        *LINE_KEY,
        "log_host",
        "message_time",
        "log_level",
        "myid",
        "thread",
        "message",
        "parsed"
    )


def log_structure_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Kafka, Zeppelin and Spark logs into columns."""
    fields = (
        "message_time",
        "log_level",
        "trace_level",
        "thread",
        "source",
        "class",
        "message",
    )
    return _parse_selected_formats(
        spark, data_dir, "kafka", "zeppelin", "spark"
    ).select("host", "file", "byte_offset", "log_host", *fields, "parsed")


def log_structure_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse RabbitMQ, Redis and VerneMQ logs into columns."""
    return _parse_selected_formats(
        spark, data_dir, "rabbitmq", "redis", "vernemq"
    ).select(*LINE_KEY, "log_host", "message_time", "log_level", "message")


def log_structure_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse key-value and JSON-like logs from Grafana, Prometheus and Fission into columns."""
    return _parse_selected_formats(
        spark, data_dir, "grafana", "prometheus", "fission"
    ).select(
        *LINE_KEY,
        "log_host",
        "message_time",
        "log_level",
        "stream",
        "message",
        "parsed"
    )


def log_structure_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse MariaDB and MongoDB logs into columns."""
    fields = (
        "log_date",
        "log_time",
        "message_time",
        "severity",
        "component",
        "context",
        "message",
    )
    return _parse_selected_formats(spark, data_dir, "mariadb", "mongodb").select(
        *LINE_KEY, "log_host", *fields, "parsed"
    )


def log_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its receipt time, origin, app and index, and drop log shipper fields."""
    origin_cols = (
        "received_from",
        "source",
        "byte_offset",
        "received_at",
        "app",
        "host",
        "log_host",
    )
    enriched = enrich_events(deduplicate_lines(_lines(spark, data_dir)), LOG_FORMATS)
    return enriched.select(*origin_cols, "index_name", "message")


def log_format_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a log format for each line whose format is unknown.

    About 20% of the labelled lines are held out from training and also scored, to measure accuracy.
    """
    is_labelled = has_format(LOG_FORMATS)
    is_holdout = is_labelled & (col("byte_offset") % HOLDOUT_MODULUS == 0)
    features = _lines(spark, data_dir).select(
        *LINE_KEY, "log_host", line_shape("message").alias("shape")
    )
    lines = materialize(deduplicate_lines(features))
    is_training = is_labelled & ~is_holdout
    predictions = FormatClassifier.train(lines.filter(is_training)).predict(
        lines.filter(~is_training)
    )
    return predictions.select(
        *LINE_KEY, "log_host", is_holdout.alias("held_out"), "predicted"
    )


def _split_late_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = _lines(spark, data_dir)
    is_late = col("byte_offset") % LATE_ARRIVAL_MODULUS == 0
    return lines.filter(~is_late), lines.filter(is_late)


def record_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tagged records into files partitioned by route and day, then read them back."""
    output_dir = scratch_path(spark, "records")
    job = partial(route_to_slices, spark, routes=ROUTES, root=output_dir)
    replay(
        read_table(spark, data_dir, "tagged_records"), unix_micros("arrived_at"), job
    )
    return read_slices(spark, output_dir).select(
        "record_id", "route", "slice", "time_text", "tag", "record", "late"
    )
