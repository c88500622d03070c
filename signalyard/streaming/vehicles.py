"""Load a stream of vehicle reports into the position tables."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard.jobs.vehicles import PositionStore
from signalyard.sources.inputs import SCHEMAS
from signalyard.sources.keyed import Namespace
from signalyard.sources.topics import Topic
from signalyard.streaming.runs import StreamRun


def digest_reports(
    spark: SparkSession, topic: Topic, run: StreamRun, namespace: Namespace
) -> StreamingQuery:
    """Upsert valid reports from ``topic`` by vehicle and by tile, creating the tables if absent."""
    reports_df = topic.records(spark, SCHEMAS["vehicle_reports"])
    return run.each_batch(reports_df, PositionStore(namespace).load)
