"""Append a stream of tagged records to Parquet files partitioned by route and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators.routing import Route, route_records
from signalyard.sources.inputs import SCHEMAS
from signalyard.sources.topics import Topic
from signalyard.streaming.runs import StreamRun


def route_to_slices(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    routes: Sequence[Route],
    root: str,
) -> StreamingQuery:
    """Append each record to ``<root>/route=<name>/slice=<day>``. Late records are flagged and kept."""
    routed_df = route_records(topic.records(spark, SCHEMAS["tagged_records"]), routes)
    # Rebalance to write few files per partition in each micro-batch while splitting skewed ones.
    writer = routed_df.hint("rebalance", "route", "slice").writeStream.format("parquet")
    return run.start(writer.partitionBy("route", "slice").option("path", root))


def read_slices(spark: SparkSession, root: str) -> DataFrame:
    """Read the records committed by ``route_to_slices``."""
    routing_schema = "time_text string, late boolean, route string, slice string"
    return spark.read.schema(f"{SCHEMAS['tagged_records']}, {routing_schema}").parquet(
        root
    )
