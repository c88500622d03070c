"""Publish and consume typed records as JSON messages on a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard.sources.topics import Topic, decode_messages, encode_messages
from signalyard.streaming.runs import StreamRun


def publish_records(
    records_df: DataFrame, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Publish each row of the stream ``records_df`` to ``topic`` as one keyless JSON message."""
    return run.start(topic.writer(encode_messages(records_df)))


def decode_topic(
    spark: SparkSession, topic: Topic, run: StreamRun, schema: str, output_path: str
) -> StreamingQuery:
    """Decode ``topic`` from its earliest message using ``schema`` and append to ``output_path``."""
    records_df = decode_messages(topic.messages(spark), schema)
    return run.start(
        records_df.writeStream.format("parquet").option("path", output_path)
    )
