"""Topics of keyless messages, backed by Kafka or by a directory of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    from_json,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from signalyard.functions.json_values import to_lossless_json
from signalyard.sources.files import FileSystem

MESSAGE_SCHEMA = "ts timestamp, value string"
KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A directory that producers append Parquet files to, with exactly-once publishing."""

    path: str
    max_bytes_per_batch: int = 64 << 30

    def records(self, spark: SparkSession, schema: str) -> DataFrame:
        """Subscribe to messages that are already decoded into the columns of ``schema``."""
        FileSystem(spark.sparkContext, self.path).make_folder(self.path)
        return (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.max_bytes_per_batch)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Subscribe to raw messages ``(ts, value)``."""
        return self.records(spark, MESSAGE_SCHEMA)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of ``(ts, value)`` messages."""
        return (
            messages_df.select("ts", "value")
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, whose sink provides at-least-once delivery."""

    servers: str
    name: str
    max_messages_per_batch: int = 100_000_000

    def records(self, spark: SparkSession, schema: str) -> DataFrame:
        """Subscribe to JSON messages and decode them into the columns of ``schema``."""
        return decode_messages(self.messages(spark), schema)

    def messages(self, spark: SparkSession) -> DataFrame:
        """Subscribe to raw messages ``(ts, value)``; keys are dropped."""
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.name)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", self.max_messages_per_batch)
            .load()
            .select(col("timestamp").alias("ts"), col("value").cast("string"))
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a ``(ts, value)`` stream. Kafka assigns the timestamps."""
        return (
            messages_df.select("value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.name)
        )


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name``, or a ``FolderTopic`` otherwise."""
    if not address:
        raise ValueError("the topic address is empty")
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address!r}")
    return KafkaTopic(servers, name)


def encode_messages(records_df: DataFrame) -> DataFrame:
    """Serialize each record to a ``(ts, value)`` JSON message with the current timestamp."""
    json_value = to_lossless_json(struct("*"))
    return records_df.select(current_timestamp().alias("ts"), json_value.alias("value"))


def decode_messages(messages_df: DataFrame, schema: str) -> DataFrame:
    """Parse JSON values into the columns of ``schema``, dropping malformed records."""
    options = {"columnNameOfCorruptRecord": "_unreadable"}
    record = from_json("value", f"{schema}, _unreadable string", options)
    return (
        messages_df.select(explode(array(record)).alias("record"))
        .filter(col("record").isNotNull() & col("record._unreadable").isNull())
        .select("record.*")
        .drop("_unreadable")
    )
