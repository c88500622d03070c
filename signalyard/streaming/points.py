"""Aggregate a stream of data points into sums per time bucket."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators.points import SumRule, bucket_points
from signalyard.sources.inputs import SCHEMAS
from signalyard.sources.keyed import Namespace, TableSpec
from signalyard.sources.topics import Topic
from signalyard.streaming.runs import StreamRun

BUCKET_SUMS = TableSpec(
    "path string, bucket timestamp, total double, points bigint",
    key=("path", "bucket"),
    summed=True,
    partition_by="floor(unix_seconds(bucket) / 86400)",
)


def keep_bucket_sums(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    namespace: Namespace,
    rule: SumRule,
) -> StreamingQuery:
    """Sum points into the ``bucket_sums`` table, dropping any that arrive after their bucket closes.

    A bucket is visible as soon as its first point is written, so recent buckets are not delayed.
    """
    sums_table = namespace.create_table("bucket_sums", BUCKET_SUMS)
    on_time_df = bucket_points(
        topic.records(spark, SCHEMAS["path_points"]), rule
    ).filter("NOT too_late")
    return run.each_batch(
        on_time_df.withColumns({"total": col("value"), "points": lit(1)}),
        sums_table.upsert,
    )
