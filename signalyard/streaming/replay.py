"""Replay a stored table through an incremental job, e.g. for a backfill."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.text import case_when
from signalyard.scratch import scratch_path
from signalyard.sources.files import FileSystem
from signalyard.sources.topics import FolderTopic
from signalyard.streaming.runs import StreamRun


def _assign_batch_number(df: DataFrame, arrival_col: Column, deliveries: int) -> Column:
    """Return a zero-based batch number, using approximate quantiles of the numeric ``arrival_col``."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0] or []
    )
    cases = ((arrival_col <= bound, i) for i, bound in enumerate(upper_bounds))
    return case_when(cases, default=deliveries - 1)


def split_into_batches(
    df: DataFrame, arrival_col: Column, deliveries: int = 2
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches in ``arrival_col`` order."""
    batch_number = _assign_batch_number(df, arrival_col, deliveries)
    return [df.filter(batch_number == i) for i in range(deliveries)]


def replay(
    df: DataFrame,
    arrival_col: Column,
    start_query: Callable[[FolderTopic, StreamRun], StreamingQuery | None],
    deliveries: int = 2,
) -> StreamRun:
    """Replay all rows of ``df`` through a streaming job in ``arrival_col`` order.

    After each batch is published to the topic, ``start_query`` starts the job from its checkpoint.
    The job processes the new data and stops. Returns the ``StreamRun`` that the job used.
    """
    spark = df.sparkSession
    root = scratch_path(spark, "replay")
    fs = FileSystem(spark.sparkContext, root)
    topic = FolderTopic(f"{root}/topic")
    run = StreamRun(f"{root}/checkpoint")
    batched_df = df.withColumn(
        "delivery", _assign_batch_number(df, arrival_col, deliveries)
    )
    batched_df.write.partitionBy("delivery").parquet(f"{root}/waiting")
    fs.make_folder(topic.path)
    for batch_number in range(deliveries):
        staging_path = f"{root}/waiting/delivery={batch_number}"
        if fs.exists(staging_path):
            fs.publish(staging_path, f"{topic.path}/delivery-{batch_number}")
        query = start_query(topic, run)
        if query is not None:
            query.awaitTermination()
    return run
