"""Streaming hashtag counts and rankings for a topic of posts.

Batches are defined by event time rather than processing time, so replays are deterministic. There
is no watermark: messages are counted no matter how late they arrive.
"""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    floor,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.json_values import typed_literal
from signalyard.operators.frequent import (
    SUMMARY_SCHEMA,
    required_counters,
    merge_into_summary,
)
from signalyard.operators.hashtags import (
    merge_counts,
    batch_end,
    count_by_batch,
    count_hashtags,
    extract_hashtags,
)
from signalyard.operators.leaders import top_hashtags_by_step
from signalyard.scratch import cached, materialize_with_metrics
from signalyard.session import rocksdb_state_settings
from signalyard.sources.batch_folders import BatchFolders, first_lines
from signalyard.sources.commits import Load
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec
from signalyard.sources.topics import Topic
from signalyard.streaming.runs import StreamRun

log = logging.getLogger(__name__)

BATCH_INTERVAL_S = 5
TOTALS = TableSpec("hashtag string, count bigint", key=("hashtag",), summed=True)
RANKINGS = TableSpec(
    "batch_ms bigint, rank int, hashtag string, weight bigint",
    key=("batch_ms", "rank"),
    partition_by="batch_ms div 86400000",
)
HEAVY_HITTERS_SUMMARY = TableSpec(SUMMARY_SCHEMA, key=("hashtag",))
_PENDING_COUNTS = TableSpec(
    "batch_ms bigint, hashtag string, count bigint, due boolean",
    key=("batch_ms", "hashtag"),
)


def _validate_batch_interval(batch_s: int) -> None:
    if not isinstance(batch_s, int) or batch_s < 1:
        raise ValueError("the batch length must be a positive number of whole seconds")


def keep_totals(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    namespace: Namespace,
    table: str = "totals",
) -> StreamingQuery:
    """Add each micro-batch's counts to the all-time totals in ``table``, creating it if needed.

    Totals are stored only in the table, so no streaming state grows with hashtag cardinality.
    """
    totals_table = namespace.create_table(table, TOTALS)
    return run.each_batch(
        topic.messages(spark),
        lambda messages_df, load: totals_table.upsert(
            count_hashtags(messages_df), load, unique=True
        ),
    )


class BatchFolderWriter:
    """Counts hashtags per batch and writes each batch to a directory ``<prefix>-<batch_ms>``.

    A batch is buffered until the stream sees a batch ending more than ``wait_s`` after it, so late
    messages are included in its ranking. Messages arriving after that cause it to be republished.
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str,
        batch_s: int = BATCH_INTERVAL_S,
        wait_s: int = 0,
    ):
        _validate_batch_interval(batch_s)
        if wait_s < 0:
            raise ValueError("the wait for late messages cannot be negative")
        self.spark = spark
        self.folders = BatchFolders(spark, prefix)
        self.batch_s = batch_s
        self.wait_s = wait_s

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        pending_table = self._held(run)

        def write_batches(messages_df: DataFrame, load: Load) -> None:
            pending_df = pending_table.scan().filter("NOT due").drop("due")
            with cached(
                merge_counts(count_by_batch(messages_df, self.batch_s), pending_df)
            ) as counts_df:
                max_batch_ms = counts_df.agg(F.max("batch_ms")).scalar()
                self._release(
                    pending_table,
                    counts_df,
                    col("batch_ms") < max_batch_ms - self.wait_s * 1000,
                    load,
                )
            pending_table.vacuum()

        return run.each_batch(topic.messages(self.spark), write_batches)

    def finish(self, run: StreamRun) -> None:
        """Flush any batches still buffered after the stream has stopped."""
        pending_table = self._held(run)
        self._release(
            pending_table, pending_table.scan().filter("NOT due"), lit(True), None
        )

    def _held(self, run: StreamRun) -> KeyedTable:
        return KeyedTable(
            self.spark, run.state_path("counts"), _PENDING_COUNTS
        ).create()

    def _release(
        self,
        pending_table: KeyedTable,
        counts_df: DataFrame,
        is_due: Column,
        load: Load | None,
    ) -> None:
        # Commit the due flags before publishing so that a failed publish loses no data:
        # the next call publishes that commit before overwriting it.
        self._publish_due(pending_table)
        pending_table.replace(counts_df.withColumn("due", is_due), load=load)
        self._publish_due(pending_table)

    def _publish_due(self, pending_table: KeyedTable) -> None:
        if not pending_table.partitions() or self.folders.is_published(
            pending_table.commit_id()
        ):
            return
        due_df = pending_table.scan().filter("due").drop("due")
        self.folders.publish(due_df, pending_table.commit_id())
        if log.isEnabledFor(logging.INFO):
            for row in (
                first_lines(due_df).orderBy("batch_ms", "rank").toLocalIterator()
            ):
                log.info("batch %d: %s", row.batch_ms, row.line)


def keep_rankings(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    namespace: Namespace,
    k: int = 25,
    batch_s: int = BATCH_INTERVAL_S,
) -> StreamingQuery:
    """Write the all-time top ``k`` hashtags after each batch to the ``rankings`` table.

    Totals are kept in the on-disk state store, and only updated totals are merged with the previous
    ranking, so neither heap usage nor micro-batch cost grows with hashtag cardinality. A micro-batch
    may span many batches. A message older than the last recorded batch is counted from that batch
    onward, so history is not rewritten and weights never decrease.
    """
    _validate_batch_interval(batch_s)
    rankings_table = namespace.create_table("rankings", RANKINGS)

    def rank_batches(updates_df: DataFrame, load: Load) -> None:
        # Run this even if the micro-batch is already committed, since it also updates the state.
        updates_df, batch_range = materialize_with_metrics(
            merge_counts(updates_df), first=F.min("batch_ms"), last=F.max("batch_ms")
        )
        if batch_range["first"] is not None:
            ranked_df = _compute_batch_rankings(
                updates_df,
                _get_latest_ranking(rankings_table, k),
                k,
                batch_s * 1000,
                **batch_range,
            )
            rankings_table.upsert(ranked_df, load, unique=True)

    hashtags_df = extract_hashtags(topic.messages(spark))
    occurrences_df = hashtags_df.select(
        batch_end(batch_s), "hashtag", lit(1).cast("bigint").alias("count")
    )
    updates_df = occurrences_df.unionByName(
        hashtags_df.groupBy("hashtag").count(), allowMissingColumns=True
    )
    with rocksdb_state_settings(spark):
        return run.each_batch(updates_df, rank_batches, "update")


def _get_latest_ranking(rankings_table: KeyedTable, k: int) -> list[Row]:
    latest_day_df = rankings_table.scan(
        sorted(rankings_table.partitions(), key=int)[-1:]
    )
    rows = latest_day_df.orderBy(desc("batch_ms"), "rank").take(k)
    return [row for row in rows if row.batch_ms == rows[0].batch_ms]


def _compute_batch_rankings(
    updates_df: DataFrame,
    previous_ranking: list[Row],
    k: int,
    interval_ms: int,
    first: int,
    last: int,
) -> DataFrame:
    """Compute the ranking after each batch from ``first`` to ``last``, given ``previous_ranking``.

    ``updates_df`` contains each hashtag's per-batch counts, plus a row with a null ``batch_ms``
    holding its cumulative total after all of those batches.
    """
    if previous_ranking:
        first, last = (
            max(batch_ms, previous_ranking[0].batch_ms) for batch_ms in (first, last)
        )
    is_batch_row = isnotnull("batch_ms")
    count = col("count")
    desc_window = Window.partitionBy("hashtag").orderBy(desc_nulls_first("batch_ms"))
    running_total = (
        F.sum(when(is_batch_row, -count).otherwise(count)).over(desc_window) + count
    )
    step = floor((greatest("batch_ms", lit(first)) - first) / interval_ms).alias("step")
    changes_df = (
        updates_df.withColumn("count", running_total)
        .filter(is_batch_row)
        .select(step, "hashtag", "count")
    )
    previous_entries = [
        {"step": 0, "hashtag": row.hashtag, "count": row.weight}
        for row in previous_ranking
    ]
    previous_literal = typed_literal(
        previous_entries, f"array<{changes_df.schema.simpleString()}>"
    )
    previous_df = updates_df.sparkSession.tvf.inline(previous_literal)
    top_k_df = top_hashtags_by_step(
        changes_df.unionByName(previous_df), k, (last - first) // interval_ms + 1
    )
    batch_ms = (col("step") * interval_ms + first).alias("batch_ms")
    return top_k_df.select(batch_ms, "rank", "hashtag", count.alias("weight"))


def keep_frequent_summary(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    namespace: Namespace,
    error: float = 0.001,
) -> StreamingQuery:
    """Maintain a heavy-hitters summary in the ``frequent`` table, sized by the ``error`` bound."""
    num_counters = required_counters(error)
    summary_table = namespace.create_table("frequent", HEAVY_HITTERS_SUMMARY)

    def merge_batch(messages_df: DataFrame, load: Load) -> None:
        with cached(count_hashtags(messages_df)) as counts_df:
            summary_table.replace(
                merge_into_summary(summary_table.scan(), counts_df, num_counters),
                load=load,
            )

    return run.each_batch(topic.messages(spark), merge_batch)
