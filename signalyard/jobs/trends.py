"""Jobs that update and query the stored hashtag totals."""

from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators.hashtags import build_word_cloud_json, top_hashtags
from signalyard.operators.posts import PostFilter, classify_messages, flag_redeliveries
from signalyard.scratch import materialize
from signalyard.sources.batch_folders import BatchFolders
from signalyard.sources.commits import Load
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec
from signalyard.sources.topics import Topic
from signalyard.streaming.hashtags import TOTALS, BatchFolderWriter, keep_totals
from signalyard.streaming.posts import publish_posts
from signalyard.streaming.runs import StreamRun

QUARANTINE = TableSpec("msg_id bigint, value string", key=("msg_id",))
_LISTED_FOLDERS = TableSpec("batch_ms bigint, poll bigint", key=("batch_ms",))
_JOURNAL_CONSUMER = "folder journal"
_LISTING_CONSUMER = "folder listing"


def validate_messages(messages: DataFrame, namespace: Namespace) -> DataFrame:
    """Return each message's status and store corrupt messages unchanged in the ``quarantine`` table."""
    classified = materialize(classify_messages(messages))
    corrupt = classified.filter("status = 'corrupt'").withColumnRenamed(
        "corrupt_record", "value"
    )
    namespace.create_table("quarantine", QUARANTINE).upsert(corrupt, unique=True)
    return flag_redeliveries(classified)


def merge_backfill(totals: KeyedTable, counts: DataFrame, name: str) -> DataFrame:
    """Add ``(hashtag, count)`` rows to the totals, once per ``name``, and report the change.

    Returns ``(hashtag, stored_count, batch_count, count)``: the previous total, the backfill count
    and the total read back after the merge.
    """
    previous_totals = totals.scan()
    batch = materialize(counts)
    totals.upsert(batch, Load(f"backfill {name}"))
    sources = {
        "stored_count": previous_totals,
        "batch_count": batch,
        "count": totals.scan(),
    }
    before_df, batch_df, after_df = (
        df.select("hashtag", col("count").alias("tally"), lit(column).alias("side"))
        for column, df in sources.items()
    )
    sums = [
        F.sum(when(col("side") == column, col("tally")).otherwise(0))
        for column in sources
    ]
    return (
        before_df.union(batch_df)
        .union(after_df)
        .groupBy("hashtag")
        .agg(*sums)
        .toDF("hashtag", *sources)
    )


def read_ranking(namespace: Namespace, k: int, table_name: str = "totals") -> DataFrame:
    """Return ``(rank, hashtag, weight)`` for the top ``k`` stored totals (0 for all)."""
    totals = namespace.table(table_name, TOTALS).scan()
    return top_hashtags(totals, k).withColumnRenamed("count", "weight")


def read_popularity(
    namespace: Namespace, k: int, table_name: str = "totals"
) -> DataFrame:
    """Return the word cloud JSON document for the top ``k`` stored totals (0 for all)."""
    return build_word_cloud_json(namespace.table(table_name, TOTALS).scan(), k)


def poll_batch_folders(
    folders: BatchFolders, namespace: Namespace, k: int
) -> DataFrame:
    """Merge newly completed batch folders into the ``totals`` table and return the ranking.

    Each poll reads only new journal entries, and a republished folder replaces its earlier counts.
    Folders are marked as consumed in the same commit that stores their counts, so a failed poll is
    safe to retry.
    """
    totals = namespace.create_table("totals", TOTALS)
    committed_offset = totals.progress(_JOURNAL_CONSUMER) or 0
    end_offset = folders.journal_length()
    if end_offset > committed_offset:
        totals.upsert(
            folders.changes(committed_offset, end_offset),
            Load(_JOURNAL_CONSUMER, end_offset),
        )
    elif not folders.keeps_journal():
        _add_listed_folders(
            folders, totals, namespace.create_table("listed", _LISTED_FOLDERS)
        )
    return read_ranking(namespace, k)


def _add_listed_folders(
    folders: BatchFolders, totals: KeyedTable, tracking_table: KeyedTable
) -> None:
    """Ingest folders from a writer without a journal, which requires a full directory listing.

    Each folder is recorded with the ID of the poll that picks it up, and counts as consumed only
    once that poll is committed to the totals.
    """
    poll_id = (totals.progress(_LISTING_CONSUMER) or 0) + 1
    versions_by_batch = {version.batch_ms: version for version in folders.list_marked()}
    batch_times = pa.table({"batch_ms": pa.array(list(versions_by_batch), pa.int64())})
    consumed = tracking_table.scan().filter(col("poll") < poll_id)
    new_batches = folders.spark.createDataFrame(batch_times).join(
        consumed, "batch_ms", "left_anti"
    )
    versions = [versions_by_batch[row.batch_ms] for row in new_batches.collect()]
    # A journaling writer may have started during the listing; its folders are ingested via the journal.
    if versions and not folders.keeps_journal():
        tracking_table.upsert(new_batches.withColumn("poll", lit(poll_id)), unique=True)
        totals.upsert(folders.read_lines(versions), Load(_LISTING_CONSUMER, poll_id))


class TrendsPipeline:
    """End-to-end pipeline that filters a feed, publishes to ``topic``, then counts and ranks hashtags.

    Counts are written directly to a keyed table, or to batch folders that are polled for each ranking.
    """

    def __init__(
        self,
        wanted: PostFilter,
        topic: Topic,
        namespace: Namespace,
        storage: Literal["table", "folders"] = "table",
    ):
        if storage not in ("table", "folders"):
            raise ValueError(f"unknown storage {storage!r}")
        self.wanted = wanted
        self.topic = topic
        self.namespace = namespace
        self.storage = storage
        self._writer = BatchFolderWriter(
            namespace.spark, f"{namespace.path}/batches/counts"
        )

    def start(self, feed: Topic, run: StreamRun) -> list[StreamingQuery]:
        """Start both stages concurrently, for a run that continues until stopped."""
        return [self._start_publishing(feed, run), self._start_counting(run)]

    def catch_up(self, feed: Topic, run: StreamRun) -> None:
        """Run the stages sequentially over all data currently available in the feed."""
        catch_up_run = StreamRun(run.checkpoint)
        self._start_publishing(feed, catch_up_run).awaitTermination()
        self._start_counting(catch_up_run).awaitTermination()
        if self.storage == "folders":
            self._writer.finish(catch_up_run.stage("count"))

    def ranking(self, k: int) -> DataFrame:
        """Return ``(rank, hashtag, weight)`` from the counts stored so far."""
        if self.storage == "folders":
            return poll_batch_folders(self._writer.folders, self.namespace, k)
        return read_ranking(self.namespace, k)

    def _start_publishing(self, feed: Topic, run: StreamRun) -> StreamingQuery:
        spark = self.namespace.spark
        return publish_posts(spark, feed, run.stage("publish"), self.wanted, self.topic)

    def _start_counting(self, run: StreamRun) -> StreamingQuery:
        if self.storage == "folders":
            return self._writer.start(self.topic, run.stage("count"))
        return keep_totals(
            self.namespace.spark, self.topic, run.stage("count"), self.namespace
        )
