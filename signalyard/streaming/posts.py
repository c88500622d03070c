"""Publish and archive a live feed of posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators.posts import PostFilter, to_json_lines, filter_posts
from signalyard.operators.watchlists import WatchlistMatcher, Watchlist
from signalyard.session import small_tasks
from signalyard.sources.appends import append_once
from signalyard.sources.commits import Load
from signalyard.sources.topics import Topic
from signalyard.streaming.runs import StreamRun


def publish_posts(
    spark: SparkSession, feed: Topic, run: StreamRun, wanted: PostFilter, topic: Topic
) -> StreamingQuery:
    """Publish posts from ``feed`` that match the ``wanted`` filter to ``topic``, keeping all fields."""
    return run.start(topic.writer(filter_posts(feed.messages(spark), wanted)))


def ingest_matching_posts(
    feed: DataFrame, run: StreamRun, watchlist: Watchlist, table: str
) -> StreamingQuery:
    """Append messages from ``feed`` that match ``watchlist`` to the ``table`` directory exactly once.

    The watchlist tables are read once at startup. To change them, restart the stream with new ones.
    """
    matcher = WatchlistMatcher(watchlist)

    def append_matches(messages_df: DataFrame, load: Load) -> None:
        # Matching explodes each post into one row per word, so default-sized tasks would spill.
        with small_tasks(feed.sparkSession, messages_df.sparkSession):
            append_once(matcher.match(messages_df), table, load)

    return run.each_batch(feed, append_matches)


def archive_posts(
    spark: SparkSession, feed: Topic, run: StreamRun, archive: str
) -> StreamingQuery:
    """Append each post from ``feed`` to the ``archive`` directory in JSON Lines format."""
    json_lines_df = to_json_lines(feed.messages(spark))
    return run.start(json_lines_df.writeStream.format("text").option("path", archive))
