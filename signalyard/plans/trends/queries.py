"""Queries over ``post_messages``, a topic of raw JSON posts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, unix_micros

from signalyard.functions.geo import Box
from signalyard.jobs.trends import TrendsPipeline, read_popularity, validate_messages
from signalyard.operators.frequent import frequent_hashtags
from signalyard.operators.hashtags import (
    word_cloud_sizes,
    count_by_batch,
    count_hashtags,
    extract_hashtags,
    hashtag_reach,
    rank_frequent_hashtags,
    top_hashtags,
    top_hashtags_by_area,
)
from signalyard.operators.posts import PostFilter, match_selectors, parse_posts
from signalyard.scratch import scratch_path
from signalyard.sources.batch_folders import first_lines
from signalyard.sources.inputs import read_table
from signalyard.sources.keyed import Namespace
from signalyard.sources.topics import MESSAGE_SCHEMA, FolderTopic
from signalyard.streaming.hashtags import (
    BATCH_INTERVAL_S,
    HEAVY_HITTERS_SUMMARY,
    RANKINGS,
    TOTALS,
    BatchFolderWriter,
    keep_frequent_summary,
    keep_rankings,
    keep_totals,
)
from signalyard.streaming.posts import archive_posts, publish_posts
from signalyard.streaming.replay import replay

TOP_K = 25
# Default feed filter criteria: authors, phrases and areas.
FOLLOWED_AUTHOR_IDS = (1001, 1002, 1003)
TRACKED_PHRASES = ("night market", "solar roof", "tram")
AREAS = {"west": Box(-122.75, 36.8, -121.75, 37.8), "east": Box(-74, 40, -73, 41)}


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_messages")


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Rank the ``k`` most frequent hashtags in the raw messages, or all of them if ``k`` is 0."""
    return top_hashtags(count_hashtags(_read_messages(spark, data_dir)), k)


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid hashtag with its message ID and position in the post's hashtag list."""
    occurrences = extract_hashtags(_read_messages(spark, data_dir))
    return occurrences.select("msg_id", "position", "ts", "hashtag")


def hashtag_min_count(
    spark: SparkSession, data_dir: str, min_count: int = 2
) -> DataFrame:
    """Rank all hashtags that occur at least ``min_count`` times."""
    return rank_frequent_hashtags(
        count_hashtags(_read_messages(spark, data_dir)), min_count
    )


def hashtag_cloud_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags with their word cloud font sizes."""
    return word_cloud_sizes(count_hashtags(_read_messages(spark, data_dir)))


def hashtag_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per hashtag to distinguish trends from one very active account."""
    return hashtag_reach(_read_messages(spark, data_dir))


def trending_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hashtags in English posts for each area in ``AREAS``."""
    ranked = top_hashtags_by_area(_read_messages(spark, data_dir), AREAS, TOP_K)
    return ranked.select("area", "hashtag", "rank", "count")


def post_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's status, dropped tags and redelivery; quarantine corrupt messages."""
    namespace = Namespace(spark, scratch_path(spark, "posts"))
    return validate_messages(_read_messages(spark, data_dir), namespace)


def popularity_document_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hashtag totals, then render the word cloud's JSON document from the stored table."""
    namespace = Namespace(spark, scratch_path(spark, "trends"))
    counts = count_hashtags(_read_messages(spark, data_dir))
    namespace.create_table("totals", TOTALS).upsert(counts, unique=True)
    return read_popularity(namespace, TOP_K)


def post_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream filtered posts to a topic and return them with the selectors they matched."""
    post_filter = PostFilter(
        FOLLOWED_AUTHOR_IDS, TRACKED_PHRASES, tuple(AREAS.values())
    )
    topic = FolderTopic(scratch_path(spark, "topic"))
    job = partial(publish_posts, spark, wanted=post_filter, topic=topic)
    replay(_read_messages(spark, data_dir), col("msg_id"), job)
    published = spark.read.schema(MESSAGE_SCHEMA).parquet(topic.path)
    return match_selectors(published, post_filter).select(
        "post_id", "user_id", "text", "by_follow", "by_track", "by_location"
    )


def post_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the raw post archive, then read and parse the archived posts."""
    archive_path = scratch_path(spark, "archive")
    job = partial(archive_posts, spark, archive=archive_path)
    replay(_read_messages(spark, data_dir), col("msg_id"), job)
    fields = ("post_id", "user_id", "created_at", "lang", "text")
    posts = parse_posts(spark.read.text(archive_path), *fields, "tags")
    return posts.select(
        *fields, coalesce(array_size("tags"), lit(0)).alias("tag_entries")
    )


def hashtag_batch_folders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hashtag counts into one folder per five-second batch, and read the folders back."""
    writer = BatchFolderWriter(spark, f"{scratch_path(spark, 'batches')}/counts")
    writer.finish(replay(_read_messages(spark, data_dir), col("msg_id"), writer.start))
    return writer.folders.read()


def hashtag_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines of each five-second batch, as logged by the batch folder job."""
    return first_lines(
        count_by_batch(_read_messages(spark, data_dir), BATCH_INTERVAL_S)
    )


def hashtag_totals_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the post stream into the table of all-time hashtag totals and return its rows."""
    namespace = Namespace(spark, scratch_path(spark, "trends"))
    job = partial(keep_totals, spark, namespace=namespace)
    replay(_read_messages(spark, data_dir), col("msg_id"), job, deliveries=3)
    return namespace.table("totals", TOTALS).scan()


def trends_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish posts matching the tracked phrases, count their hashtags and rank the stored totals."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    namespace = Namespace(spark, scratch_path(spark, "trends"))
    pipeline = TrendsPipeline(PostFilter(track=TRACKED_PHRASES), topic, namespace)
    replay(_read_messages(spark, data_dir), col("msg_id"), pipeline.catch_up)
    return pipeline.ranking(TOP_K)


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hashtags by cumulative count after each five-second batch of the stream."""
    namespace = Namespace(spark, scratch_path(spark, "trends"))
    job = partial(keep_rankings, spark, namespace=namespace, k=TOP_K)
    replay(_read_messages(spark, data_dir), unix_micros("ts"), job)
    return namespace.table("rankings", RANKINGS).scan()


def hashtag_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find hashtags with at least ``min_share`` of all occurrences using bounded streaming state."""
    namespace = Namespace(spark, scratch_path(spark, "trends"))
    job = partial(keep_frequent_summary, spark, namespace=namespace, error=error)
    replay(_read_messages(spark, data_dir), col("msg_id"), job)
    return frequent_hashtags(
        namespace.table("frequent", HEAVY_HITTERS_SUMMARY).scan(), min_share, error
    )
