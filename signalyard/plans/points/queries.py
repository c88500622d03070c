"""Queries over ``path_points``, the data points of Graphite-style series."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from signalyard.jobs.points import PointStore
from signalyard.operators.ordered import latest_time
from signalyard.operators.points import (
    RetentionRule,
    align_to_slots,
    bucket_sums,
    roll_up,
    storage_policies,
)
from signalyard.presets.retention import (
    REQUEST_SUM_RULE,
    RETENTION_RULES,
    ROLLUP_RULES,
    TIERED_RETENTION_RULES,
)
from signalyard.scratch import scratch_path
from signalyard.sources.inputs import read_table
from signalyard.sources.keyed import Namespace
from signalyard.streaming.points import BUCKET_SUMS, keep_bucket_sums
from signalyard.streaming.replay import split_into_batches, replay


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "path_points")


def _build_point_store(
    points: DataFrame, rules: Sequence[RetentionRule], now: datetime
) -> PointStore:
    spark = points.sparkSession
    store = PointStore(
        Namespace(spark, scratch_path(spark, "points")), rules, ROLLUP_RULES
    )
    for batch in split_into_batches(points, unix_micros("arrived_at")):
        store.load(batch, now)
    store.expire(now)
    return store


def _build_tiered_stats_store(
    spark: SparkSession, data_dir: str
) -> tuple[PointStore, datetime]:
    points = _read_points(spark, data_dir)
    stats = points.filter(col("path").startswith("stats"))
    now = latest_time(points, "arrived_at")
    return _build_point_store(stats, TIERED_RETENTION_RULES, now), now


def path_storage_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rule and rollup method for each path."""
    return storage_policies(
        _read_points(spark, data_dir), RETENTION_RULES, ROLLUP_RULES
    )


def point_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the full history of every path from ten-second to one-minute resolution."""
    rollup = roll_up(
        align_to_slots(_read_points(spark, data_dir), 10), lit(60), ROLLUP_RULES
    )
    return rollup.select(
        "path", col("slot").alias("minute"), "method", "known", "value"
    )


def point_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all points in arrival order, apply default retention, and return the stored rows."""
    points = _read_points(spark, data_dir)
    store = _build_point_store(
        points, RETENTION_RULES, latest_time(points, "arrived_at")
    )
    return store.read().select("path", "slot", "value", "retention_days")


def point_tier_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stats paths into three retention tiers in arrival order; return unexpired rows."""
    store, _ = _build_tiered_stats_store(spark, data_dir)
    return store.read().select("path", "step_s", "slot", "value")


def point_graph_fetch(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "stats.*.latency.max",
    last_hours: Sequence[int] = (24, 72, 720),
) -> DataFrame:
    """Fetch graph data for matching paths, reading each time range from the tier that covers it."""
    store, now = _build_tiered_stats_store(spark, data_dir)

    def fetch_range(hours: int) -> DataFrame:
        slots = store.fetch(pattern, now - timedelta(hours=hours), now, now)
        return slots.select(lit(hours).alias("hours"), "*")

    return reduce(DataFrame.union, map(fetch_range, last_hours))


def request_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum requests per environment in ten-second buckets, with a subtotal for the late data that
    the streaming job drops."""
    return bucket_sums(
        _read_points(spark, data_dir), REQUEST_SUM_RULE
    ).withColumnRenamed("name", "env")


def request_aggregator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay points as a stream in arrival order and return the stored ten-second request sums."""
    namespace = Namespace(spark, scratch_path(spark, "points"))
    job = partial(keep_bucket_sums, spark, namespace=namespace, rule=REQUEST_SUM_RULE)
    replay(_read_points(spark, data_dir), unix_micros("arrived_at"), job)
    return namespace.table("bucket_sums", BUCKET_SUMS).scan()
