"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when, xxhash64

from signalyard.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_KEYS = 1_000_000


def skew_join(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``skewed_df``, which may have hot keys, to ``other_df``. Join key types must match.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A side just aggregated by
    ``keys`` violates the first condition, and a subsequent group-by violates the second. Adding a
    hash of the keys as an extra join key satisfies both. A side that is small at runtime is still
    broadcast.
    """
    left, right = (
        df.withColumn("_key_hash", xxhash64(*keys)) for df in (skewed_df, other_df)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def split_by_group_size(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split ``df`` into groups with at most ``max_rows`` rows and groups with more.

    Returns the rows in small groups, the rows in large groups (None if there are none) and the
    total row count.
    """
    is_large = col("count") > max_rows
    group_sizes, metrics = materialize_with_metrics(
        df.groupBy(key).count(), large=count(when(is_large, 1)), total=F.sum("count")
    )
    if not metrics["large"]:
        return df, None, metrics["total"] or 0
    hot_keys = materialize(group_sizes.filter(is_large).select(key))
    small_groups, large_groups = (
        skew_join(df, hot_keys, [key], how) for how in ("left_anti", "left_semi")
    )
    return small_groups, large_groups, metrics["total"]


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, key: str, wanted_count: int
) -> DataFrame:
    """Apply a best-effort filter for rows whose ``key`` is in ``wanted`` before an expensive step.

    ``wanted_count`` is the measured row count of ``wanted``. Up to ``MAX_BROADCAST_KEYS``, the
    8-byte key hashes are broadcast for a semi join; above that, ``df`` is returned unfiltered.
    Callers must not rely on this filter for correctness.
    """
    if wanted_count > MAX_BROADCAST_KEYS:
        return df
    key_hashes = broadcast(wanted.select(xxhash64(key).alias("_wanted")))
    return df.join(key_hashes, xxhash64(key) == col("_wanted"), "left_semi")
