"""Extract, count and rank hashtags.

Hashtags are always counted before they are ranked. Counting uses partial aggregation before the
shuffle, so even a hashtag that appears in a third of all posts shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from signalyard.functions.geo import Box
from signalyard.functions.numbers import estimate_distinct_count
from signalyard.functions.text import is_ascii
from signalyard.functions.times import floor_millis
from signalyard.operators.ordered import rank_rows, top_rows
from signalyard.operators.posts import parse_posts

# Word cloud font sizing: the minimum size and the scale factor for the normalized weight.
CLOUD_MIN_SIZE = 15
CLOUD_SIZE_SCALE = 60


def ranking_order() -> list[Column]:
    """Return the ranking sort order: count descending, with ties broken by hashtag in byte order."""
    return [desc("count"), asc("hashtag")]


def extract_hashtags(messages: DataFrame, *post_columns: str) -> DataFrame:
    """Return one row per hashtag occurrence with the message columns, ``position`` and ``hashtag``.

    Hashtags containing non-ASCII characters are dropped. The check runs before lowercasing, which
    maps some non-ASCII characters to ASCII. ``post_columns`` lists additional post columns to keep.
    """
    posts = parse_posts(messages, "tags", *post_columns)
    passthrough_columns = [*messages.columns, *post_columns]
    return (
        posts.select(
            *passthrough_columns, posexplode_outer("tags").alias("position", "_tag")
        )
        .filter(is_ascii(col("_tag")))
        .select(
            *passthrough_columns,
            "position",
            concat(lit("#"), lower("_tag")).alias("hashtag")
        )
    )


def count_hashtags(messages: DataFrame) -> DataFrame:
    """Return ``(hashtag, count)`` across all messages."""
    return extract_hashtags(messages).groupBy("hashtag").count()


def batch_end(batch_s: int) -> Column:
    """Return ``batch_ms``, the end of the ``batch_s``-second tumbling window containing ``ts``."""
    return (floor_millis("ts", batch_s) + batch_s * 1000).alias("batch_ms")


def count_by_batch(messages: DataFrame, batch_s: int) -> DataFrame:
    """Return ``(batch_ms, hashtag, count)`` for each event-time window."""
    return extract_hashtags(messages).groupBy(batch_end(batch_s), "hashtag").count()


def merge_counts(counts: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the DataFrames and sum ``count``, grouping by all other columns."""
    for other in others:
        counts = counts.unionByName(other)
    keys = [name for name in counts.columns if name != "count"]
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def top_hashtags(counts: DataFrame, k: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Rank hashtags within each ``by`` group and keep the top ``k``, or all if ``k`` is 0."""
    return top_rows(counts, ranking_order(), k, by).select(
        *by, "rank", "hashtag", "count"
    )


def rank_frequent_hashtags(counts: DataFrame, min_count: int) -> DataFrame:
    """Rank all hashtags with at least ``min_count`` occurrences, using 64-bit ranks."""
    frequent = counts.filter(col("count") >= min_count)
    return rank_rows(frequent, ranking_order()).select("rank", "hashtag", "count")


def top_hashtags_by_area(
    messages: DataFrame, areas: Mapping[str, Box], k: int, language: str = "en"
) -> DataFrame:
    """Rank hashtags per named area. A post is counted in every area that contains it."""
    tags = extract_hashtags(messages, "lang", "longitude", "latitude")
    coordinates = col("longitude"), col("latitude")
    matching_areas = array(
        *(when(box.contains(*coordinates), name) for name, box in areas.items())
    )
    counts = (
        tags.filter((col("lang") == language) & col("longitude").isNotNull())
        .select(explode(matching_areas).alias("area"), "hashtag")
        .filter(col("area").isNotNull())
        .groupBy("area", "hashtag")
        .count()
    )
    return top_hashtags(counts, k, by=["area"])


def hashtag_reach(messages: DataFrame) -> DataFrame:
    """Return ``(hashtag, count, authors)``, where ``authors`` is an approximate distinct count."""
    return (
        extract_hashtags(messages, "user_id")
        .groupBy("hashtag")
        .agg(
            count("*").alias("count"),
            estimate_distinct_count("user_id").alias("authors"),
        )
    )


def word_cloud_sizes(counts: DataFrame, max_words: int = 20) -> DataFrame:
    """Return the top hashtags and their font sizes as ``(rank, hashtag, weight, size)``.

    The increase over the minimum size is normalized by the maximum weight rather than the weight
    range, so hashtags with similar counts get similar sizes.
    """
    if max_words < 1:
        raise ValueError("a word cloud needs at least one word")
    top_tags = top_hashtags(counts, max_words).withColumnRenamed("count", "weight")
    window = Window.partitionBy()
    normalized_weight = (col("weight") - F.min("weight").over(window)) / F.max(
        "weight"
    ).over(window)
    return top_tags.withColumn(
        "size", normalized_weight * CLOUD_SIZE_SCALE + CLOUD_MIN_SIZE
    )


def build_word_cloud_json(counts: DataFrame, k: int) -> DataFrame:
    """Serialize the top ``k`` hashtags (0 for all) as word cloud JSON in one ``(document, entries)`` row."""
    top_tags = counts.orderBy(*ranking_order()).limit(k) if k else counts
    entry = struct(col("hashtag").alias("text"), col("count").alias("weight"))
    ranked = sort_array(collect_list(struct(-col("count"), entry.alias("entry"))))
    return top_tags.agg(ranked["entry"].alias("popularity")).select(
        to_json(struct("popularity")).alias("document"),
        size("popularity").alias("entries"),
    )
