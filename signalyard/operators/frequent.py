"""Approximate frequent hashtags (heavy hitters) from a fixed-size summary.

The summary is a mergeable Misra-Gries sketch (Agarwal et al., "Mergeable Summaries", 2012).
With ``c`` counters, each tag's count is underestimated by less than ``total / c``, regardless of
the order and grouping in which the counts were merged.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from signalyard.operators.hashtags import merge_counts, ranking_order

SUMMARY_SCHEMA = "hashtag string, count bigint, total bigint"


def required_counters(error: float) -> int:
    """Return the number of counters needed to keep the count error below ``error * total / 2``."""
    if not 0 < error < 1:
        raise ValueError("the error is a share of the total, between 0 and 1")
    return math.ceil(2 / error)


def merge_into_summary(
    summary: DataFrame, counts: DataFrame, num_counters: int
) -> DataFrame:
    """Merge exact ``(hashtag, count)`` rows into a summary and prune it to ``num_counters + 1`` rows."""
    merged = merge_counts(summary.select("hashtag", "count"), counts)
    top_counts = merged.orderBy(*ranking_order()).limit(num_counters + 1)
    window = Window.partitionBy()
    decrement = when(
        count("*").over(window) > num_counters, F.min("count").over(window)
    ).otherwise(0)
    prev_total = summary.agg(coalesce(F.max("total"), lit(0))).scalar()
    batch_total = counts.agg(coalesce(F.sum("count"), lit(0))).scalar()
    return top_counts.withColumn("count", col("count") - decrement).withColumn(
        "total", prev_total + batch_total
    )


def frequent_hashtags(
    summary: DataFrame, min_support: float, error: float
) -> DataFrame:
    """Return ``(hashtag, estimate, total)`` for every tag with at least ``min_support`` of the total and
    none below ``min_support - error``. The summary must be built with ``required_counters(error)``.
    """
    if min_support <= error:
        raise ValueError("the share must exceed the error")
    heavy_hitters = summary.filter(
        col("count") >= col("total") * (min_support - error / 2)
    )
    return heavy_hitters.select("hashtag", col("count").alias("estimate"), "total")
