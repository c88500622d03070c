"""Skew-tolerant ranking, running totals and lag operations for groups of any size.

A standard window sorts each group in a single task, which becomes a straggler when the data is
skewed. These operators split groups into blocks, process each block independently, and pass only one
summary row per block through a window over the whole group. Group keys must not be null.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    unix_micros,
    when,
    zeroifnull,
)

from signalyard.functions.times import TimeRange, from_micros
from signalyard.scratch import materialize

# Up to this rank, Spark's window group limit prunes rows outside the top k before the shuffle.
_GROUP_LIMIT = 1000


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, using range partitioning to split groups."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    last_rank = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (last_rank - col("_last_place")).alias("_shift")
    )
    rank = col("_place") + col("_shift")
    return indexed_df.join(offsets, [*keys, "_slice"], "left").select(
        *df.columns, rank.alias(name)
    )


def top_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group, or all if ``k`` is 0, and add their rank as an int."""
    if k < 0:
        raise ValueError("the number of rows to keep cannot be negative")
    if not 0 < k <= _GROUP_LIMIT:
        ranked_df = rank_rows(df, order_by, keys, name).filter(
            (col(name) <= k) | (k == 0)
        )
        return ranked_df.withColumn(name, col(name).cast("int"))
    candidates = df if keys else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates.withColumn(name, rank).filter(col(name) <= k)


def add_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    block: Column,
    **amounts: Column
) -> DataFrame:
    """Add a named column for each of ``amounts``: its running sum per group, excluding the current row.

    ``block`` subdivides each group. Rows are ordered by ``block``, then by ``order_by``.
    """
    with_block = df.withColumn("_block", block)
    block_sums = with_block.groupBy(*keys, "_block").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_blocks = _preceding_rows_window(keys, col("_block"))
    offsets = block_sums.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_blocks)) for name in amounts}
    )
    block_window = _preceding_rows_window([*keys, "_block"], order_by)
    totals = {
        name: col(name) + zeroifnull(F.sum(amount).over(block_window))
        for name, amount in amounts.items()
    }
    return (
        with_block.join(offsets, [*keys, "_block"], "left")
        .withColumns(totals)
        .drop("_block")
    )


def add_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    block: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows in each row's group.

    ``order_by`` must be unique within a group. ``block`` subdivides each group and must be
    non-decreasing when rows are sorted by ``order_by``.
    """
    with_block = df.withColumn("_block", block)
    last_values = with_block.groupBy(*keys, "_block").agg(
        max_by(value, when(value.isNotNull(), order_by)).alias("_closing")
    )
    initial_value = last("_closing", True).over(
        _preceding_rows_window(keys, col("_block"))
    )
    initial_values = last_values.select(
        *keys, "_block", initial_value.alias("_opening")
    )
    previous_in_block = last(value, True).over(
        _preceding_rows_window([*keys, "_block"], order_by)
    )
    previous = coalesce(previous_in_block, col("_opening")).alias(name)
    return with_block.join(initial_values, [*keys, "_block"], "left").select(
        *df.columns, previous
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def time_span(df: DataFrame, column: str) -> TimeRange:
    """Return the min-to-max timestamp range of ``column``. Both bounds are the epoch if it has no values."""
    bounds = df.agg(unix_micros(F.min(column)), unix_micros(F.max(column))).first()
    return TimeRange(*(from_micros(micros or 0) for micros in bounds))


def latest_time(df: DataFrame, column: str) -> datetime:
    """Return the latest timestamp in ``column``, or the epoch if there is none."""
    return time_span(df, column).end
