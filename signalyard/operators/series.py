"""Select labelled time series, align them to a time grid and combine them.

Raw samples have the schema ``(metric, labels, ts, value)``. ``as_series`` converts them to series
rows, where every column except ``ts`` and ``value`` identifies the series. Operators pass these
columns through, so labels are read once per sample rather than once per instant. A *vector* is the
grid-aligned result: one row per series and instant ``t``.

Each sample is exploded into the instants it covers, which avoids a join against the grid. Windows
are partitioned by series and time block (half an hour by default), so a long series never has to
fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    xxhash64,
)

from signalyard.functions.labels import format_label_entries, label, label_entries
from signalyard.functions.numbers import (
    ceil_to,
    floor_to,
    is_finite,
    inclusive_sequence,
)
from signalyard.functions.text import anchor_regex
from signalyard.functions.times import MICROS, TimeRange

LOOKBACK_S = 300
# The two halves of a 128-bit label set hash, used as the shuffle and sort key.
LABEL_SET = ("labels_high", "labels_low")
_BLOCK_LOOKBACKS = 6
_GRID_PAGE_STEPS = 4096


@dataclass(frozen=True)
class Matcher:
    """A predicate on one label. A missing label is treated as empty; patterns are fully anchored."""

    label: str
    operator: Literal["=", "!=", "=~", "!~"]
    text: str

    def __post_init__(self):
        if self.operator not in ("=", "!=", "=~", "!~"):
            raise ValueError(f"unknown label operator {self.operator!r}")

    def holds(self) -> Column:
        value = label(self.label)
        is_match = (
            value.rlike(anchor_regex(self.text))
            if "~" in self.operator
            else value == self.text
        )
        return ~is_match if "!" in self.operator else is_match


def is_selected(metric: str, matchers: Sequence[Matcher] = ()) -> Column:
    """Return whether a sample belongs to ``metric`` and satisfies all ``matchers``."""
    return reduce(
        and_, (matcher.holds() for matcher in matchers), col("metric") == metric
    )


def select_samples(samples: DataFrame, metric: str, *matchers: Matcher) -> DataFrame:
    """Filter samples by ``metric`` and all ``matchers``. The metric filter is pushed down."""
    return samples.filter(is_selected(metric, matchers))


def filter_to_lookback_range(
    samples: DataFrame, time_range: TimeRange, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Filter samples to ``time_range`` plus the preceding lookback. The time filter is pushed down."""
    lookback_start = time_range.start and time_range.start - timedelta(
        seconds=lookback_s
    )
    return samples.filter(TimeRange(lookback_start, time_range.end).holds("ts"))


def with_label_set(df: DataFrame) -> DataFrame:
    """Add the ``LABEL_SET`` hash columns and a human-readable ``label_key`` for the ``labels`` map."""
    hashes = {
        name: xxhash64(lit(seed), "_entries") for seed, name in enumerate(LABEL_SET)
    }
    return (
        df.withColumn("_entries", label_entries("labels"))
        .withColumns({**hashes, "label_key": format_label_entries("_entries")})
        .drop("_entries")
    )


def as_named_series(samples: DataFrame, **attributes: Column) -> DataFrame:
    """Convert finite samples to series rows with their ``label_key`` and the given ``attributes``."""
    attribute_cols = [value.alias(name) for name, value in attributes.items()]
    finite_samples = with_label_set(samples.filter(is_finite("value")))
    return finite_samples.select(
        *LABEL_SET, "metric", "label_key", *attribute_cols, "ts", "value"
    )


def as_series(samples: DataFrame, **attributes: Column) -> DataFrame:
    """Like ``as_named_series`` without ``label_key``, for results that don't list individual series."""
    return as_named_series(samples, **attributes).drop("label_key")


def series_columns(series: DataFrame) -> list[str]:
    return [name for name in series.columns if name not in ("ts", "value")]


def deduplicate_samples(series: DataFrame) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the maximum value."""
    return series.groupBy(*series_columns(series), "ts").agg(
        F.max("value").alias("value")
    )


def with_covered_instants(series: DataFrame, step_s: int, range_s: int) -> DataFrame:
    """Replicate each sample to every time block with an instant in ``[ts, ts + range_s]``.

    Adds ``_block``, plus ``first_us`` and ``last_us``, the first and last such instants in that
    block. Each block therefore contains every sample needed to evaluate its instants.
    """
    if step_s < 1 or range_s < 0:
        raise ValueError("the step must be positive and the range cannot be negative")
    step_us = step_s * MICROS
    block_size_us = step_us * _BLOCK_LOOKBACKS * max(1, -(-range_s // step_s))
    first_us = ceil_to(unix_micros("ts"), step_us)
    last_us = floor_to(unix_micros("ts") + range_s * MICROS, step_us)
    blocks = inclusive_sequence(
        floor_to(first_us, block_size_us), last_us, block_size_us
    )
    clipped_bounds = {
        "first_us": greatest(first_us, col("_block")),
        "last_us": least(last_us, col("_block") + (block_size_us - step_us)),
    }
    return series.withColumn("_block", explode(blocks)).withColumns(clipped_bounds)


def to_validity_intervals(
    series: DataFrame, step_s: int, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return a vector in compact form: each sample with the interval in which it is the current value.

    The interval covers the instants ``first_us`` to ``last_us``, inclusive, in epoch microseconds.
    """
    series_keys = series_columns(series)
    step_us = step_s * MICROS
    latest_per_step = (
        series.groupBy(*series_keys, ceil_to(unix_micros("ts"), step_us))
        .agg(F.max(struct("ts", "value")).alias("_newest"))
        .select(*series_keys, "_newest.*")
    )
    next_start_us = lead("first_us").over(
        Window.partitionBy(*series_keys, "_block").orderBy("ts")
    )
    return (
        with_covered_instants(latest_per_step, step_s, lookback_s)
        .withColumn("last_us", least("last_us", next_start_us - step_us))
        .filter("first_us <= last_us")
        .drop("_block")
    )


def expand_intervals(intervals: DataFrame, step_s: int) -> DataFrame:
    """Explode each interval from ``to_validity_intervals`` into one row per instant ``t``."""
    instants = sequence("first_us", "last_us", lit(step_s * MICROS).cast("bigint"))
    return (
        intervals.withColumn("t", explode(instants))
        .withColumn("t", timestamp_micros("t"))
        .withColumnRenamed("ts", "sample_ts")
        .drop("first_us", "last_us")
    )


def instant_values(
    series: DataFrame, step_s: int, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return each series' latest sample in ``[t - lookback_s, t]`` at every multiple of ``step_s``."""
    return expand_intervals(to_validity_intervals(series, step_s, lookback_s), step_s)


def instant_vector(
    series: DataFrame, t: Column, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return the vector at a single constant instant ``t``. The time filter is pushed down."""
    lookback_start = timestamp_micros(unix_micros(t) - lookback_s * MICROS)
    return (
        series.filter(col("ts").between(lookback_start, t))
        .groupBy(*series_columns(series))
        .agg(F.max(struct("ts", "value"))["value"].alias("value"))
        .withColumn("t", t)
    )


def time_grid(time_ranges: DataFrame, step_s: int) -> DataFrame:
    """Replace ``first_ts`` and ``last_ts`` with one row per grid instant ``t`` between them."""
    step_us = step_s * MICROS
    page_size_us = step_us * _GRID_PAGE_STEPS
    last_us = unix_micros("last_ts")
    pages = inclusive_sequence(
        ceil_to(unix_micros("first_ts"), step_us), last_us, page_size_us
    )
    instants = inclusive_sequence(
        col("_page"), least(col("_page") + (page_size_us - step_us), last_us), step_us
    )
    return (
        time_ranges.withColumn("_page", explode(pages))
        .withColumn("t", explode(instants))
        .withColumn("t", timestamp_micros("t"))
        .drop("_page", "first_ts", "last_ts")
    )


def aggregate_vector(vector: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``series`` count, ``total`` and ``mean`` for each instant and group."""
    return vector.groupBy(*group_by, "t").agg(
        count("*").alias("series"),
        F.sum("value").alias("total"),
        avg("value").alias("mean"),
    )


def divide_vectors(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join vectors on labels and instant, returning ``dividend``, ``divisor`` and quotient ``value``.

    Metric names are ignored. Unmatched series and rows with a zero divisor are dropped.
    """
    join_keys = [*LABEL_SET, "t"]
    divisors = right.filter("value != 0").select(
        *join_keys, col("value").alias("divisor")
    )
    joined = left.withColumnRenamed("value", "dividend").join(divisors, join_keys)
    return joined.withColumn("value", try_divide("dividend", "divisor"))


def coalesce_vectors(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union ``left`` with the rows of ``right`` that have no match in ``left`` on labels and instant."""
    return left.unionByName(right.join(left, [*LABEL_SET, "t"], "left_anti"))
