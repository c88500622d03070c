"""Per-second counter rates over a sliding window."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
)

from signalyard.functions.numbers import inclusive_sequence
from signalyard.functions.times import MICROS
from signalyard.operators.series import (
    deduplicate_samples,
    series_columns,
    with_covered_instants,
)

RANGE_S = 300
# A series is assumed to start or end inside the range if its first or last sample is at least
# this many average sample intervals from the range boundary.
_EXTRAPOLATION_THRESHOLD = 1.1


def counter_rates(series: DataFrame, step_s: int, range_s: int = RANGE_S) -> DataFrame:
    """Compute ``samples``, ``increase`` and ``rate`` for each series over ``[t - range_s, t]``.

    Returns a row for every grid instant ``t`` whose range contains a sample; the rate is null if
    there is only one. A decrease is treated as a counter reset and adds the previous value to the
    increase. The rate extrapolates the increase towards the range boundaries.

    Samples are collected into one array per series and time block, and instants are derived from
    that array. This avoids sorting or buffering the instants, which far outnumber the samples.
    """
    series_keys = series_columns(series)
    sample = struct(unix_micros("ts").alias("us"), "value", "first_us", "last_us")
    oldest = col("_oldest")
    newest = col("_newest")

    def add_reset_correction(acc: Column, reset: Column) -> Column:
        is_in_range = (reset["place"] > oldest["place"]) & (
            reset["place"] <= newest["place"]
        )
        return when(is_in_range, acc + reset["lost"]).otherwise(acc)

    reset_correction = aggregate("_resets", lit(0.0), add_reset_correction)
    ranges = (
        with_covered_instants(deduplicate_samples(series), step_s, range_s)
        .groupBy(*series_keys, "_block")
        .agg(sort_array(collect_list(sample)).alias("_samples"))
        .withColumn("_resets", _find_counter_resets(col("_samples")))
        .select(
            *series_keys,
            "_resets",
            inline(_range_endpoints(col("_samples"), step_s * MICROS)),
        )
        .select(
            *series_keys,
            "t",
            (newest["place"] - oldest["place"] + 1).alias("samples"),
            oldest["us"].alias("oldest_us"),
            newest["us"].alias("newest_us"),
            oldest["value"].alias("oldest"),
            (newest["value"] - oldest["value"] + reset_correction).alias("increase"),
        )
    )
    rate = when(col("samples") > 1, _extrapolated_rate(range_s))
    return ranges.select(
        *series_keys,
        timestamp_micros("t").alias("t"),
        "samples",
        "increase",
        rate.alias("rate"),
    )


def _find_counter_resets(samples: Column) -> Column:
    """Return the sample index (``place``) and previous value (``lost``) of each counter reset."""

    def detect_reset(sample: Column, index: Column) -> Column:
        prev_value = get(samples, index - 1)["value"]
        return when(
            sample["value"] < prev_value,
            struct(index.alias("place"), prev_value.alias("lost")),
        )

    return array_compact(transform(samples, detect_reset))


def _range_endpoints(samples: Column, step_us: int) -> Column:
    """Return ``(t, _oldest, _newest)`` for each instant of a block with a sample in its range.

    Each sample is the oldest for one interval of instants and the newest for another. Both sets of
    intervals cover the same instants in the same order, so they can be flattened and zipped.
    """

    def interval_as_oldest(sample: Column, index: Column) -> tuple[Column, Column]:
        after_prev_us = get(samples, index - 1)["last_us"] + step_us
        return greatest(sample["first_us"], after_prev_us), sample["last_us"]

    def interval_as_newest(sample: Column, index: Column) -> tuple[Column, Column]:
        before_next_us = get(samples, index + 1)["first_us"] - step_us
        return sample["first_us"], least(sample["last_us"], before_next_us)

    def expand_endpoints(
        interval_fn: Callable[[Column, Column], tuple[Column, Column]],
    ) -> Column:
        def repeat_endpoint(sample: Column, index: Column) -> Column:
            first_us, last_us = interval_fn(sample, index)
            endpoint = struct(
                index.alias("place"),
                *(sample[name].alias(name) for name in ("us", "value")),
            )
            return array_repeat(
                endpoint, ((last_us - first_us) / step_us + 1).cast("int")
            )

        return flatten(transform(samples, repeat_endpoint))

    instants = transform(
        samples,
        lambda sample, index: inclusive_sequence(
            *interval_as_newest(sample, index), step_us
        ),
    )
    return arrays_zip(
        flatten(array_compact(instants)).alias("t"),
        expand_endpoints(interval_as_oldest).alias("_oldest"),
        expand_endpoints(interval_as_newest).alias("_newest"),
    )


def _extrapolated_rate(range_s: int) -> Column:
    increase = col("increase")
    oldest = col("oldest")
    sampled_s = (col("newest_us") - col("oldest_us")) / MICROS
    avg_interval_s = try_divide(sampled_s, col("samples") - 1)
    time_to_start = (col("oldest_us") - col("t") + range_s * MICROS) / MICROS
    time_to_end = (col("t") - col("newest_us")) / MICROS
    # Counters cannot be negative, so backward extrapolation stops at zero.
    time_to_zero = when((increase > 0) & (oldest >= 0), sampled_s * oldest / increase)

    def limit_extrapolation(gap_s: Column) -> Column:
        return when(
            gap_s >= avg_interval_s * _EXTRAPOLATION_THRESHOLD, avg_interval_s / 2
        ).otherwise(gap_s)

    extrapolated_s = (
        sampled_s
        + limit_extrapolation(least(time_to_start, time_to_zero))
        + limit_extrapolation(time_to_end)
    )
    return try_divide(increase * extrapolated_s, sampled_s) / range_s
