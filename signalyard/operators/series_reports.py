"""Series-level reports: summary statistics, linear forecasts and label cardinality."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    inline_outer,
    least,
    lit,
    max_by,
    regr_slope,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from signalyard.functions.labels import label_entries
from signalyard.functions.numbers import estimate_distinct_count
from signalyard.functions.times import MICROS, to_micros
from signalyard.operators.series import (
    deduplicate_samples,
    to_validity_intervals,
    series_columns,
)


def summarize_series(series: DataFrame, step_s: int, until: datetime) -> DataFrame:
    """Return each series' current, average and maximum value over the time grid up to ``until``.

    Each sample is weighted by the number of grid instants it covers, which avoids materializing
    the grid.
    """
    step_us = step_s * MICROS
    weight = ((col("last_us") - col("first_us")) / step_us).cast("bigint") + 1
    return (
        to_validity_intervals(series, step_s)
        .withColumn(
            "last_us", least("last_us", lit(to_micros(until) // step_us * step_us))
        )
        .filter("first_us <= last_us")
        .groupBy(*series_columns(series))
        .agg(
            F.sum(weight).alias("instants"),
            timestamp_micros(F.max("last_us")).alias("last_t"),
            max_by("value", "last_us").alias("current_value"),
            (F.sum(col("value") * weight) / F.sum(weight)).alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


def linear_forecast(series: DataFrame, horizon_s: int) -> DataFrame:
    """Fit a least-squares line to each series with at least two samples.

    Returns ``samples``, ``last_ts``, the ``slope`` per second and the ``forecast`` at
    ``horizon_s`` seconds after the last sample.
    """
    ts_us, value = unix_micros("ts"), col("value")
    fitted_slope = regr_slope(value, ts_us.cast("double")) * MICROS
    slope = when(F.min(value) == F.max(value), 0.0).otherwise(fitted_slope)
    # Average as decimal because a double cannot represent a sum of epoch microseconds exactly.
    mean_to_last_s = (F.max(ts_us) - avg(ts_us.cast("decimal(20,0)"))).cast(
        "double"
    ) / MICROS
    return (
        deduplicate_samples(series)
        .groupBy(*series_columns(series))
        .agg(
            count("*").alias("samples"),
            F.max("ts").alias("last_ts"),
            slope.alias("slope"),
            (avg(value) + slope * (mean_to_last_s + horizon_s)).alias("forecast"),
        )
        .filter("samples > 1")
    )


def label_cardinality(samples: DataFrame) -> DataFrame:
    """Count ``samples`` and estimate distinct ``label_values`` and ``series`` per metric and label."""
    return (
        samples.select("metric", label_entries("labels").alias("entries"))
        .withColumn("label_hash", xxhash64("entries"))
        .select("metric", "label_hash", inline_outer("entries"))
        .filter(col("key").isNotNull())
        .groupBy("metric", col("key").alias("label"))
        .agg(
            count("*").alias("samples"),
            estimate_distinct_count("value").alias("label_values"),
            estimate_distinct_count("label_hash").alias("series"),
        )
    )
