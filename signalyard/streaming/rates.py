"""Incrementally maintain counter rates over a stream of samples.

A watermark would drop late samples, so the stream upserts them into a table partitioned by hour.
Each micro-batch reads only the nearby hourly partitions, recomputes only the evaluation
timestamps that its samples can affect, and upserts those rates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.times import MICROS
from signalyard.operators.joins import skew_join
from signalyard.operators.rates import RANGE_S, counter_rates
from signalyard.operators.series import LABEL_SET, as_named_series, select_samples
from signalyard.scratch import cached
from signalyard.session import small_tasks
from signalyard.sources.commits import Load
from signalyard.sources.inputs import SCHEMAS
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec
from signalyard.sources.topics import Topic
from signalyard.streaming.runs import StreamRun

_HOUR_US = 3600 * MICROS
_RANGE_US = RANGE_S * MICROS
_SERIES_SCHEMA = ", ".join(
    [*(f"{column} bigint" for column in LABEL_SET), "label_key string"]
)

RATES = TableSpec(
    f"{_SERIES_SCHEMA}, t timestamp, rate double",
    key=(*LABEL_SET, "t"),
    partition_by=f"floor(unix_micros(t) / {_HOUR_US})",
)
COUNTER_SAMPLES = TableSpec(
    f"{_SERIES_SCHEMA}, ts timestamp, value double",
    key=(*LABEL_SET, "ts"),
    newest_by=("value",),
    partition_by=f"floor(unix_micros(ts) / {_HOUR_US})",
)


def keep_rates(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    namespace: Namespace,
    metric: str,
    step_s: int = 10,
) -> StreamingQuery:
    """Upsert samples of ``metric`` into ``counter_samples`` and five-minute rates into ``rates``."""
    rates_table = namespace.create_table("rates", RATES)
    samples_table = namespace.create_table("counter_samples", COUNTER_SAMPLES)

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        updates_df = as_named_series(select_samples(batch_df, metric))
        with small_tasks(namespace.spark, batch_df.sparkSession), cached(updates_df):
            samples_table.upsert(updates_df, load)
            rates_table.upsert(
                _recompute_affected_rates(updates_df, samples_table, step_s),
                load,
                unique=True,
            )

    return run.each_batch(topic.records(spark, SCHEMAS["metric_samples"]), upsert_batch)


def _explode_affected_hours() -> Column:
    """Emit one row per hour with an evaluation timestamp whose rate window includes the sample."""
    ts_us = unix_micros("ts")
    return explode(
        sequence(floor(ts_us / _HOUR_US), floor((ts_us + _RANGE_US) / _HOUR_US))
    )


def _recompute_affected_rates(
    updates_df: DataFrame, samples_table: KeyedTable, step_s: int
) -> DataFrame:
    ts_us = unix_micros("ts")
    hour_start = col("hour") * _HOUR_US
    exploded_df = updates_df.withColumn("hour", _explode_affected_hours())
    stale_ranges_df = exploded_df.groupBy(*LABEL_SET, "hour").agg(
        greatest(F.min(ts_us), hour_start).alias("stale_from"),
        least(F.max(ts_us) + _RANGE_US, hour_start + (_HOUR_US - 1)).alias("stale_to"),
    )
    min_ts_by_hour = dict(exploded_df.groupBy("hour").agg(F.min(ts_us)).collect())
    in_lookback = col("ts") >= timestamp_micros(
        lit(min(min_ts_by_hour.values(), default=0) - _RANGE_US)
    )
    history_df = samples_table.scan(
        str(hour - lag) for hour in min_ts_by_hour for lag in (0, 1)
    ).filter(in_lookback)
    stale_from = col("stale_from")
    stale_to = col("stale_to")
    joined_df = skew_join(
        history_df.withColumn("hour", _explode_affected_hours()),
        stale_ranges_df,
        [*LABEL_SET, "hour"],
    )
    rates_df = counter_rates(
        joined_df.filter(ts_us.between(stale_from - _RANGE_US, stale_to)), step_s
    )
    return rates_df.filter(
        unix_micros("t").between(stale_from, stale_to) & (col("samples") > 1)
    )
