"""Queries over ``workloads``, whose scaling conditions refer to ``metric_samples``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from signalyard.functions.times import timestamp_literal
from signalyard.jobs.scaling import poll_autoscaler, replay_polls
from signalyard.operators.ordered import latest_time
from signalyard.operators.scaling import (
    POLL_S,
    ScalingConditions,
    mean_pod_rates,
    scaling_policies,
)
from signalyard.operators.series import instant_values
from signalyard.presets.metrics import CPU
from signalyard.scratch import materialize, scratch_path
from signalyard.sources.inputs import read_table
from signalyard.sources.keyed import Namespace
from signalyard.streaming.replay import replay
from signalyard.streaming.scaling import StreamingAutoscaler


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "workloads"), read_table(
        spark, data_dir, "metric_samples"
    )


def scale_condition_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scaling condition's firings over the metric history and flag unparseable ones."""
    workloads, samples = _inputs(spark, data_dir)
    conditions = ScalingConditions(scaling_policies(workloads))
    in_poll_range = col("t") <= timestamp_literal(latest_time(samples, "ts"))
    firings = conditions.firings(
        samples, lambda df: instant_values(df, POLL_S).filter(in_poll_range)
    )
    firing_stats = firings.groupBy("workload_id", "direction").agg(
        count("*").alias("fired"),
        F.min("t").alias("first_fired"),
        F.max("t").alias("last_fired"),
    )
    return (
        conditions.rows.select("workload_id", "direction", "readable")
        .join(firing_stats, ["workload_id", "direction"], "left")
        .fillna({"fired": 0})
    )


def autoscale_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one autoscaler poll at the latest sample timestamp and return the stored decisions."""
    workloads, samples = _inputs(spark, data_dir)
    namespace = Namespace(spark, scratch_path(spark, "scaling"))
    return (
        poll_autoscaler(workloads, samples, namespace, latest_time(samples, "ts"))
        .scan()
        .drop("t")
    )


def autoscale_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the autoscaler over the sample stream and return the stored decisions for every poll."""
    workloads, samples = _inputs(spark, data_dir)
    autoscaler = StreamingAutoscaler(
        workloads, Namespace(spark, scratch_path(spark, "scaling"))
    )
    autoscaler.finish(replay(samples, unix_micros("ts"), autoscaler.start))
    return autoscaler.decisions.scan().select(
        "workload_id", "t", "decision", col("replicas_after").alias("replicas")
    )


def autoscale_on_rate_job(
    spark: SparkSession, data_dir: str, above: float = 1.0, below: float = 0.5
) -> DataFrame:
    """Replay every poll, scaling each workload by the mean five-minute CPU rate of its pods."""
    workloads, samples = _inputs(spark, data_dir)
    rates = materialize(mean_pod_rates(workloads, samples, CPU))
    rounded_rate = F.round("rate", 6)
    polled_rates = rates.filter(
        col("t") <= timestamp_literal(latest_time(samples, "ts"))
    )
    decisions = replay_polls(
        workloads.join(polled_rates, "workload_id", "left_semi"),
        samples,
        Namespace(spark, scratch_path(spark, "scaling")),
        up=lambda _: polled_rates.filter(rounded_rate > above),
        down=lambda _: polled_rates.filter(rounded_rate < below),
    )
    return (
        decisions.scan()
        .join(polled_rates, ["workload_id", "t"], "left")
        .selectExpr(
            "workload_id", "t", "rate AS cpu", "decision", "replicas_after AS replicas"
        )
    )
