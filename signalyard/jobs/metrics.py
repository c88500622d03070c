"""Metric ingestion into the sample store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.labels import label_key
from signalyard.functions.numbers import is_finite
from signalyard.operators.beans import BeanNaming, map_readings_to_metrics
from signalyard.operators.joins import skew_join
from signalyard.operators.relabel import Rule, attach_target_labels, relabel_targets
from signalyard.scratch import materialize
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec

_SOURCE_COLUMNS = ("target_id", "component", "bean")

SAMPLES = TableSpec(
    "metric string, label_key string, target_id bigint, ts timestamp, value double, "
    "labels map<string,string>",
    key=("metric", "label_key", "target_id", "ts"),
    newest_by=("value",),
    partition_by="floor(unix_seconds(ts) / 3600)",
)


def ingest_readings(
    readings: DataFrame,
    targets: DataFrame,
    namespace: Namespace,
    naming_rules: Sequence[BeanNaming],
    scrape_jobs: Mapping[str, Sequence[Rule]],
) -> KeyedTable:
    """Map MBean readings to metrics, attach target labels and upsert into the ``samples`` table.

    Only targets kept by relabeling are used. The table stores one row per series and timestamp,
    with the maximum value read, so reruns are idempotent.
    """
    # Every scrape returns the same MBeans, so compute labels once per target and MBean.
    valid_df = readings.filter(is_finite("value"))
    sources_df = valid_df.groupBy(*_SOURCE_COLUMNS).agg(F.max("value").alias("value"))
    labelled_df = attach_target_labels(
        map_readings_to_metrics(sources_df, naming_rules),
        relabel_targets(targets, scrape_jobs),
    )
    series_df = materialize(
        labelled_df.withColumn("label_key", label_key("labels")).drop("value")
    )
    samples_table = namespace.create_table("samples", SAMPLES)
    samples_table.upsert(skew_join(valid_df, series_df, _SOURCE_COLUMNS))
    samples_table.compact()
    return samples_table
