"""Compute autoscaling decisions from metric conditions as a DataFrame; no cluster is modified.

A workload opts in through annotations. A condition has the form ``metric{label="text",...} > number``
(or ``<``) and fires when any series with those labels satisfies the comparison.

To avoid a cross join of conditions and series, each sample generates a selector key for every
combination of label names in use and is matched to its conditions by an equi-join on that key.
Each selector's series are aggregated to their minimum and maximum before workloads are joined.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    least,
    lit,
    map_contains_key,
    map_from_arrays,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    when,
)

from signalyard.functions.labels import label, label_columns
from signalyard.functions.text import before_last_hyphen, anchor_regex
from signalyard.operators.joins import prefilter_by_keys, skew_join
from signalyard.operators.rates import counter_rates
from signalyard.operators.series import as_series, select_samples
from signalyard.scratch import materialize, materialize_with_metrics

POLL_S = 30
DIRECTIONS = ("up", "down")
_ANNOTATION_PREFIX = "autoscale/"
_NO_LIMIT = 2**31 - 1
_LABEL_PAIR_PATTERN = r'([A-Za-z_]\w*)="([^"]*)"'
_LABEL_PAIRS_PATTERN = r'[A-Za-z_]\w*="[^"]*"(?:,[A-Za-z_]\w*="[^"]*")*'
_CONDITION_PATTERN = anchor_regex(
    rf"([A-Za-z_:][\w:]*)\{{{_LABEL_PAIRS_PATTERN}\}} ([<>]) (-?\d+(?:\.\d+)?)"
)


def replica_bounds(workloads: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``(workload_id, replicas, least, most)`` and ``extra_cols`` for each workload.

    A bound that is not a plain integer defaults to 0, and a maximum of 0 means no limit.
    """

    def parse_bound(name: str) -> Column:
        text = col("annotations")[_ANNOTATION_PREFIX + name]
        return when(
            text.rlike(anchor_regex("[+-]?[0-9]+")), text.try_cast("double")
        ).otherwise(0)

    min_replicas = parse_bound("minReplicas")
    max_replicas = least(nullifzero(parse_bound("maxReplicas")), lit(_NO_LIMIT))
    return workloads.select(
        "workload_id",
        "replicas",
        min_replicas.alias("least"),
        max_replicas.alias("most"),
        *extra_cols,
    )


def scaling_policies(workloads: DataFrame, namespace: str | None = None) -> DataFrame:
    """Return ``replica_bounds`` and the raw ``up`` and ``down`` conditions of workloads with either."""
    annotations = col("annotations")

    def get_condition(direction: str) -> Column:
        key = _ANNOTATION_PREFIX + direction
        text = coalesce(annotations[key], lit(""))
        return when(map_contains_key(annotations, key), text).alias(direction)

    if namespace is not None:
        workloads = workloads.filter(col("namespace") == namespace)
    policies = replica_bounds(workloads, *map(get_condition, DIRECTIONS))
    return policies.dropna(how="all", subset=list(DIRECTIONS))


def mean_pod_rates(workloads: DataFrame, samples: DataFrame, metric: str) -> DataFrame:
    """Return ``(workload_id, t, rate)``: a counter's mean five-minute rate per pod at each poll.

    A pod belongs to every workload in its namespace whose name equals the pod name up to the last
    hyphen.
    """
    series = as_series(
        select_samples(samples, metric), **label_columns("namespace", "pod_name")
    )
    return (
        counter_rates(series, POLL_S)
        .filter("rate IS NOT NULL AND contains(pod_name, '-')")
        .groupBy("namespace", "pod_name", "t")
        .agg(F.sum("rate").alias("rate"))
        .groupBy("namespace", before_last_hyphen(col("pod_name")).alias("name"), "t")
        .agg(avg("rate").alias("rate"))
        .join(workloads, ["namespace", "name"])
        .select("workload_id", "t", "rate")
    )


def _selector_key(names: Column, values: Column) -> Column:
    return to_json(struct("metric", names.alias("names"), values.alias("values")))


def _parse_conditions(policies: DataFrame) -> DataFrame:
    text = col("text")
    text_by_direction = map_from_arrays(lit(list(DIRECTIONS)), array(*DIRECTIONS))
    names, values = (
        regexp_extract_all(text, lit(_LABEL_PAIR_PATTERN), group) for group in (1, 2)
    )
    return (
        policies.select(
            "workload_id", explode(text_by_direction).alias("direction", "text")
        )
        .filter(text.isNotNull())
        .withColumn("metric", regexp_extract(text, _CONDITION_PATTERN, 1))
        .select(
            "workload_id",
            "direction",
            (col("metric") != "").alias("readable"),
            "metric",
            names.alias("names"),
            _selector_key(names, values).alias("selector"),
            (regexp_extract(text, _CONDITION_PATTERN, 2) == ">").alias("above"),
            regexp_extract(text, _CONDITION_PATTERN, 3)
            .try_cast("double")
            .alias("threshold"),
        )
    )


class ScalingConditions:
    """The conditions of ``policies``, parsed and materialized once for reuse across polls.

    ``rows`` has one row per workload and ``direction`` with a condition; ``readable`` is false if
    the condition failed to parse.
    """

    def __init__(self, policies: DataFrame):
        self.rows, metrics = materialize_with_metrics(
            _parse_conditions(policies), size=count("*")
        )
        self._size = metrics["size"]
        self._readable = self.rows.filter("readable")
        self._label_names = materialize(
            self._readable.select("metric", "names").distinct()
        )

    def firings(
        self, samples: DataFrame, to_vector: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``(workload_id, direction, t)`` for each poll at which a condition fires.

        ``to_vector`` evaluates series rows at the poll times, as ``instant_values`` does.
        """
        selector = _selector_key(col("names"), transform("names", label))
        keyed_samples = skew_join(samples, self._label_names, ["metric"]).withColumn(
            "selector", selector
        )
        candidate_samples = prefilter_by_keys(
            keyed_samples, self._readable, "selector", self._size
        )
        value_bounds = (
            to_vector(as_series(candidate_samples, selector=col("selector")))
            .groupBy("selector", "t")
            .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        )
        return (
            skew_join(self._readable, value_bounds, ["selector"])
            .filter("IF(above, highest > threshold, lowest < threshold)")
            .select("workload_id", "direction", "t")
        )


def compute_scaling_decisions(
    policies: DataFrame, firings: DataFrame, poll_times: Column
) -> DataFrame:
    """Compute each workload's scaling decisions over ``poll_times``, a short ascending array.

    Each poll adds a replica if ``up`` fires and the workload is below its maximum; otherwise it
    removes one if ``down`` fires and the workload is above its minimum. Returns ``(workload_id, t,
    up_fires, down_fires, decision, replicas_before, replicas_after)``.
    """
    firing_times = firings.groupBy("workload_id").agg(
        *(
            collect_list(when(col("direction") == direction, col("t"))).alias(
                f"{direction}_at"
            )
            for direction in DIRECTIONS
        )
    )

    def is_firing(direction: str, t: Column) -> Column:
        return coalesce(array_contains(f"{direction}_at", t), lit(False))

    def append_replica_count(history: Column, t: Column) -> Column:
        current_replicas = element_at(history, -1)
        next_replicas = (
            when(
                is_firing("up", t) & (current_replicas < col("most")),
                current_replicas + 1,
            )
            .when(
                is_firing("down", t) & (current_replicas > col("least")),
                current_replicas - 1,
            )
            .otherwise(current_replicas)
        )
        return array_append(history, next_replicas)

    history, t = col("history"), col("t")
    before = get(history, col("poll"))
    after = get(history, col("poll") + 1)
    decision = when(after > before, "up").when(after < before, "down").otherwise("hold")
    return (
        policies.join(firing_times, "workload_id", "left")
        .withColumn(
            "history", aggregate(poll_times, array("replicas"), append_replica_count)
        )
        .select("*", posexplode(poll_times).alias("poll", "t"))
        .select(
            "workload_id",
            t,
            *(
                is_firing(direction, t).alias(f"{direction}_fires")
                for direction in DIRECTIONS
            ),
            decision.alias("decision"),
            before.alias("replicas_before"),
            after.alias("replicas_after"),
        )
    )
