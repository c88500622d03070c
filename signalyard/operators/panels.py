"""Compute dashboard panels for all groups of series at once.

``group`` maps output column names to expressions on a sample's labels. A series is excluded if any
of these expressions is empty.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from signalyard.functions.text import case_when
from signalyard.operators.rates import RANGE_S, counter_rates
from signalyard.operators.series import (
    aggregate_vector,
    as_named_series,
    as_series,
    instant_values,
    time_grid,
)

PANEL_STEP_S = 10
# Status label for each range of ready container counts.
STATUS_RANGES = ((0, 0, "DOWN"), (1, 100, "UP"))

Group = Mapping[str, Column]


@dataclass(frozen=True)
class FleetPanel:
    """A panel computed for all groups at once.

    Attributes:
        compute: Transforms raw samples into one row per plotted line and instant ``t``.
        key: The output columns that identify a line.
        value: The column to plot.
        default_zero: Whether missing values after a line's first point are shown as 0.
    """

    compute: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    value: str
    default_zero: bool = False

    def lines(self, samples: DataFrame) -> DataFrame:
        """Return ``(line, t, value)``, where ``line`` holds the pipe-delimited key values."""
        line = concat_ws("|", *self.key)
        value = col(self.value).cast("double")
        return self.compute(samples).select(
            line.alias("line"), "t", value.alias("value")
        )


def filter_complete_groups(samples: DataFrame, group: Group) -> DataFrame:
    """Keep samples for which every ``group`` expression is non-empty."""
    return samples.filter(
        reduce(and_, (value != "" for value in group.values()), lit(True))
    )


def grouped_series(samples: DataFrame, group: Group, **optional: Column) -> DataFrame:
    """Return series with a complete group key, adding the ``group`` and ``optional`` columns."""
    return as_series(filter_complete_groups(samples, group), **group, **optional)


def panel_lines(samples: DataFrame, group: Group) -> DataFrame:
    """Resample each series to the panel time grid, with its ``label_key`` and ``group`` columns."""
    return instant_values(
        as_named_series(filter_complete_groups(samples, group), **group), PANEL_STEP_S
    )


def panel_vector(samples: DataFrame, group: Group, **optional: Column) -> DataFrame:
    """Resample the output of ``grouped_series`` to the panel time grid."""
    return instant_values(grouped_series(samples, group, **optional), PANEL_STEP_S)


def panel_totals(samples: DataFrame, group: Group, **optional: Column) -> DataFrame:
    """Compute ``series``, ``total`` and ``mean`` by group, ``optional`` columns and instant."""
    return aggregate_vector(
        panel_vector(samples, group, **optional), [*group, *optional]
    )


def ready_counts(samples: DataFrame, group: Group) -> DataFrame:
    """Count series equal to 1 as ``ready``, per group and instant. Zero counts are omitted."""
    ready = panel_vector(samples, group).filter("value = 1")
    return ready.groupBy(*group, "t").agg(count("*").alias("ready"))


def readiness_status(
    ready_count: Column, ranges: Sequence[tuple[float, float, str]] = STATUS_RANGES
) -> Column:
    """Return the status label of the first range containing ``ready_count``, or null if none does."""
    return case_when(
        (ready_count.between(low, high), status) for low, high, status in ranges
    )


def availability(samples: DataFrame, group: Group) -> DataFrame:
    """Return ``ready`` and ``status`` at every instant between a group's first and last sample."""
    spans = (
        grouped_series(samples, group)
        .groupBy(*group)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    return (
        time_grid(spans, PANEL_STEP_S)
        .join(ready_counts(samples, group), [*group, "t"], "left")
        .fillna({"ready": 0})
        .withColumn("status", readiness_status(col("ready")))
    )


def aggregate_cpu_percent(
    rates: DataFrame, by: Sequence[str], divisor: float = RANGE_S
) -> DataFrame:
    """Compute the dashboard ``cpu`` metric: ``sum(rate) / (active series count * divisor) * 100``.

    The rates are already per second. Dividing by the range duration again matches how the
    dashboards define the metric; a ``divisor`` of 1 gives the true percentage per core.
    """
    cpu_percent = F.sum("rate") / (count("*") * divisor) * 100
    # Repartition first: partial aggregation would buffer every instant a task generates from its samples.
    repartitioned = rates.repartition(*by, "t")
    return (
        repartitioned.groupBy(*by, "t")
        .agg(cpu_percent.alias("cpu"))
        .filter(col("cpu").isNotNull())
    )


def cpu_usage(samples: DataFrame, group: Group) -> DataFrame:
    """Compute ``aggregate_cpu_percent`` per group and instant from samples of a CPU seconds counter."""
    return aggregate_cpu_percent(
        counter_rates(grouped_series(samples, group), PANEL_STEP_S), list(group)
    )
