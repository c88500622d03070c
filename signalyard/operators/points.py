"""Dotted-path metrics: retention rules, slot alignment, roll-ups and bucket sums.

Points have the schema ``(point_id, path, ts, value, arrived_at)``. Every aggregation is keyed by
path and time, so a path shared by many senders does not cause partition skew.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    max_by,
    regexp_extract,
    struct,
    unix_seconds,
    when,
)

from signalyard.functions.json_values import typed_literal
from signalyard.functions.numbers import is_finite
from signalyard.functions.text import case_when
from signalyard.functions.times import DAY_S, floor_time

ANY_PATH = ""
_METHODS = {"min": F.min, "max": F.max, "sum": F.sum, "average": avg}


@dataclass(frozen=True)
class Tier:
    """A storage tier with slots of ``step_s`` seconds, retained for ``days``."""

    step_s: int
    days: int

    def __post_init__(self):
        if self.step_s < 1 or DAY_S % self.step_s or self.days < 1:
            raise ValueError(
                f"a tier needs a step that divides a day, and a retention: {self}"
            )


@dataclass(frozen=True)
class RetentionRule:
    """Storage tiers, finest first, for paths that match the unanchored regex ``pattern``."""

    name: str
    pattern: str
    tiers: Sequence[Tier]

    def __post_init__(self):
        steps = [tier.step_s for tier in self.tiers]
        if not steps or any(
            coarse <= fine or coarse % fine for fine, coarse in pairwise(steps)
        ):
            raise ValueError(
                f"rule {self.name!r}: each step must be a multiple of the one before"
            )


@dataclass(frozen=True)
class RollupRule:
    """The aggregation method and minimum fraction of populated slots for matching paths."""

    pattern: str
    method: Literal["min", "max", "sum", "average"]
    min_share: float

    def __post_init__(self):
        if self.method not in _METHODS:
            raise ValueError(f"unknown roll-up method {self.method!r}")


@dataclass(frozen=True)
class SumRule:
    """Sums paths matching ``pattern`` by time bucket. The previous ``open_buckets`` buckets still
    accept points. The pattern's first capture group names the sum."""

    pattern: str
    bucket_s: int
    open_buckets: int


def _matching_rule_index(rules: Sequence[RetentionRule | RollupRule]) -> Column:
    cases = (
        (col("path").rlike(rule.pattern), index) for index, rule in enumerate(rules)
    )
    return case_when(cases).cast("int")


def retention_rule(rules: Sequence[RetentionRule]) -> Column:
    """Return the first rule that matches ``path``, as a struct with ``name`` and ``tiers``."""
    fields = "name:string, pattern:string, tiers:array<struct<step_s:int, days:int>>"
    return get(
        typed_literal(list(map(asdict, rules)), f"array<struct<{fields}>>"),
        _matching_rule_index(rules),
    )


def rollup_rule(rules: Sequence[RollupRule]) -> Column:
    """Return the first rule that matches ``path``, as a struct with ``method`` and ``min_share``."""
    fields = "method:string, min_share:double"
    return get(
        typed_literal(list(map(asdict, rules)), f"array<struct<{fields}>>"),
        _matching_rule_index(rules),
    )


def reachable_rules(rules: Sequence[RetentionRule]) -> Sequence[RetentionRule]:
    """Return the rules up to and including the first catch-all; later rules are unreachable."""
    patterns = [rule.pattern for rule in rules]
    return rules[: patterns.index(ANY_PATH) + 1] if ANY_PATH in patterns else rules


def storage_policies(
    points: DataFrame,
    retention_rules: Sequence[RetentionRule],
    rollup_rules: Sequence[RollupRule],
) -> DataFrame:
    """Return each path's retention rule, finest tier, roll-up method and point count, and whether
    it is ``shadowed``, meaning it matches an unreachable rule listed after the catch-all.
    """
    shadowed_rules = retention_rules[len(reachable_rules(retention_rules)) :]
    rule_cols = {
        "kept": retention_rule(retention_rules),
        "rollup": rollup_rule(rollup_rules),
    }
    return (
        points.groupBy("path")
        .agg(count("*").alias("points"))
        .withColumns(
            {**rule_cols, "shadowed": _matching_rule_index(shadowed_rules).isNotNull()}
        )
        .selectExpr(
            "path",
            "kept.name AS rule",
            "kept.tiers[0].step_s AS step_s",
            "kept.tiers[0].days AS retention_days",
            "shadowed",
            "rollup.*",
            "points",
        )
    )


def align_to_slots(points: DataFrame, step_s: int) -> DataFrame:
    """Return the latest finite value per path and slot, breaking ties by highest ``point_id``."""
    return (
        points.filter(is_finite("value"))
        .groupBy("path", floor_time("ts", step_s).alias("slot"))
        .agg(max_by("value", struct("ts", "point_id")).alias("value"))
        .withColumn("step_s", lit(step_s))
    )


def roll_up(
    slots: DataFrame, step_s: Column, rollup_rules: Sequence[RollupRule]
) -> DataFrame:
    """Downsample slots to the coarser resolution ``step_s``, which may vary by path.

    Returns ``(path, step_s, slot, method, known, value)`` where enough finer slots are populated.
    Empty slots are treated as missing, never as zero.
    """
    rule = rollup_rule(rollup_rules)
    value = case_when((rule["method"] == name, col(name)) for name in _METHODS)
    return (
        slots.withColumns({"fine_s": col("step_s"), "step_s": step_s})
        .groupBy(
            "path", "step_s", "fine_s", floor_time("slot", col("step_s")).alias("slot")
        )
        .agg(
            count("*").cast("int").alias("known"),
            *(agg_fn("value").alias(name) for name, agg_fn in _METHODS.items()),
        )
        .filter(col("known") * col("fine_s") / col("step_s") >= rule["min_share"])
        .withColumns({"method": rule["method"], "value": value})
        .select("path", "step_s", "slot", "method", "known", "value")
    )


def bucket_points(points: DataFrame, rule: SumRule) -> DataFrame:
    """Return the finite points that match ``rule``, with their ``bucket`` and a ``too_late`` flag.

    Lateness is based on each point's own arrival time. Unlike a watermark, this is independent of
    micro-batch boundaries, and one sender's clock skew cannot close buckets for other senders.
    """
    bucket = floor_time("ts", rule.bucket_s)
    arrival_bucket = floor_time("arrived_at", rule.bucket_s)
    delay_s = unix_seconds(arrival_bucket) - unix_seconds(bucket)
    return points.filter(
        col("path").rlike(rule.pattern) & is_finite("value")
    ).withColumns(
        {"bucket": bucket, "too_late": delay_s > rule.open_buckets * rule.bucket_s}
    )


def bucket_sums(points: DataFrame, rule: SumRule) -> DataFrame:
    """Aggregate points, including late ones, to ``(name, bucket, total, points, late_total)``."""
    return (
        bucket_points(points, rule)
        .groupBy(regexp_extract("path", rule.pattern, 1).alias("name"), "bucket")
        .agg(
            F.sum("value").alias("total"),
            count("*").alias("points"),
            F.sum(when(col("too_late"), col("value")).otherwise(0.0)).alias(
                "late_total"
            ),
        )
    )
