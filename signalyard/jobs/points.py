"""Storage for dot-separated metric paths, using fixed-interval slots in retention tiers."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    get,
    lit,
    size,
    timestamp_micros,
    unix_micros,
)

from signalyard.functions.numbers import is_finite
from signalyard.functions.text import anchor_regex
from signalyard.functions.times import (
    DAY_S,
    MICROS,
    floor_time,
    timestamp_literal,
    to_micros,
)
from signalyard.operators.points import (
    RetentionRule,
    RollupRule,
    reachable_rules,
    retention_rule,
    roll_up,
)
from signalyard.scratch import materialize, scratch_step
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec

_SLOT_SCHEMA = (
    "path string, step_s int, retention_days int, slot timestamp, value double"
)
_KEY_COLUMNS = ("path", "step_s", "retention_days", "slot")
_DAY_MICROS = DAY_S * MICROS
# Partition by expiry day so that expired slots can be removed by dropping partitions.
_EXPIRY_DAY_EXPR = f"floor(unix_seconds(slot) / {DAY_S}) + retention_days"

_BASE_TIER_SPEC = TableSpec(
    f"{_SLOT_SCHEMA}, ts timestamp, point_id bigint",
    _KEY_COLUMNS,
    ("ts", "point_id"),
    partition_by=_EXPIRY_DAY_EXPR,
)
_ROLLUP_TIER_SPEC = TableSpec(_SLOT_SCHEMA, _KEY_COLUMNS, partition_by=_EXPIRY_DAY_EXPR)


def _is_within_retention(now: datetime) -> Column:
    return unix_micros("slot") + col("retention_days").cast(
        "bigint"
    ) * _DAY_MICROS > to_micros(now)


class PointStore:
    """Metric store with one keyed table per tier level; ``tier_0`` has the finest resolution.

    A late point may overwrite a slot that has already expired from the base tier, and a value cannot
    be retracted from a mean or maximum. ``rollup_inputs`` therefore retains the base slots for as
    long as their rollups. It is read only during loads, and only for the affected days.
    """

    def __init__(
        self,
        namespace: Namespace,
        retention_rules: Sequence[RetentionRule],
        rollup_rules: Sequence[RollupRule],
    ):
        if not retention_rules:
            raise ValueError("give at least one retention rule")
        self._spark = namespace.spark
        self._retention = reachable_rules(retention_rules)
        self._rollups = rollup_rules
        self._tiers = retention_rule(self._retention)["tiers"]
        self._inputs = namespace.create_table("rollup_inputs", _BASE_TIER_SPEC)
        self._tables = [
            namespace.create_table(
                f"tier_{level}", _ROLLUP_TIER_SPEC if level else _BASE_TIER_SPEC
            )
            for level in range(max(len(rule.tiers) for rule in self._retention))
        ]

    def load(self, points: DataFrame, now: datetime) -> None:
        """Upsert points into their slots and recompute the affected rollups.

        Points with no finite value, a timestamp after ``now`` or no matching rule are dropped.
        Loads and expiries are idempotent and order-independent: the result is the same as a single
        load followed by the latest expiry.
        """
        valid_points = points.filter(
            is_finite("value") & (col("ts") <= timestamp_literal(now))
        )
        step_s = self._tiers[0]["step_s"]
        base_slots = valid_points.withColumns(
            {"step_s": step_s, "slot": floor_time("ts", step_s)}
        )
        self._tables[0].upsert(self._kept_at(0, base_slots, now))
        if len(self._tables) > 1:
            with scratch_step(self._spark):
                self._roll_up(base_slots.filter(size(self._tiers) > 1), now)

    def expire(self, now: datetime) -> list[str]:
        """Delete slots at or before ``now`` minus their tier's retention period.

        Returns the unused folders from earlier runs, which can be purged.
        """
        return [
            folder
            for table in (*self._tables, self._inputs)
            for folder in _drop_expired_partitions(table, now)
        ]

    def read(self) -> DataFrame:
        """Return ``(path, step_s, retention_days, slot, value)`` across all tiers."""
        slots, *rollup_tiers = (
            table.scan().select(*_KEY_COLUMNS, "value") for table in self._tables
        )
        for tier in rollup_tiers:
            slots = slots.unionByName(tier)
        return slots

    def fetch(
        self, pattern: str, start: datetime, end: datetime, now: datetime
    ) -> DataFrame:
        """Aggregate the series matching ``pattern``, where ``*`` matches any text without a dot.

        Returns ``(step_s, slot, series, mean, highest)`` for every slot in ``(start, end]``,
        including empty ones. Only the matching day partitions of one tier are scanned. The retention
        rule is resolved by treating the pattern as a literal path; its finest tier that still covers
        ``start`` is used, falling back to its last tier.
        """
        pattern_df = self._spark.range(1).select(lit(pattern).alias("path"))
        (tiers,) = pattern_df.select(self._tiers).first()
        if not tiers:
            raise ValueError(f"no retention rule covers {pattern!r}")
        start_us = to_micros(start)
        end_us = to_micros(end)
        tier = next(
            (t for t in tiers if t.days * _DAY_MICROS >= to_micros(now) - start_us),
            tiers[-1],
        )
        expiry_days = (
            str(day + tier.days)
            for day in range(start_us // _DAY_MICROS, end_us // _DAY_MICROS + 1)
        )
        path, literals = col("path"), pattern.split("*")
        matches = path.startswith(literals[0]) & path.rlike(
            anchor_regex("[^.]*".join(map(re.escape, literals)))
        )
        aggregates = (
            self._tables[tiers.index(tier)]
            .scan(expiry_days)
            .filter(matches & (col("step_s") == tier.step_s))
            .filter(
                col("slot").between(timestamp_literal(start), timestamp_literal(end))
            )
            .groupBy("slot")
            .agg(count("*"), avg("value"), F.max("value"))
            .toDF("slot", "series", "mean", "highest")
        )
        step_us = tier.step_s * MICROS
        slot_indices = self._spark.range(start_us // step_us + 1, end_us // step_us + 1)
        slots = slot_indices.select(timestamp_micros(col("id") * step_us).alias("slot"))
        gap_filled = slots.join(aggregates, "slot", "left").fillna({"series": 0})
        return gap_filled.select(lit(tier.step_s).alias("step_s"), "*")

    def _kept_at(self, level: int, slots: DataFrame, now: datetime) -> DataFrame:
        """Add ``retention_days`` from each path's tier at ``level`` and filter out expired slots."""
        retention_days = get(self._tiers, level)["days"]
        return slots.withColumn("retention_days", retention_days).filter(
            _is_within_retention(now)
        )

    def _roll_up(self, base_slots: DataFrame, now: datetime) -> None:
        max_retention_days = array_max(self._tiers["days"])
        inputs = base_slots.withColumn("retention_days", max_retention_days).filter(
            _is_within_retention(now)
        )
        changed_partitions = self._inputs.upsert(inputs)
        coarsest_slot = floor_time("slot", array_max(self._tiers["step_s"])).alias(
            "widest"
        )
        affected_keys = inputs.select("path", coarsest_slot).distinct()
        stored_inputs = self._inputs.scan(changed_partitions).select(
            "path", "step_s", "slot", "value", coarsest_slot
        )
        slots = materialize(
            stored_inputs.join(affected_keys, affected_keys.columns, "left_semi")
        )
        for level, table in enumerate(self._tables[1:], 1):
            slots = roll_up(slots, get(self._tiers, level)["step_s"], self._rollups)
            table.upsert(self._kept_at(level, slots, now), unique=True)


def _drop_expired_partitions(table: KeyedTable, now: datetime) -> list[str]:
    today = to_micros(now) // _DAY_MICROS
    expired_days = [day for day in table.partitions() if int(day) < today]
    expiring_today = table.scan([str(today)])
    if expiring_today.filter(~_is_within_retention(now)).isEmpty():
        table.drop_partitions(expired_days)
    else:
        table.replace(
            expiring_today.filter(_is_within_retention(now)),
            [*expired_days, str(today)],
        )
    return table.vacuum()
