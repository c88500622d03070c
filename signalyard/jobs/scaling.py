"""Jobs that run autoscaler polls and store their scaling decisions."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    timestamp_seconds,
    transform,
)

from signalyard.functions.times import (
    MICROS,
    TimeRange,
    from_micros,
    timestamp_literal,
    to_micros,
)
from signalyard.operators.ordered import time_span
from signalyard.operators.scaling import (
    POLL_S,
    ScalingConditions,
    compute_scaling_decisions,
    replica_bounds,
    scaling_policies,
)
from signalyard.operators.series import instant_vector, filter_to_lookback_range
from signalyard.session import small_tasks
from signalyard.sources.commits import Load
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec

DECISIONS = TableSpec(
    "workload_id bigint, t timestamp, up_fires boolean, down_fires boolean, decision string, "
    "replicas_before int, replicas_after int",
    key=("t", "workload_id"),
    partition_by="floor(unix_seconds(t) / 3600)",
)
_POLLS = "polls"
# Process a backlog in batches of this many polls to bound the data collected per workload.
_POLLS_PER_COMMIT = 480

# Maps raw samples to rows of ``workload_id`` and poll time ``t``; a row means the condition fires.
Condition = Callable[[DataFrame], DataFrame]


def poll_autoscaler(
    workloads: DataFrame,
    samples: DataFrame,
    store: Namespace,
    poll_time: datetime,
    workload_namespace: str | None = None,
) -> KeyedTable:
    """Compute the replica counts at ``poll_time`` and upsert them into the ``decisions`` table.

    ``workload_namespace`` restricts the poll to the workloads of one cluster namespace.
    """
    t = timestamp_literal(poll_time)
    policies = scaling_policies(workloads, workload_namespace)
    firings = ScalingConditions(policies).firings(
        samples, lambda series: instant_vector(series, t)
    )
    decisions = store.create_table("decisions", DECISIONS)
    decisions.upsert(
        compute_scaling_decisions(policies, firings, array(t)), unique=True
    )
    return decisions


def replay_polls(
    workloads: DataFrame,
    samples: DataFrame,
    store: Namespace,
    up: Condition,
    down: Condition,
) -> KeyedTable:
    """Evaluate all pending polls in the time range of ``samples`` using the given conditions.

    The conditions receive samples starting five minutes before the polls being evaluated.
    """

    def evaluate_conditions(lookback_samples: DataFrame) -> DataFrame:
        up_firings = up(lookback_samples).selectExpr(
            "workload_id", "'up' AS direction", "t"
        )
        return up_firings.union(
            down(lookback_samples).selectExpr("workload_id", "'down'", "t")
        ).distinct()

    history = PollHistory(replica_bounds(workloads), evaluate_conditions, store)
    history.advance(samples, time_span(samples, "ts"))
    return history.decisions


class PollHistory:
    """A sequence of polls, each starting from the previous poll's replica counts.

    ``evaluate_conditions`` maps raw samples to ``(workload_id, direction, t)``. Decisions and poll
    progress are committed atomically, so no poll is applied twice.
    """

    def __init__(
        self,
        policies: DataFrame,
        evaluate_conditions: Condition,
        store: Namespace,
        poll_s: int = POLL_S,
    ):
        self.decisions = store.create_table("decisions", DECISIONS)
        self._policies = policies
        self._firings = evaluate_conditions
        self._poll_s = poll_s

    def advance(self, samples: DataFrame, time_range: TimeRange) -> int:
        """Run pending polls through the end of ``time_range``; return the next poll time in epoch seconds."""
        last_poll_s = self.decisions.progress(_POLLS)
        if last_poll_s is None:
            first_poll_s = (
                -(-to_micros(time_range.start) // (self._poll_s * MICROS))
                * self._poll_s
            )
        else:
            first_poll_s = last_poll_s + self._poll_s
        polls = range(
            first_poll_s, to_micros(time_range.end) // MICROS + 1, self._poll_s
        )
        with small_tasks(self._policies.sparkSession):
            for start in range(0, len(polls), _POLLS_PER_COMMIT):
                self._commit_polls(samples, polls[start : start + _POLLS_PER_COMMIT])
        return first_poll_s + len(polls) * self._poll_s

    def _commit_polls(self, samples: DataFrame, polls: range) -> None:
        time_range = TimeRange(
            from_micros(polls[0] * MICROS), from_micros(polls[-1] * MICROS)
        )
        firings = self._firings(filter_to_lookback_range(samples, time_range)).filter(
            time_range.holds("t")
        )
        poll_seconds = sequence(lit(polls[0]), lit(polls[-1]), lit(self._poll_s))
        poll_times = transform(poll_seconds, timestamp_seconds)
        decisions = compute_scaling_decisions(
            self._current_policies(), firings, poll_times
        )
        self.decisions.upsert(decisions, Load(_POLLS, polls[-1]), unique=True)

    def _current_policies(self) -> DataFrame:
        """Return the policies with replica counts from the last committed poll."""
        last_poll_s = self.decisions.progress(_POLLS)
        if last_poll_s is None:
            return self._policies
        latest_replicas = (
            self.decisions.scan([str(last_poll_s // 3600)])
            .filter(col("t") == timestamp_seconds(lit(last_poll_s)))
            .select("workload_id", "replicas_after")
        )
        joined = self._policies.join(latest_replicas, "workload_id", "left")
        replicas = coalesce("replicas_after", "replicas")
        return joined.withColumn("replicas", replicas).drop("replicas_after")
