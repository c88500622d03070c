"""Run the autoscaler on a stream of samples that arrive in event-time order.

Polls are driven by event time: a poll is evaluated as soon as the stream has moved past it. A
poll's decisions and its completion record are committed atomically, and the next poll starts from
the replica counts in those decisions. The only other state is the last five minutes of samples.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.times import TimeRange, from_micros
from signalyard.jobs.scaling import PollHistory
from signalyard.operators.scaling import POLL_S, ScalingConditions, scaling_policies
from signalyard.operators.series import LOOKBACK_S, instant_values
from signalyard.sources.commits import Load
from signalyard.sources.inputs import SCHEMAS
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec
from signalyard.sources.topics import Topic
from signalyard.streaming.runs import StreamRun

# This table is always fully overwritten, never merged, so duplicate keys are allowed.
_RECENT_SAMPLES = TableSpec(SCHEMAS["metric_samples"], key=("metric", "ts"))


class StreamingAutoscaler:
    """Appends each poll's decisions for ``workloads`` to the ``decisions`` table in ``store``."""

    def __init__(
        self,
        workloads: DataFrame,
        store: Namespace,
        poll_s: int = POLL_S,
        workload_namespace: str | None = None,
    ):
        if not 1 <= poll_s <= LOOKBACK_S:
            raise ValueError(f"polls must be between 1 and {LOOKBACK_S} seconds apart")
        self.spark = store.spark
        policies = scaling_policies(workloads, workload_namespace)
        to_instant_vector = partial(instant_values, step_s=poll_s)
        compute_firings = partial(
            ScalingConditions(policies).firings, to_vector=to_instant_vector
        )
        self._history = PollHistory(policies, compute_firings, store, poll_s)
        self.decisions = self._history.decisions

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        state_table = self._recent(run)

        def process_batch(batch_df: DataFrame, load: Load) -> None:
            samples_df = batch_df.unionByName(state_table.scan())
            # More samples with the latest timestamp may arrive, so defer any poll at that timestamp.
            next_poll_s = self._decide_polls(samples_df, include_newest=False)
            if next_poll_s is not None:
                in_lookback = unix_seconds("ts") >= next_poll_s - LOOKBACK_S
                state_table.replace(samples_df.filter(in_lookback), load=load)
                state_table.vacuum()

        return run.each_batch(
            topic.records(self.spark, SCHEMAS["metric_samples"]), process_batch
        )

    def finish(self, run: StreamRun) -> None:
        """Evaluate any poll deferred at the final timestamp. Call after the last sample is delivered."""
        self._decide_polls(self._recent(run).scan(), include_newest=True)

    def _recent(self, run: StreamRun) -> KeyedTable:
        return KeyedTable(
            self.spark, run.state_path("samples"), _RECENT_SAMPLES
        ).create()

    def _decide_polls(self, samples_df: DataFrame, include_newest: bool) -> int | None:
        """Evaluate pending polls covered by ``samples_df``; return the next poll in epoch seconds."""
        min_ts_us, max_ts_us = samples_df.agg(
            unix_micros(F.min("ts")), unix_micros(F.max("ts"))
        ).first()
        if max_ts_us is None:
            return None
        time_range = TimeRange(
            from_micros(min_ts_us),
            from_micros(max_ts_us if include_newest else max_ts_us - 1),
        )
        return self._history.advance(samples_df, time_range)
