"""Start streaming queries and write their micro-batches exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalyard.scratch import scratch_step
from signalyard.sources.commits import Load


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Reuse it to restart the query.
        every_s: Trigger interval in seconds. If None, process all available data and stop.
    """

    checkpoint: str
    every_s: float | None = None

    def __post_init__(self):
        if not self.checkpoint:
            raise ValueError("a stream needs a checkpoint folder")
        if self.every_s is not None and self.every_s <= 0:
            raise ValueError("the time between micro-batches must be positive")

    def stage(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one of several chained queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def state_path(self, name: str) -> str:
        """Return the path of a state table that persists across micro-batches."""
        return f"{self.checkpoint}/carried/{name}"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every_s is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{int(self.every_s * 1000)} milliseconds"
        ).start()

    def each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, Load], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query on ``stream_df`` and call ``handler(batch_df, load)`` for each micro-batch.

        After a failure, Spark replays the same rows with the same ``load``, which keyed tables use
        to detect and skip writes that are already committed.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_step(batch_df.sparkSession):
                handler(batch_df, Load(query_id or self.checkpoint, batch_id))

        return self.start(
            stream_df.writeStream.outputMode(mode).foreachBatch(handle_batch)
        )
