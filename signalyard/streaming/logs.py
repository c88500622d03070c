"""Streaming log ingestion, with support for multiline events that span micro-batches.

The last event of each file (its tail) is kept in keyed state. That is sufficient for in-order
lines, so their micro-batch needs no table reads. Late or redelivered lines are looked up in the
store's offset ranges, and only the daily partitions they can affect are read.

A file's lines are never collected into a single task. They are assembled into events block by
block, and each task sends only its last few lines per file to the stateful operator.

A tail is written immediately and replaced if more lines are appended. It is therefore already
stored when a file goes idle, and the timeout only evicts its state.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    from_json,
    get,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from signalyard.functions.json_values import LOSSLESS_JSON_OPTIONS, to_lossless_json
from signalyard.jobs.logs import events_touched_by, store_lines
from signalyard.kernels import tails
from signalyard.operators.joins import skew_join
from signalyard.operators.log_formats import LogFormat
from signalyard.operators.multiline import (
    FILE_KEY,
    LINE_KEY,
    RAW_LINE_COLUMNS,
    RAW_LINES_TYPE,
    is_continuation,
)
from signalyard.scratch import cached, materialize, materialize_with_metrics
from signalyard.session import small_tasks, rocksdb_state_settings
from signalyard.sources.commits import Load
from signalyard.sources.inputs import SCHEMAS
from signalyard.sources.keyed import KeyedTable
from signalyard.sources.log_indices import open_log_store
from signalyard.sources.topics import Topic
from signalyard.streaming.runs import StreamRun

IDLE_TIMEOUT_S = 600


def ingest_log_stream(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    store_path: str,
    formats: Sequence[LogFormat],
    idle_s: float = IDLE_TIMEOUT_S,
) -> StreamingQuery:
    """Assemble, parse and enrich log events from ``topic`` into the store at ``store_path``.

    A file's tail is evicted from state after ``idle_s`` of inactivity and read from the store if the
    file resumes. Once any other job has written to the store, all tails are read from it.
    """
    store = open_log_store(spark, store_path, formats).create()
    source_df = topic.records(spark, SCHEMAS["log_lines"]).dropna(
        subset=[*LINE_KEY, "read_at"]
    )

    def ingest_batch(batch_df: DataFrame, load: Load) -> None:
        with small_tasks(spark, batch_df.sparkSession), cached(batch_df):
            # Run this even if the micro-batch is already committed, since it also updates the state.
            tail_events_df, file_counts = materialize_with_metrics(
                _tails_to_events(batch_df.where("tail IS NOT NULL")),
                known=count("*"),
                overtaken=count(when(~col("suffices"), 1)),
            )
            lines_df = batch_df.where("tail IS NULL").select(source_df.columns)
            if store.writers().keys() - {load.writer}:
                affected_events_df = events_touched_by(store, lines_df, formats)
            elif file_counts["overtaken"]:
                affected_events_df = _get_events_to_reprocess(
                    store, tail_events_df, lines_df, formats
                )
            else:
                affected_events_df = tail_events_df if file_counts["known"] else None
            store_lines(store, affected_events_df, lines_df, formats, load)

    with rocksdb_state_settings(spark):
        lines_and_tails_df = source_df.unionByName(
            _get_previous_tails(source_df, formats, idle_s), True
        )
        return run.each_batch(lines_and_tails_df, ingest_batch)


def _get_previous_tails(
    lines_df: DataFrame, formats: Sequence[LogFormat], idle_s: float
) -> DataFrame:
    """Return the previous tail of each already-seen file that has lines in the micro-batch."""
    flagged_df = lines_df.withColumn("starts", ~is_continuation(formats))
    return (
        flagged_df.mapInArrow(tails.last_lines, flagged_df.schema)
        .select(
            *LINE_KEY,
            "starts",
            to_lossless_json(struct(*RAW_LINE_COLUMNS)).alias("line"),
        )
        .groupBy(*FILE_KEY)
        .applyInPandasWithState(
            partial(tails.swap_tail, max(1, round(idle_s * 1000))),
            tails.TAILS_SCHEMA,
            tails.STATE_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )


def _tails_to_events(tails_df: DataFrame) -> DataFrame:
    """Convert tails to assembled events. Tails evicted from state have a null offset."""
    first_line = get("tail", 0)
    return tails_df.withColumn(
        "tail", from_json("tail", RAW_LINES_TYPE, LOSSLESS_JSON_OPTIONS)
    ).select(
        *FILE_KEY,
        "known_from",
        "suffices",
        *(first_line[name].alias(name) for name in RAW_LINE_COLUMNS[:-1]),
        concat_ws("\n", "tail.message").alias("message"),
        F.slice("tail", 2, size("tail")).alias("continuations"),
    )


def _get_events_to_reprocess(
    store: KeyedTable,
    tail_events_df: DataFrame,
    lines_df: DataFrame,
    formats: Sequence[LogFormat],
) -> DataFrame:
    """Return the tails in state, plus stored events affected by lines those tails do not cover."""
    bounds_df = tail_events_df.selectExpr(
        *FILE_KEY, "known_from", "byte_offset IS NULL AS released"
    )
    late_lines_df = skew_join(lines_df, bounds_df, FILE_KEY).where(
        "released OR byte_offset < known_from"
    )
    # Materialize the late lines: the lookup scans them three times, and there are few per micro-batch.
    stored_events_df = events_touched_by(
        store, materialize(late_lines_df.select(lines_df.columns)), formats
    )
    open_events_df = tail_events_df.where("byte_offset IS NOT NULL").drop(
        "known_from", "suffices"
    )
    if stored_events_df is None:
        return open_events_df
    return open_events_df.unionByName(
        stored_events_df.drop("day").join(open_events_df, list(LINE_KEY), "left_anti")
    )
