"""Merge shipped log lines into multiline events.

Lines have the schema ``(host, source, byte_offset, log_host, read_at, message)`` and are scanned
twice. The first pass assigns each continuation line to its event and collects only those lines. It
partitions files into byte-range blocks so a file of any size is distributed across the cluster. The
second pass deduplicates first lines and joins them to their continuations. No message text is
shuffled in both passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    flatten,
    floor,
    inline,
    isnull,
    lead,
    left,
    length,
    lit,
    rlike,
    size,
    sort_array,
    struct,
    when,
)

from signalyard.functions.text import case_when
from signalyard.operators.log_formats import LogFormat
from signalyard.scratch import materialize

FILE_KEY = ("host", "source")
LINE_KEY = (*FILE_KEY, "byte_offset")
RAW_LINE_COLUMNS = ("byte_offset", "log_host", "read_at", "message")
RAW_LINES_TYPE = (
    "array<struct<byte_offset:bigint,log_host:string,read_at:timestamp,message:string>>"
)
BLOCK_BYTES = 4 << 20


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines redelivered by the log shipper."""
    return lines.dropDuplicates(list(LINE_KEY))


def is_continuation(
    formats: Sequence[LogFormat], text: Column | str = "message"
) -> Column:
    """Return whether a line continues the previous event, according to its format."""
    cases = (
        (col("log_host") == fmt.name, rlike(text, lit(fmt.continuation)))
        for fmt in formats
        if fmt.continuation
    )
    return coalesce(case_when(cases), lit(False))


def merge_multiline_events(
    lines: DataFrame, formats: Sequence[LogFormat], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per event, with the columns of its first line and the full text in ``message``.

    ``continuations`` holds the remaining lines. Continuations at the start of a file form their own event.
    """
    continues_event = is_continuation(formats)
    empty_array = array().cast(RAW_LINES_TYPE)
    # Duplicates are rare, so repartition first: an extra sort before the shuffle would save nothing.
    starts = deduplicate_lines(
        lines.filter(~continues_event)
        .select(*FILE_KEY, *RAW_LINE_COLUMNS)
        .repartition(*LINE_KEY)
    )
    if not any(fmt.continuation for fmt in formats):
        return starts.withColumn("continuations", empty_array)
    continuations = coalesce("continuations", empty_array)
    log_host, read_at, message = (
        coalesce(name, f"opener.{name}") for name in RAW_LINE_COLUMNS[1:]
    )
    return starts.join(
        _collect_continuations(lines, continues_event, block_bytes),
        list(LINE_KEY),
        "full",
    ).select(
        *LINE_KEY,
        log_host.alias("log_host"),
        read_at.alias("read_at"),
        concat_ws("\n", message, continuations["message"]).alias("message"),
        continuations.alias("continuations"),
    )


def line_count() -> Column:
    """Return the number of lines in a merged event."""
    return size("continuations") + 1


def first_line() -> Column:
    """Return a merged event's ``message`` truncated to its first line."""
    continuation_length = length(concat_ws("\n", lit(""), "continuations.message"))
    return left("message", length("message") - continuation_length)


def split_events(events: DataFrame) -> DataFrame:
    """Explode merged ``events`` back into their original lines."""
    lines = array_prepend("continuations", struct(*RAW_LINE_COLUMNS))
    return events.withColumn("message", first_line()).select(*FILE_KEY, inline(lines))


def _collect_continuations(
    lines: DataFrame, continues_event: Column, block_bytes: int
) -> DataFrame:
    """Return ``(host, source, byte_offset, opener, continuations)`` per event with continuation lines.

    ``opener`` is the event's first line if that is itself a continuation line, and null otherwise.
    """
    offset, block, start, continuations = map(
        col, ("byte_offset", "block", "start", "rest")
    )
    block_window = Window.partitionBy(*FILE_KEY, block).orderBy(offset)
    is_start = isnull("line")
    boundary_columns = {
        "start": F.max(when(is_start, offset)).over(block_window),
        "closes_block": lead(offset).over(block_window).isNull(),
    }
    fragments = materialize(
        lines.select(
            *LINE_KEY, when(continues_event, struct(*RAW_LINE_COLUMNS)).alias("line")
        )
        .withColumn("block", floor(offset / block_bytes))
        .withColumns(boundary_columns)
        .filter(~is_start | col("closes_block"))
        .groupBy(*FILE_KEY, block, start)
        .agg(collect_set("line").alias("piece"))
    )
    # A fragment with no start offset belongs to the last event that starts in an earlier block.
    preceding_blocks = (
        Window.partitionBy(*FILE_KEY)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts = fragments.groupBy(*FILE_KEY, block).agg(F.max(start).alias("start"))
    previous_starts = last_starts.select(
        *FILE_KEY, block, F.max(start).over(preceding_blocks).alias("open")
    )
    leading_fragments = fragments.filter(start.isNull()).join(
        previous_starts, [*FILE_KEY, "block"]
    )
    return (
        fragments.filter(start.isNotNull() & (size("piece") > 0))
        .unionByName(leading_fragments.withColumn("start", col("open")).drop("open"))
        .groupBy(*FILE_KEY, start)
        .agg(sort_array(flatten(collect_list("piece"))).alias("rest"))
        .select(
            *FILE_KEY,
            coalesce(start, continuations[0]["byte_offset"]).alias("byte_offset"),
            when(start.isNull(), continuations[0]).alias("opener"),
            expr("IF(start IS NULL, slice(rest, 2, size(rest)), rest)").alias(
                "continuations"
            ),
        )
    )
