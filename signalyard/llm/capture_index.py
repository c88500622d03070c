"""Index the captures of a WARC collection by URL and time, using an external merge sort.

Each archive's captures are sorted within their input partition and materialized as a sorted run. The
runs are then range-partitioned into partitions of bounded size, and one task per partition merges its
segment of every run with a loser tree. A URL with too many captures for one range spans several.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from signalyard.llm.loser_tree import merge_runs
from signalyard.llm.urls import surt_key
from signalyard.scratch import materialize, materialize_with_count

_SORT_COLUMNS = ("url_key", "micros", "page_rank", "archive", "offset")
_MAX_PAGE_RANK = 2**63 - 1
_KEYS_PER_READ = 1_024


def build_capture_index(
    captures: DataFrame, captures_per_merge: int = 250_000
) -> DataFrame:
    """Sort the output of ``read_captures`` by URL key and capture time.

    Adds ``url_key``, ``position`` (zero-based, across the whole index) and ``version`` (one-based,
    within the URL's history). Ties are broken by page id, nulls last, and then by archive and offset,
    so duplicate records get consecutive versions. Empty input produces an empty result.
    """
    sort_keys = {
        "url_key": surt_key(col("url")),
        "micros": unix_micros("fetched_at"),
        "page_rank": coalesce("page_id", lit(_MAX_PAGE_RANK)),
    }
    runs, row_count = materialize_with_count(
        captures.withColumns(sort_keys)
        .sortWithinPartitions("archive", *_SORT_COLUMNS)
        .withColumn("place_in_run", monotonically_increasing_id())
    )
    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    ranges = runs.repartitionByRange(
        max(parallelism, row_count // captures_per_merge + 1), *_SORT_COLUMNS
    )
    schema = StructType(
        [*runs.schema, *StructType.fromDDL("position bigint, version bigint")]
    )
    merged = materialize(
        # A shuffle does not preserve row order, so restore the order of each run segment.
        ranges.sortWithinPartitions("place_in_run")
        .mapInArrow(_merge_range, schema)
        .withColumn("range", spark_partition_id())
    )
    version_offset = when(
        col("url_key") == col("open_key"), col("open_versions")
    ).otherwise(0)
    return merged.join(_compute_range_offsets(merged), "range").select(
        (col("position") + col("earlier")).alias("position"),
        "url_key",
        (col("version") + version_offset).alias("version"),
        *captures.columns,
    )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Return each range's row offset, the last URL key before it, and that key's running capture count."""
    range_stats = merged.groupBy("range").agg(
        F.count("*").alias("size"), F.max(struct("url_key", "version")).alias("last")
    )
    by_range = Window.orderBy("range")
    by_last_key = Window.partitionBy("last.url_key").orderBy("range")
    return range_stats.withColumn(
        "versions", F.sum("last.version").over(by_last_key)
    ).select(
        "range",
        (F.sum("size").over(by_range) - col("size")).alias("earlier"),
        lag("last.url_key").over(by_range).alias("open_key"),
        lag("versions").over(by_range).alias("open_versions"),
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the run segments in one range partition and assign partition-local positions and versions."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    keys = table.select(_SORT_COLUMNS)
    runs = [
        _read_keys(keys, start, end)
        for start, end in pairwise(_find_run_boundaries(table["archive"]))
    ]
    merged = table.take(np.fromiter((key[-1] for key in merge_runs(runs)), np.int64))
    positions = np.arange(len(merged))
    url_boundaries = _find_run_boundaries(merged["url_key"])
    versions = positions - np.repeat(url_boundaries[:-1], np.diff(url_boundaries)) + 1
    numbered = merged.append_column("position", [positions]).append_column(
        "version", [versions]
    )
    yield from numbered.to_batches()


def _find_run_boundaries(values: pa.ChunkedArray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(0, pc.run_end_encode(values.combine_chunks()).run_ends)


def _read_keys(keys: pa.Table, start: int, end: int) -> Iterator[tuple]:
    """Yield ``(*sort_key, row_index)`` for each row of a run, converting to Python objects in batches."""
    for offset in range(start, end, _KEYS_PER_READ):
        batch = keys.slice(offset, min(_KEYS_PER_READ, end - offset))
        yield from zip(*(column.to_pylist() for column in batch.columns), count(offset))
