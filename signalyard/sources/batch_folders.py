"""Hashtag counts as text: one ``<prefix>-<batch_ms>`` directory of ``hashtag count`` lines per batch.

A directory is committed once it contains ``_SUCCESS``, and its files are immutable. When late counts
arrive for a published batch, a merged and re-ranked directory replaces it and the previous version is
archived. A journal records versions in commit order, so readers need not list old directories.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    struct,
    substr,
    url_decode,
)

from signalyard.operators.hashtags import merge_counts, ranking_order, top_hashtags
from signalyard.operators.ordered import add_preceding_sums
from signalyard.session import file_listing_settings, partitioned_write_settings
from signalyard.sources.commits import highest_number
from signalyard.sources.files import FileSystem

SUCCESS_MARKER = "_SUCCESS"
# Percent-encodings for characters that would break the line format.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))
_IO_THREADS = 8


def format_count_line() -> Column:
    """Format the ``hashtag`` and ``count`` columns as a text line."""
    text = col("hashtag")
    for char, escaped in _ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    return concat_ws(" ", text, col("count"))


def first_lines(counts_df: DataFrame, num_lines: int = 10) -> DataFrame:
    """Return the first ``num_lines`` output lines of each batch as ``(batch_ms, rank, line)``."""
    top_df = top_hashtags(counts_df, num_lines, by=["batch_ms"])
    return top_df.select("batch_ms", "rank", format_count_line().alias("line"))


def _parse_hashtag(line: Column) -> Column:
    text = regexp_replace(line, r" [^ ]*\z", "")
    for char, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return text


def _parallel_map(func: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(_IO_THREADS) as pool:
        return list(pool.map(func, items))


class BatchVersion(NamedTuple):
    """A version of a batch directory, identified by its part file names."""

    batch_ms: int
    parts: tuple[str, ...]


class BatchFolders:
    """Batch directories that share ``prefix``. Supports a single writer and multiple readers."""

    def __init__(self, spark: SparkSession, prefix: str):
        parent, _, self._name = prefix.rpartition("/")
        if not parent or not self._name:
            raise ValueError(
                f"expected a prefix of the form <folder>/<name>, got {prefix!r}"
            )
        self.spark = spark
        self.prefix = prefix
        self._own = f"{parent}/_{self._name}"
        self._files = FileSystem(spark.sparkContext, prefix)

    def is_published(self, write_id: str) -> bool:
        staging_dir = f"{self._own}/staging/{write_id}"
        return self._files.exists(staging_dir) and not self._files.exists(
            f"{staging_dir}/entry.json"
        )

    def publish(self, counts_df: DataFrame, write_id: str) -> None:
        """Merge ``(batch_ms, hashtag, count)`` rows into their directories, preserving rank order.

        ``write_id`` is an idempotency key. Retrying with the same ID completes an interrupted
        write and never double-counts.
        """
        if self.is_published(write_id):
            return
        staging_dir = f"{self._own}/staging/{write_id}"
        if not self._files.exists(staging_dir):
            self._stage(counts_df, staging_dir)
        added, replaced = self._read_entry(f"{staging_dir}/entry.json")
        replaced_by_batch = {version.batch_ms: version for version in replaced}
        _parallel_map(
            partial(self._move_into_place, staging_dir, replaced_by_batch), added
        )
        self._add_to_journal(f"{staging_dir}/entry.json")

    def mark(self, batches: Iterable[int]) -> None:
        """Commit the new directories that the caller wrote directly for ``batches``."""

        def mark_complete(batch_ms: int) -> BatchVersion:
            self._files.write_text(f"{self.prefix}-{batch_ms}/{SUCCESS_MARKER}")
            return self._marked_version(batch_ms)

        entry_path = f"{self._own}/staging/{uuid.uuid4().hex}.json"
        self._files.write_text(
            entry_path, json.dumps([_parallel_map(mark_complete, batches), []])
        )
        self._add_to_journal(entry_path)

    def keeps_journal(self) -> bool:
        """Return whether the directories come from ``publish`` or ``mark``, not an external writer."""
        return self._files.exists(self._own)

    def journal_length(self) -> int:
        return highest_number(
            lambda entry_number: self._files.exists(self._journal_file(entry_number))
        )

    def changes(self, after: int, until: int) -> DataFrame:
        """Return ``(batch_ms, hashtag, count)`` deltas for journal entries in ``(after, until]``."""
        added, replaced = set(), set()
        for entry_number in range(after + 1, until + 1):
            new_versions, old_versions = self._read_entry(
                self._journal_file(entry_number)
            )
            added.update(new_versions)
            replaced.update(old_versions)
        retractions_df = self.read_lines(replaced - added).withColumn(
            "count", -col("count")
        )
        return self.read_lines(added - replaced).unionByName(retractions_df)

    def list_marked(self) -> list[BatchVersion]:
        """Return the current version of each committed batch, using a full directory listing."""
        path_pattern = re.compile(rf"/{re.escape(self._name)}-(-?\d+)/([^/]+)$")
        files_by_batch = defaultdict(list)
        for match in map(
            path_pattern.search,
            self._files.glob(f"{self.prefix}-*/{{{SUCCESS_MARKER},part*}}"),
        ):
            if match:
                files_by_batch[int(match[1])].append(match[2])
        return [
            _build_version(batch_ms, file_names)
            for batch_ms, file_names in files_by_batch.items()
            if SUCCESS_MARKER in file_names
        ]

    def read_lines(
        self, versions: Iterable[BatchVersion], *extra_columns: Column
    ) -> DataFrame:
        """Read ``(batch_ms, hashtag, count)`` and ``extra_columns`` for each line ending in a count."""
        paths = [
            path
            for part_paths in _parallel_map(self._part_files, versions)
            for path in part_paths
        ]
        with file_listing_settings(self.spark):
            lines_df = self.spark.read.text(paths)
        dir_name = url_decode(split_part("_metadata.file_path", lit("/"), lit(-2)))
        return lines_df.select(
            substr(dir_name, lit(len(self._name) + 2)).cast("bigint").alias("batch_ms"),
            _parse_hashtag(col("value")).alias("hashtag"),
            regexp_extract("value", r" (\d+)\z", 1).try_cast("bigint").alias("count"),
            *extra_columns,
        ).filter(col("count").isNotNull())

    def read(self) -> DataFrame:
        """Read all committed batches as ``(batch_ms, hashtag, count, rank)``, ranked by line number."""
        split = struct("_metadata.file_name", "_metadata.file_block_start").alias(
            "split"
        )
        row_id = monotonically_increasing_id().alias("place")
        lines_df = self.read_lines(self.list_marked(), split, row_id)
        numbered_df = add_preceding_sums(
            lines_df, ["batch_ms"], col("place"), col("split"), above=lit(1)
        )
        return numbered_df.selectExpr(
            "batch_ms", "hashtag", "count", "CAST(above + 1 AS int) AS rank"
        )

    def _marked_version(self, batch_ms: int) -> BatchVersion | None:
        file_names = self._files.names(f"{self.prefix}-{batch_ms}")
        return (
            _build_version(batch_ms, file_names)
            if SUCCESS_MARKER in file_names
            else None
        )

    def _aside(self, version: BatchVersion) -> str:
        """Return the archive path used for ``version`` once it has been replaced."""
        version_id = uuid.uuid5(uuid.NAMESPACE_URL, "/".join(version.parts)).hex
        return f"{self._own}/replaced/{version_id}/{self._name}-{version.batch_ms}"

    def _part_files(self, version: BatchVersion) -> list[str]:
        archive_dir = self._aside(version)
        version_dir = (
            archive_dir
            if self._files.exists(archive_dir)
            else f"{self.prefix}-{version.batch_ms}"
        )
        return [f"{version_dir}/{part}" for part in version.parts]

    def _journal_file(self, entry_number: int) -> str:
        return f"{self._own}/journal/{entry_number:012d}.json"

    def _add_to_journal(self, entry_path: str) -> None:
        self._files.make_folder(f"{self._own}/journal")
        self._files.publish(entry_path, self._journal_file(self.journal_length() + 1))

    def _read_entry(self, path: str) -> list[list[BatchVersion]]:
        """Return the added and replaced versions recorded in a journal entry."""
        entry = json.loads(self._files.read_text(path))
        return [
            [BatchVersion(batch_ms, tuple(parts)) for batch_ms, parts in versions]
            for versions in entry
        ]

    def _stage(self, counts_df: DataFrame, staging_dir: str) -> None:
        batches = [
            batch_ms
            for (batch_ms,) in counts_df.select("batch_ms").distinct().collect()
        ]
        replaced = [
            version
            for version in _parallel_map(self._marked_version, batches)
            if version
        ]
        if replaced:
            counts_df = merge_counts(counts_df, self.read_lines(replaced))
        # Range partitioning lets a very large batch span several part files and stay in rank order.
        sort_keys = ["batch_ms", *ranking_order()]
        sorted_df = counts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        temp_dir = f"{staging_dir}-{uuid.uuid4().hex[:8]}"
        with partitioned_write_settings(counts_df.sparkSession):
            sorted_df.select("batch_ms", format_count_line()).write.partitionBy(
                "batch_ms"
            ).text(temp_dir)

        def mark_complete(batch_ms: int) -> BatchVersion:
            file_names = self._files.names(f"{temp_dir}/batch_ms={batch_ms}")
            self._files.write_text(f"{temp_dir}/batch_ms={batch_ms}/{SUCCESS_MARKER}")
            return _build_version(batch_ms, file_names)

        entry_json = json.dumps([_parallel_map(mark_complete, batches), replaced])
        self._files.write_text(f"{temp_dir}/entry.json", entry_json)
        self._files.publish(temp_dir, staging_dir)

    def _move_into_place(
        self,
        staging_dir: str,
        replaced_by_batch: dict[int, BatchVersion],
        version: BatchVersion,
    ) -> None:
        source_dir = f"{staging_dir}/batch_ms={version.batch_ms}"
        target_dir = f"{self.prefix}-{version.batch_ms}"
        if not self._files.exists(source_dir):
            return
        if version.batch_ms in replaced_by_batch and self._files.exists(target_dir):
            archive_dir = self._aside(replaced_by_batch[version.batch_ms])
            self._files.make_folder(archive_dir.rpartition("/")[0])
            self._files.publish(target_dir, archive_dir)
        self._files.publish(source_dir, target_dir)


def _build_version(batch_ms: int, file_names: list[str]) -> BatchVersion:
    return BatchVersion(
        batch_ms, tuple(name for name in file_names if name.startswith("part"))
    )
