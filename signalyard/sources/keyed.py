"""Merge-on-read tables with a primary key, stored as plain Parquet.

Parquet has no MERGE, so each load is written as a new layer of files and published atomically by a
single commit file. Write cost scales with the load rather than the table, readers never see partial
loads, and an interrupted load leaves the table unchanged. Reading a partition with multiple layers
requires a shuffle on the key; compaction persists the merged result.

Layers and commit files that are written and superseded in the same run are deleted after a grace
period, which bounds storage for streaming tables. Files from previous runs are never deleted.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lead, lit, max_by, struct
from pyspark.sql.types import StructType

from signalyard.session import file_listing_settings, partitioned_write_settings
from signalyard.sources.commits import Commit, CommitLog, Layer, Load
from signalyard.sources.files import GRACE_PERIOD_S, FileSystem, RetiredPaths

_UNPARTITIONED = ""
_PARTITION_DIR_PREFIX = "partition="


@dataclass(frozen=True)
class TableSpec:
    """The definition of a keyed table.

    Attributes:
        schema: The table schema as a DDL string.
        key: The primary key columns.
        newest_by: Ordering columns for deduplication. The row with the greatest values is kept for
            each key, with ties going to the later load.
        summed: Sum the non-key columns for each key instead of deduplicating.
        partition_by: A SQL expression determined by the key. Each value gets its own directories.
        order_by: The sort order within files, as ``"column"`` or ``"column desc"``. Defaults to
            the key.
        merge_at: Compaction threshold. Once a partition has this many layers of one generation,
            they are merged into a single layer of the next generation, so a row is rewritten about
            ``log n`` times over ``n`` loads.
    """

    schema: str
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    summed: bool = False
    partition_by: str | None = None
    order_by: tuple[str, ...] = ()
    merge_at: int = 8


class KeyedTable:
    """A handle to the table at ``path``. Snapshots stay readable for ``grace_s`` once superseded."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        grace_s: float = GRACE_PERIOD_S,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._schema = StructType.fromDDL(spec.schema)
        self._files = FileSystem(spark.sparkContext, path)
        self._log = CommitLog(self._files, f"{self.path}/commits", grace_s)
        self._retired = RetiredPaths(grace_s)

    def create(self) -> "KeyedTable":
        """Create the table if it does not exist, and return it."""
        commit = self._log.latest()
        if commit.schema is None:
            self._log.append(commit, schema=self._schema.simpleString())
        return self

    def partitions(self) -> list[str]:
        """Return the sorted names of the existing partitions."""
        return sorted({layer.partition for layer in self._current().layers})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the existing partitions that ``rows`` would be written to."""
        existing_partitions = self.partitions()
        if not existing_partitions or not self.spec.partition_by:
            return existing_partitions
        target_partitions = {
            name for (name,) in rows.select(self._partition()).distinct().collect()
        }
        return [name for name in existing_partitions if name in target_partitions]

    def progress(self, writer: str) -> int | None:
        """Return the last load number committed by ``writer``, or None if there is none."""
        return self.writers().get(writer)

    def writers(self) -> dict[str, int]:
        """Return the last committed load number for each writer."""
        return self._current().progress

    def commit_id(self) -> str:
        """Return the unique ID of the table's current commit."""
        return self._current().id

    def scan(
        self,
        partitions: Iterable[str] | None = None,
        matching: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Read the current snapshot of the table. Later loads do not affect the result.

        Args:
            partitions: Read only these partitions.
            matching: A DataFrame of key columns to semi-join against.
            where: A predicate applied before layers are merged. If a row satisfies it, any row that
                supersedes that row must also satisfy it.
        """
        layer_groups = self._current().by_partition(partitions).values()
        df = self._read(
            [layers[0] for layers in layer_groups if len(layers) == 1], matching
        ).filter(where)
        if layers_to_merge := [
            layer for layers in layer_groups if len(layers) > 1 for layer in layers
        ]:
            df = df.unionByName(
                self._resolve(self._read(layers_to_merge, matching).filter(where))
            )
        return df.filter("NOT _deleted").drop("_version", "_deleted")

    def lookup(self, **key_values) -> DataFrame:
        """Read the rows matching a full or partial primary key."""
        if not key_values or not key_values.keys() <= set(self.spec.key):
            raise ValueError(f"look rows up by columns of the key {self.spec.key}")
        df = self.scan(self._partitions_fixed_by(key_values))
        for name, value in key_values.items():
            df = df.filter(col(name) == value)
        return df

    def upsert(
        self,
        rows: DataFrame,
        load: Load | None = None,
        delete: DataFrame | None = None,
        unique: bool = False,
        arranged: bool = False,
    ) -> list[str]:
        """Merge ``rows`` into the table and return the partitions that changed.

        Rows with a null in any key or ``newest_by`` column are dropped.

        Args:
            rows: The rows to insert or update.
            load: Idempotency token. The write is skipped if this load is already committed.
            delete: Keys to delete in the same commit. They must not appear in ``rows``.
            unique: The caller guarantees that ``rows`` has no duplicate keys, which avoids a shuffle.
            arranged: With ``unique``, the caller guarantees that each task has a moderate number of
                rows spanning few table partitions, so they are written without rebalancing.
        """
        if delete is not None and (self.spec.summed or self.spec.newest_by):
            raise ValueError("keys can be deleted only where the later load wins")
        base = self._current()
        if base.holds(load):
            return []
        versioned_df = self._stamp(rows, base, delete)
        added = (
            self._write(versioned_df, arranged=arranged)
            if unique
            else self._write(self._merge(versioned_df))
        )
        self._commit(base, added, [], load)
        self._merge_generations()
        return [layer.partition for layer in added]

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        load: Load | None = None,
    ) -> None:
        """Overwrite ``partitions`` (default: all) with ``rows``, which must have unique keys."""
        base = self._current()
        if not base.holds(load):
            added = self._write(self._stamp(rows, base))
            self._commit(base, added, base.layers_of(partitions), load)

    def delete_where(
        self, condition: Column, to_rewrite: Iterable[str], to_drop: Iterable[str] = ()
    ) -> None:
        """Atomically delete matching rows from partitions ``to_rewrite`` and drop those in ``to_drop``.

        Single-layer files are already partitioned, so their remaining rows need no shuffle.
        """
        base, to_rewrite = self._current(), set(to_rewrite)
        all_single_layer = all(
            len(layers) == 1 for layers in base.by_partition(to_rewrite).values()
        )
        retained_df = self._stamp(
            self.scan(to_rewrite).filter(~condition.eqNullSafe(True)), base
        )
        self._commit(
            base,
            self._write(retained_df, arranged=all_single_layer),
            base.layers_of(to_rewrite.union(to_drop)),
        )

    def compact(self) -> None:
        """Compact each multi-layer partition into one layer so it can be read without a shuffle."""
        layers_by_partition = self._current().by_partition()
        if to_compact := [
            name for name, layers in layers_by_partition.items() if len(layers) > 1
        ]:
            self.replace(self.scan(to_compact), to_compact)

    def drop_partitions(self, partitions: Iterable[str]) -> None:
        """Drop entire partitions without reading or writing any rows."""
        base = self._current()
        if removed := base.layers_of(partitions):
            self._commit(base, [], removed)

    def vacuum(self) -> list[str]:
        """Delete unreferenced data files immediately. Earlier scans must have finished.

        Only directories written in this run are deleted. Unreferenced directories from previous
        runs are returned for a storage administrator to purge.
        """
        referenced_dirs = {layer.folder for layer in self._log.latest().layers}
        unreferenced_dirs = [
            layer.folder
            for name in self._files.names(f"{self.path}/data")
            for layer in self._layers_in(f"data/{name}")
            if layer.folder not in referenced_dirs
        ]
        return [
            f"{self.path}/{layer_dir}"
            for layer_dir in unreferenced_dirs
            if not self._discard(layer_dir)
        ]

    def _commit(
        self,
        base: Commit,
        added: list[Layer],
        removed: list[Layer],
        load: Load | None = None,
    ) -> None:
        self._log.swap_layers(base, added, removed, load)
        for layer_dir in self._retired.exchange([layer.folder for layer in removed]):
            self._discard(layer_dir)

    def _discard(self, layer_dir: str) -> bool:
        """Delete a layer written in this run, and its write's output directory if no layers remain."""
        was_deleted = self._files.discard(f"{self.path}/{layer_dir}")
        parent_dir = layer_dir.rpartition("/")[0]
        if was_deleted and not self._layers_in(parent_dir):
            self._files.discard(f"{self.path}/{parent_dir}")
        return was_deleted

    def _partitions_fixed_by(self, key_values: dict) -> list[str] | None:
        """Prune partitions using ``key_values``, or return None if a required column is missing."""
        source_cols = set(
            re.findall(r"\w+", self.spec.partition_by or "")
        ).intersection(self.spec.key)
        if not source_cols <= key_values.keys():
            return None
        literals = {
            name: lit(key_values[name]).cast(self._schema[name].dataType)
            for name in source_cols
        }
        return self.partitions_of(self.spark.range(1).withColumns(literals))

    def _current(self) -> Commit:
        commit = self._log.latest()
        if commit.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if commit.schema != self._schema.simpleString():
            raise ValueError(
                f"the table at {self.path} has other columns: {commit.schema}"
            )
        return commit

    def _partition(self) -> Column:
        return expr(self.spec.partition_by).cast("string")

    def _read(
        self, layers: list[Layer], matching: DataFrame | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.spec.schema}, _version bigint, _deleted boolean"
        )
        paths = [f"{self.path}/{layer.folder}" for layer in layers]
        with file_listing_settings(self.spark):
            df = reader.parquet(*paths, recursiveFileLookup=True)
        if not layers:
            # limit(0) marks the relation as empty so the optimizer can prune joins and unions on it.
            return df.limit(0)
        return (
            df if matching is None else df.join(matching, matching.columns, "left_semi")
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        """Reduce versioned rows to one per key by summing them or keeping the latest."""
        grouped = rows.groupBy(*self.spec.key)
        value_cols = [name for name in self._schema.names if name not in self.spec.key]
        if self.spec.summed:
            sums = [F.sum(name).alias(name) for name in value_cols]
            version = F.max("_version").alias("_version")
            deleted = lit(False).alias("_deleted")
            return grouped.agg(*sums, version, deleted)
        latest_record = max_by(
            struct(*value_cols, "_version", "_deleted"),
            struct(*self.spec.newest_by, "_version"),
        )
        return grouped.agg(latest_record.alias("_winner")).select(
            *self.spec.key, "_winner.*"
        )

    def _resolve(self, rows: DataFrame) -> DataFrame:
        """Merge rows like ``_merge``, given that keys are already unique within each layer.

        Map-side aggregation has nothing to combine, so use a window, which sorts only once and
        shuffles only the columns that the reader selects.
        """
        if self.spec.summed:
            return self._merge(rows)
        version_window = Window.partitionBy(*self.spec.key).orderBy(
            *self.spec.newest_by, "_version"
        )
        with_successor_df = rows.withColumn(
            "_successor", lead("_version").over(version_window)
        )
        return with_successor_df.filter("_successor IS NULL").drop("_successor")

    def _merge_generations(self) -> None:
        for generation in count():
            base, layers_to_merge = self._current(), []
            for layers in base.by_partition().values():
                generation_layers = [
                    layer for layer in layers if layer.generation == generation
                ]
                if len(generation_layers) >= max(2, self.spec.merge_at):
                    layers_to_merge += generation_layers
            if not layers_to_merge:
                return
            added = self._write(
                self._merge(self._read(layers_to_merge)), generation + 1
            )
            self._commit(base, added, layers_to_merge)

    def _stamp(
        self, rows: DataFrame, base: Commit, delete: DataFrame | None = None
    ) -> DataFrame:
        """Cast rows and tombstones to the storage schema, versioned for the commit after ``base``."""
        rows = rows.withColumn("_deleted", lit(False))
        if delete is not None:
            rows = rows.unionByName(delete.withColumn("_deleted", lit(True)), True)
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._schema
        ]
        versioned_df = rows.selectExpr(
            *cast_exprs, f"{base.version + 1}L AS _version", "_deleted"
        )
        return versioned_df.dropna(subset=[*self.spec.key, *self.spec.newest_by])

    def _write(
        self, rows: DataFrame, generation: int = 0, arranged: bool = False
    ) -> list[Layer]:
        sort_cols = [
            desc(name.removesuffix(" desc")) if name.endswith(" desc") else asc(name)
            for name in self.spec.order_by or self.spec.key
        ]
        if self.spec.partition_by:
            rows = rows.withColumn("partition", self._partition())
            if not arranged:
                # Rebalance to avoid small files while still splitting oversized partitions.
                rows = rows.hint("rebalance", "partition")
            writer = rows.sortWithinPartitions(
                "partition", *sort_cols
            ).write.partitionBy("partition")
        else:
            writer = rows.sortWithinPartitions(*sort_cols).write
        output_dir = f"data/{uuid.uuid4().hex[:16]}"
        self._files.claim(f"{self.path}/{output_dir}")
        with partitioned_write_settings(rows.sparkSession):
            writer.parquet(f"{self.path}/{output_dir}")
        layers = self._layers_in(output_dir, generation)
        if not layers:
            self._files.discard(f"{self.path}/{output_dir}")
        return layers

    def _layers_in(self, directory: str, generation: int = 0) -> list[Layer]:
        if not self.spec.partition_by:
            return [Layer(_UNPARTITIONED, directory, generation)]
        return [
            Layer(
                unquote(name.removeprefix(_PARTITION_DIR_PREFIX)),
                f"{directory}/{name}",
                generation,
            )
            for name in self._files.names(f"{self.path}/{directory}")
            if name.startswith(_PARTITION_DIR_PREFIX)
        ]


class Namespace:
    """A directory of keyed tables, created along with its first table."""

    def __init__(self, spark: SparkSession, path: str, grace_s: float = GRACE_PERIOD_S):
        if not path:
            raise ValueError("the namespace needs a location")
        self.spark = spark
        self.path = path.rstrip("/")
        self._grace_s = grace_s
        self._files = FileSystem(spark.sparkContext, path)

    def table(self, name: str, spec: TableSpec) -> KeyedTable:
        """Return a handle to the table ``name``, which may not exist yet."""
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"{name!r} is not a valid table name")
        return KeyedTable(self.spark, f"{self.path}/{name}", spec, self._grace_s)

    def create_table(self, name: str, spec: TableSpec) -> KeyedTable:
        """Create the namespace and the table ``name`` if they do not exist, and return the table."""
        return self.table(name, spec).create()

    def table_names(self) -> list[str]:
        names = self._files.names(self.path)
        return [name for name in names if self._log(name).latest().schema is not None]

    def drop(self) -> None:
        """Drop all tables. As with SQL external tables, the data files are not deleted."""
        for name in self.table_names():
            commit_log = self._log(name)
            commit_log.append(commit_log.latest(), schema=None, layers=[], progress={})

    def _log(self, name: str) -> CommitLog:
        return CommitLog(self._files, f"{self.path}/{name}/commits")
