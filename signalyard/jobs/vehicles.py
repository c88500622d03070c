"""Keyed tables for vehicle positions, routes and clusters."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, isnotnull

from signalyard.functions.geo import Box
from signalyard.functions.times import floor_millis, from_micros, to_micros
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import rank_rows
from signalyard.operators.vehicles import (
    CLUSTER_MIN_POINTS,
    CLUSTER_RADIUS_M,
    REPORT_KEY,
    TIME_BUCKET_S,
    cluster_members,
    cluster_summaries,
    deduplicate_reports,
    is_in_viewport_tiles,
    filter_valid_reports,
    with_tile_and_bucket,
)
from signalyard.scratch import cached, materialize
from signalyard.sources.commits import Load
from signalyard.sources.inputs import SCHEMAS
from signalyard.sources.keyed import KeyedTable, Namespace, TableSpec

_BUCKET_MS = TIME_BUCKET_S * 1000

POSITIONS = TableSpec(
    SCHEMAS["vehicle_reports"],
    key=REPORT_KEY,
    newest_by=("report_id",),
    partition_by=f"floor(unix_millis(ts) / {_BUCKET_MS}) * {_BUCKET_MS}",
)
POSITIONS_BY_TILE = TableSpec(
    f"tile_id string, time_id bigint, {SCHEMAS['vehicle_reports']}",
    key=("tile_id", "time_id", "ts", "vehicle_id"),
    partition_by="time_id",
    order_by=("tile_id", "ts desc", "vehicle_id"),
)

ROUTE_NAMES = TableSpec(SCHEMAS["route_infos"], key=("route_id",))
ROUTE_STOPS = TableSpec(SCHEMAS["route_stops"], key=("route_id", "order_id", "stop_id"))

_CLUSTER_BASE_SCHEMA = (
    "time_stamp bigint, cluster_id int, longitude double, latitude double"
)
_HOUR_PARTITION_EXPR = "floor(time_stamp / 3600000)"
CLUSTERS = TableSpec(
    f"{_CLUSTER_BASE_SCHEMA}, amount int",
    ("cluster_id", "time_stamp"),
    partition_by=_HOUR_PARTITION_EXPR,
)
CLUSTERS_BY_TILE = TableSpec(
    f"{_CLUSTER_BASE_SCHEMA}, amount int, tile_id string",
    key=("tile_id", "cluster_id", "time_stamp"),
    partition_by=_HOUR_PARTITION_EXPR,
)
CLUSTER_MEMBERS = TableSpec(
    f"{_CLUSTER_BASE_SCHEMA}, vehicle_id string",
    key=("cluster_id", "time_stamp", "vehicle_id"),
    partition_by=_HOUR_PARTITION_EXPR,
)


class PositionStore:
    """Deduplicated vehicle reports, stored in both ``positions`` and ``positions_by_tile``."""

    def __init__(self, namespace: Namespace):
        self.by_vehicle = namespace.create_table("positions", POSITIONS)
        self.by_tile = namespace.create_table("positions_by_tile", POSITIONS_BY_TILE)

    def load(self, reports: DataFrame, load: Load | None = None) -> None:
        """Upsert the valid ``reports``, deleting corrected positions from their previous tile."""
        with cached(deduplicate_reports(reports)) as deduplicated:
            self._upsert(deduplicated, load)

    def _upsert(self, deduplicated: DataFrame, load: Load | None) -> None:
        partitions = self.by_vehicle.partitions_of(deduplicated)
        stored = self.by_vehicle.scan(
            partitions, matching=deduplicated.select(*REPORT_KEY)
        )
        previous = with_tile_and_bucket(stored).selectExpr(
            *REPORT_KEY, "struct(report_id, tile_id) AS old"
        )
        updates = (
            with_tile_and_bucket(deduplicated)
            .join(previous, list(REPORT_KEY), "left")
            .filter("old IS NULL OR report_id > old.report_id")
        )
        with cached(updates):
            moved = updates.filter("tile_id != old.tile_id")
            stale_entries = moved.withColumn("tile_id", col("old.tile_id"))
            # Write the tile table first: retrying it after a failure requires the previous positions.
            self.by_tile.upsert(updates, load, delete=stale_entries, unique=True)
            self.by_vehicle.upsert(updates, load, unique=True)

    def newest_bucket(self) -> datetime:
        """Return the start of the latest non-empty time bucket, or the epoch if there is none."""
        return from_micros(max(map(int, self.by_tile.partitions()), default=0) * 1000)

    def in_viewport(self, viewport: Box, start: datetime, end: datetime) -> DataFrame:
        """Return positions in the ``viewport`` tiles for the time buckets from ``start`` to ``end``.

        Only those buckets are read. ``rank`` orders rows newest first within each tile and bucket.
        """
        first_bucket, last_bucket = (
            to_micros(ts) // 1000 // _BUCKET_MS for ts in (start, end)
        )
        partitions = self.by_tile.partitions()
        buckets = [
            name
            for name in partitions
            if first_bucket <= int(name) // _BUCKET_MS <= last_bucket
        ]
        positions = self.by_tile.scan(buckets).filter(is_in_viewport_tiles(viewport))
        return rank_rows(
            positions, [desc("ts"), asc("vehicle_id")], ["tile_id", "time_id"]
        )


def load_routes(stops: DataFrame, route_names: DataFrame, namespace: Namespace) -> None:
    """Upsert into the ``route_names`` and ``route_stops`` tables; stops are stored in route order."""
    for name, spec, df in (
        ("route_names", ROUTE_NAMES, route_names),
        ("route_stops", ROUTE_STOPS, stops),
    ):
        table = namespace.create_table(name, spec)
        table.upsert(df)
        table.compact()


def list_routes(namespace: Namespace) -> DataFrame:
    """Return each stored stop with its route name and its ``position`` along the route."""
    stops = namespace.table("route_stops", ROUTE_STOPS).scan()
    route_names = (
        namespace.table("route_names", ROUTE_NAMES)
        .scan()
        .toDF("route_id", "route_name")
    )
    ranked_stops = rank_rows(
        stops, [col("order_id"), col("stop_id")], ["route_id"], "position"
    )
    return skew_join(
        ranked_stops.withColumnRenamed("display_name", "stop_name"),
        route_names,
        ["route_id"],
        "left",
    )


def store_clusters(
    reports: DataFrame,
    namespace: Namespace,
    radius_m: float = CLUSTER_RADIUS_M,
    min_points: int = CLUSTER_MIN_POINTS,
) -> None:
    """Cluster ``reports`` per minute and write to ``clusters``, ``clusters_by_tile`` and
    ``cluster_members``, overwriting any existing rows for those minutes."""
    clustered = cluster_members(reports, radius_m, min_points)
    members = materialize(clustered.filter(isnotnull("cluster_id")))
    summaries = cluster_summaries(members)
    minutes = (
        filter_valid_reports(reports)
        .select(floor_millis("ts", 60).alias("time_stamp"))
        .distinct()
    )
    for name, spec, df in (
        ("cluster_members", CLUSTER_MEMBERS, members),
        ("clusters", CLUSTERS, summaries),
        ("clusters_by_tile", CLUSTERS_BY_TILE, summaries),
    ):
        _replace_minutes(namespace.create_table(name, spec), df, minutes)


def _replace_minutes(table: KeyedTable, df: DataFrame, minutes: DataFrame) -> None:
    partitions = table.partitions_of(minutes)
    unchanged_rows = skew_join(
        table.scan(partitions), minutes, ["time_stamp"], "left_anti"
    )
    table.replace(
        df.select(*unchanged_rows.columns).unionByName(unchanged_rows), partitions
    )
