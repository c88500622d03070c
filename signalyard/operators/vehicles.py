"""Vehicle positions: report validation and deduplication, tracks, tiles, clusters and stop visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from signalyard.functions.geo import (
    WORLD_BOUNDS,
    Box,
    haversine_distance_m,
    to_cartesian,
    tile_id,
    tile_x,
    tile_y,
)
from signalyard.functions.times import floor_millis, floor_time
from signalyard.operators.density import cluster_points
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import add_previous_value, top_rows
from signalyard.operators.proximity import proximity_join
from signalyard.scratch import materialize

ZOOM = 15
TIME_BUCKET_S = 900
CLUSTER_RADIUS_M = 200
CLUSTER_MIN_POINTS = 3
STOP_RADIUS_M = 50
REPORT_KEY = ("vehicle_id", "ts")
# Vehicle tracks and stop arrivals are processed in time slices of this length.
_SLICE_S = 1800


def is_in_box(box: Box) -> Column:
    """Check whether a row's ``longitude`` and ``latitude`` are in ``box``. NaN never matches."""
    return box.contains(col("longitude"), col("latitude"))


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a vehicle id, a timestamp and valid coordinates."""
    return reports.filter(
        isnotnull("vehicle_id") & isnotnull("ts") & is_in_box(WORLD_BOUNDS)
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the last-written valid report (highest ``report_id``) per vehicle and timestamp."""
    value_cols = [name for name in reports.columns if name not in REPORT_KEY]
    latest = max_by(struct(*value_cols), "report_id").alias("last")
    return (
        filter_valid_reports(reports)
        .groupBy(*REPORT_KEY)
        .agg(latest)
        .select(*REPORT_KEY, "last.*")
    )


def position_tile_id(zoom: int = ZOOM) -> Column:
    return tile_id(col("longitude"), col("latitude"), zoom)


def with_tile_and_bucket(positions: DataFrame) -> DataFrame:
    """Add ``tile_id`` and ``time_id`` (the start of the 15-minute bucket in epoch milliseconds)."""
    return positions.withColumns(
        {"tile_id": position_tile_id(), "time_id": floor_millis("ts", TIME_BUCKET_S)}
    )


def is_in_viewport_tiles(viewport: Box) -> Column:
    """Check whether a position with a ``tile_id`` lies in a tile that intersects ``viewport``."""
    west, south, east, north = (
        lit(float(edge))
        for edge in (viewport.west, viewport.south, viewport.east, viewport.north)
    )
    # Tile ids increase to the south and east, so this range covers every viewport tile and can be
    # pushed down to the scan.
    in_key_range = col("tile_id").between(
        tile_id(west, north, ZOOM), tile_id(east, south, ZOOM)
    )
    in_x_range = tile_x(col("longitude"), ZOOM).between(
        tile_x(west, ZOOM), tile_x(east, ZOOM)
    )
    in_y_range = tile_y(col("latitude"), ZOOM).between(
        tile_y(north, ZOOM), tile_y(south, ZOOM)
    )
    return in_key_range & in_x_range & in_y_range


def recent_tracks(reports: DataFrame, max_positions: int | None) -> DataFrame:
    """Return each vehicle's latest ``max_positions`` deduplicated reports (all if None), with a
    1-based ``recency`` rank and the ``track_length`` of its full history."""
    if max_positions is not None and max_positions < 1:
        raise ValueError("the number of positions must be positive")
    latest = top_rows(
        deduplicate_reports(reports),
        [desc("ts")],
        max_positions or 0,
        ["vehicle_id"],
        "recency",
    )
    length = count_distinct("ts").alias("track_length")
    return skew_join(
        latest,
        filter_valid_reports(reports).groupBy("vehicle_id").agg(length),
        ["vehicle_id"],
    )


def cluster_members(
    reports: DataFrame,
    radius_m: float = CLUSTER_RADIUS_M,
    min_points: int = CLUSTER_MIN_POINTS,
) -> DataFrame:
    """Cluster vehicles per minute, using each vehicle's latest position in that minute.

    Returns ``(time_stamp, vehicle_id, cluster_id, role, neighbours, longitude, latitude)``, where
    ``time_stamp`` is the start of the minute in epoch milliseconds.
    """
    latest_position = max_by(struct("longitude", "latitude"), struct("ts", "report_id"))
    points = (
        filter_valid_reports(reports)
        .groupBy(floor_millis("ts", 60).alias("scene"), col("vehicle_id").alias("id"))
        .agg(latest_position.alias("last"))
        .select("scene", "id", "last.*")
    )
    return cluster_points(points, radius_m, min_points).selectExpr(
        "scene AS time_stamp",
        "id AS vehicle_id",
        "CAST(cluster_id AS int) AS cluster_id",
        "role",
        "CAST(neighbours AS int) AS neighbours",
        "longitude",
        "latitude",
    )


def cluster_summaries(members: DataFrame) -> DataFrame:
    """Return each cluster's centroid, member count (``amount``) and centroid tile."""
    return (
        members.filter(isnotnull("cluster_id"))
        .groupBy("time_stamp", "cluster_id")
        .agg(
            avg("longitude").alias("longitude"),
            avg("latitude").alias("latitude"),
            count("*").cast("int").alias("amount"),
        )
        .withColumn("tile_id", position_tile_id())
    )


def nearest_stops(reports: DataFrame, stops: DataFrame, radius_m: float) -> DataFrame:
    """Match each deduplicated report to the nearest stop on its route within ``radius_m``.

    Returns ``(vehicle_id, ts, route_id, stop_id)``. Ties are broken by lowest ``stop_id``, which is
    null if no stop is in range.
    """
    report_coords = col("longitude"), col("latitude")
    stop_coords = col("stop_longitude"), col("stop_latitude")
    stop_locations = (
        stops.filter(is_in_box(WORLD_BOUNDS))
        .groupBy("route_id", "longitude", "latitude")
        .agg(F.min("stop_id"))
        .toDF("route_id", "stop_longitude", "stop_latitude", "stop_id")
    )
    positions = deduplicate_reports(
        reports.select("report_id", *REPORT_KEY, "route_id", *report_coords)
    )
    bounds = {
        axis: (value, value) for axis, value in to_cartesian(*stop_coords).items()
    }
    candidates = proximity_join(
        positions.withColumns(to_cartesian(*report_coords)),
        stop_locations,
        bounds,
        radius_m,
        "route_id",
        "left",
    )
    distance = haversine_distance_m(report_coords, stop_coords)
    nearest = F.min(when(distance <= radius_m, struct(distance, "stop_id")))
    return candidates.groupBy(*REPORT_KEY, "route_id").agg(
        nearest["stop_id"].alias("stop_id")
    )


def sessionize_stop_visits(
    reports: DataFrame, stops: DataFrame, radius_m: float = STOP_RADIUS_M
) -> DataFrame:
    """Group a vehicle's consecutive reports at the same route and stop into one row per visit.

    Returns ``arrival``, ``departure``, the number of ``reports`` and ``headway_s``, the whole
    seconds since the previous arrival at that route and stop.
    """
    ts = col("ts")
    vehicle_key = ["vehicle_id"]
    stop_key = ["route_id", "stop_id"]
    current_stop = struct(*stop_key)
    track_slice = floor_time(ts, _SLICE_S)
    with_nearest_stop = materialize(nearest_stops(reports, stops, radius_m))
    stop_reports = materialize(
        add_previous_value(
            with_nearest_stop, vehicle_key, ts, track_slice, current_stop, "before"
        )
        .filter(isnotnull("stop_id"))
        .select(
            *REPORT_KEY,
            *stop_key,
            (~col("before").eqNullSafe(current_stop)).alias("arrives")
        )
    )
    visit_start = when(col("arrives"), ts)
    visits = materialize(
        add_previous_value(
            stop_reports, vehicle_key, ts, track_slice, visit_start, "last_arrival"
        )
        .groupBy(
            "vehicle_id",
            coalesce(visit_start, "last_arrival").alias("arrival"),
            *stop_key
        )
        .agg(F.max(ts).alias("departure"), count("*").cast("int").alias("reports"))
    )
    arrival = col("arrival")
    sort_key = struct("arrival", "vehicle_id")
    lagged_visits = add_previous_value(
        visits, stop_key, sort_key, floor_time(arrival, _SLICE_S), arrival, "before"
    )
    headway_expr = (
        "(unix_micros(arrival) - unix_micros(before)) div 1000000 AS headway_s"
    )
    return lagged_visits.selectExpr(*visits.columns, headway_expr)
