"""Queries over ``vehicle_reports``, a topic of bus positions, and the route tables."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from signalyard.functions.geo import WORLD_BOUNDS, Box
from signalyard.jobs.vehicles import (
    CLUSTERS_BY_TILE,
    PositionStore,
    list_routes,
    load_routes,
    store_clusters,
)
from signalyard.operators.hotspots import PlanarProjection, hotspot_centres
from signalyard.operators.vehicles import (
    REPORT_KEY,
    TIME_BUCKET_S,
    cluster_members,
    deduplicate_reports,
    is_in_box,
    recent_tracks,
    sessionize_stop_visits,
)
from signalyard.scratch import scratch_path
from signalyard.sources.inputs import SCHEMAS, read_table
from signalyard.sources.keyed import Namespace
from signalyard.sources.topics import FolderTopic
from signalyard.streaming.messages import decode_topic, publish_records
from signalyard.streaming.replay import replay
from signalyard.streaming.runs import StreamRun
from signalyard.streaming.vehicles import digest_reports

TOWN_CENTRE = Box(-0.05, 44.95, 0.07, 45.03)
# Metres per degree of longitude and latitude at 45 degrees north.
TOWN_PROJECTION = PlanarProjection(east_m=78_700, north_m=111_200)
_COORDINATE_COLUMNS = ("longitude", "latitude")


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_reports")


def _create_scratch_namespace(spark: SparkSession) -> Namespace:
    return Namespace(spark, scratch_path(spark, "vehicles"))


def vehicle_topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every report to a topic as a JSON message, then decode the topic as a stream."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    decoded_path = scratch_path(spark, "decoded")
    schema = SCHEMAS["vehicle_reports"]

    def publish_and_decode(source: FolderTopic, run: StreamRun) -> None:
        publish_records(
            source.records(spark, schema), topic, run.stage("publish")
        ).awaitTermination()
        decode_topic(
            spark, topic, run.stage("decode"), schema, decoded_path
        ).awaitTermination()

    replay(_reports(spark, data_dir), col("report_id"), publish_and_decode)
    return spark.read.schema(schema).parquet(decoded_path)


def vehicle_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reports into the by-vehicle and by-tile tables and return the by-tile rows."""
    namespace = _create_scratch_namespace(spark)
    job = partial(digest_reports, spark, namespace=namespace)
    replay(_reports(spark, data_dir), col("report_id"), job)
    detail_columns = ("heading", "route_id", "run_id", "seconds_since_report")
    positions = PositionStore(namespace).by_tile.scan()
    return positions.select(
        *REPORT_KEY, "tile_id", "time_id", *_COORDINATE_COLUMNS, *detail_columns
    )


def vehicle_tile_lookup(
    spark: SparkSession, data_dir: str, viewport: Box = TOWN_CENTRE, buckets: int = 8
) -> DataFrame:
    """Store positions, then return those in the viewport's tiles for the latest 15-minute buckets."""
    store = PositionStore(_create_scratch_namespace(spark))
    store.load(_reports(spark, data_dir))
    end = store.newest_bucket()
    positions = store.in_viewport(
        viewport, end - timedelta(seconds=TIME_BUCKET_S) * (buckets - 1), end
    )
    rank = col("rank").cast("int")
    return positions.select(
        *REPORT_KEY, "tile_id", "time_id", rank, *_COORDINATE_COLUMNS, "route_id"
    )


def vehicle_recent_track(
    spark: SparkSession, data_dir: str, positions: int | None = 10
) -> DataFrame:
    """Return each vehicle's latest ``positions`` reports (all if None), newest first."""
    detail_columns = (*_COORDINATE_COLUMNS, "heading", "route_id")
    reports = _reports(spark, data_dir).select(
        "report_id", *REPORT_KEY, *detail_columns
    )
    tracks = recent_tracks(reports, positions)
    return tracks.select(
        *REPORT_KEY, col("recency").cast("int"), "track_length", *detail_columns
    )


def vehicle_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's density-based cluster assignment, if any, for each minute."""
    return cluster_members(_reports(spark, data_dir))


def vehicle_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-minute vehicle clusters and return the rows of ``clusters_by_tile``."""
    namespace = _create_scratch_namespace(spark)
    store_clusters(_reports(spark, data_dir), namespace)
    return namespace.table("clusters_by_tile", CLUSTERS_BY_TILE).scan()


def vehicle_hotspot_centres(
    spark: SparkSession, data_dir: str, k: int = 12
) -> DataFrame:
    """Return the centres of ``k`` traffic hotspots within the bounding box of the route stops."""
    stops = read_table(spark, data_dir, "route_stops").filter(is_in_box(WORLD_BOUNDS))
    bounds = stops.agg(
        *map(F.min, _COORDINATE_COLUMNS), *map(F.max, _COORDINATE_COLUMNS)
    ).first()
    in_bounds = lit(False) if None in list(bounds) else is_in_box(Box(*bounds))
    positions = deduplicate_reports(
        _reports(spark, data_dir).select("report_id", *REPORT_KEY, *_COORDINATE_COLUMNS)
    )
    return hotspot_centres(positions.filter(in_bounds), k, TOWN_PROJECTION)


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's visits to stops on its route, with the headway to the previous bus."""
    return sessionize_stop_visits(
        _reports(spark, data_dir), read_table(spark, data_dir, "route_stops")
    )


def route_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load routes and stops into keyed tables, and list each route's stops in order."""
    namespace = _create_scratch_namespace(spark)
    route_infos = read_table(spark, data_dir, "route_infos")
    load_routes(read_table(spark, data_dir, "route_stops"), route_infos, namespace)
    position = col("position").cast("int")
    return list_routes(namespace).select(
        "route_id",
        "order_id",
        "stop_id",
        position,
        "stop_name",
        *_COORDINATE_COLUMNS,
        "route_name",
    )
