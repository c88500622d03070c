"""Check every built-in query expressible in SQL against its reference SQL in DuckDB."""

import pytest

from signalyard.plans.logs import queries as logs
from signalyard.plans.logs import sql as logs_sql
from signalyard.plans.metrics import queries as metrics
from signalyard.plans.metrics import sql as metrics_sql
from signalyard.plans.points import queries as points
from signalyard.plans.points import sql as points_sql
from signalyard.plans.scaling import queries as scaling
from signalyard.plans.scaling import sql as scaling_sql
from signalyard.plans.tables import queries as tables
from signalyard.plans.tables import sql as tables_sql
from signalyard.plans.traces import queries as traces
from signalyard.plans.traces import sql as traces_sql
from signalyard.plans.trends import queries as trends
from signalyard.plans.trends import sql as trends_sql
from signalyard.plans.vehicles import queries as vehicles
from signalyard.plans.vehicles import sql as vehicles_sql
from tests.support import assert_matches_sql, data_dir

REFERENCE_SQL_BY_QUERY = {
    trends.trending_hashtags: trends_sql.TRENDING_HASHTAGS,
    trends.hashtag_occurrences: trends_sql.HASHTAG_OCCURRENCES,
    trends.hashtag_min_count: trends_sql.HASHTAG_MIN_COUNT,
    trends.hashtag_cloud_sizes: trends_sql.HASHTAG_CLOUD_SIZES,
    trends.trending_by_area: trends_sql.TRENDING_BY_AREA,
    trends.post_validation: trends_sql.POST_VALIDATION,
    trends.popularity_document_job: trends_sql.POPULARITY_DOCUMENT,
    trends.post_publish_job: trends_sql.PUBLISHED_POSTS,
    trends.post_archive_job: trends_sql.ARCHIVED_POSTS,
    trends.hashtag_batch_folders_job: trends_sql.HASHTAG_BATCH_COUNTS,
    trends.hashtag_batch_preview: trends_sql.FIRST_LINES_OF_BATCHES,
    trends.hashtag_totals_table_job: trends_sql.HASHTAG_TOTALS,
    trends.trends_end_to_end_job: trends_sql.TRACKED_RANKING,
    trends.stream_top_hashtags: trends_sql.RANKING_AFTER_EACH_BATCH,
    logs.log_multiline_events: logs_sql.MULTILINE_EVENTS,
    logs.log_structure_stack_traces: logs_sql.STRUCTURED_STACK_TRACES,
    logs.log_structure_compute: logs_sql.STRUCTURED_COMPUTE_LOGS,
    logs.log_structure_brokers: logs_sql.STRUCTURED_BROKER_LOGS,
    logs.log_structure_quoted: logs_sql.STRUCTURED_QUOTED_LOGS,
    logs.log_structure_databases: logs_sql.STRUCTURED_DATABASE_LOGS,
    logs.log_enrich: logs_sql.ENRICHED_LINES,
    logs.record_routing_job: logs_sql.ROUTED_RECORDS,
    metrics.mbean_series_compute: metrics_sql.COMPUTE_SERIES,
    metrics.mbean_series_coordinator: metrics_sql.COORDINATOR_SERIES,
    metrics.mbean_series_datastore: metrics_sql.DATASTORE_SERIES,
    metrics.relabel_pod_targets: metrics_sql.POD_TARGETS,
    metrics.relabel_endpoint_targets: metrics_sql.ENDPOINT_TARGETS,
    metrics.relabel_probe_targets: metrics_sql.PROBE_TARGETS,
    metrics.relabel_cluster_targets: metrics_sql.CLUSTER_TARGETS,
    metrics.topic_traffic_from_mbeans: metrics_sql.TOPIC_TRAFFIC,
    metrics.series_select: metrics_sql.SELECTED_SERIES,
    metrics.series_instant_values: metrics_sql.INSTANT_VALUES,
    metrics.series_aggregate: metrics_sql.AGGREGATED_SERIES,
    metrics.series_ratio_threshold: metrics_sql.NEAR_MEMORY_LIMIT,
    metrics.series_or: metrics_sql.LIMIT_OR_USAGE,
    metrics.counter_rate: metrics_sql.COUNTER_RATES,
    metrics.stream_counter_rate: metrics_sql.CPU_RATES,
    metrics.series_summary: metrics_sql.SERIES_SUMMARIES,
    metrics.disk_usage_forecast: metrics_sql.DISK_USAGE_FORECAST,
    metrics.dashboard_variables: metrics_sql.MENU_ENTRIES,
    metrics.dashboard_refresh_job: metrics_sql.DASHBOARD_LINES,
    metrics.dashboard_range_refresh_job: metrics_sql.REFRESHED_PANEL_LINES,
    metrics.dashboard_outages_job: metrics_sql.OUTAGES,
    metrics.dashboard_legends: metrics_sql.PANEL_LEGENDS,
    metrics.panel_availability: metrics_sql.AVAILABILITY,
    metrics.panel_running_containers: metrics_sql.RUNNING_CONTAINERS,
    metrics.panel_memory_total: metrics_sql.MEMORY_TOTALS,
    metrics.panel_cpu_by_pod: metrics_sql.CPU_BY_POD,
    metrics.panel_cpu_total: metrics_sql.CPU_TOTALS,
    metrics.panel_container_usage: metrics_sql.CONTAINER_USAGE,
    metrics.panel_request_timeouts: metrics_sql.REQUEST_TIMEOUTS,
    metrics.panel_topic_bytes_in: metrics_sql.TOPIC_BYTES_IN,
    metrics.panel_alive_workers: metrics_sql.ALIVE_WORKERS,
    scaling.scale_condition_firings: scaling_sql.CONDITION_HISTORY,
    scaling.autoscale_poll_job: scaling_sql.POLL_DECISIONS,
    scaling.autoscale_stream_job: scaling_sql.DECISION_HISTORY,
    scaling.autoscale_on_rate_job: scaling_sql.DECISIONS_ON_CPU_RATE,
    points.path_storage_policy: points_sql.STORAGE_POLICIES,
    points.point_minute_rollup: points_sql.MINUTE_ROLLUP,
    points.point_store_job: points_sql.STORED_SLOTS,
    points.point_tier_store_job: points_sql.STORED_TIERS,
    points.point_graph_fetch: points_sql.LATENCY_GRAPHS,
    points.request_sums: points_sql.REQUEST_SUMS,
    points.request_aggregator_job: points_sql.ON_TIME_REQUEST_SUMS,
    vehicles.vehicle_digest_job: vehicles_sql.TILED_POSITIONS,
    vehicles.vehicle_topic_round_trip: vehicles_sql.DECODED_REPORTS,
    vehicles.vehicle_tile_lookup: vehicles_sql.VIEWPORT_POSITIONS,
    vehicles.vehicle_recent_track: vehicles_sql.RECENT_TRACKS,
    vehicles.vehicle_cluster_members: vehicles_sql.CLUSTER_MEMBERS,
    vehicles.vehicle_cluster_job: vehicles_sql.CLUSTERS_BY_TILE,
    vehicles.stop_visits: vehicles_sql.STOP_VISITS,
    vehicles.route_catalog_job: vehicles_sql.ROUTE_CATALOG,
    traces.service_links_job: traces_sql.DAILY_LINKS,
    traces.service_links_daily_job: traces_sql.LINKS_WITH_DAYS_TOUCHED,
    traces.trace_search_job: traces_sql.MATCHING_TRACES,
    traces.service_links_through_unnamed: traces_sql.LINKS_VIA_UNNAMED_SPANS,
    traces.service_reachability: traces_sql.DEPENDENCIES,
    traces.trace_trees: traces_sql.TRACE_SHAPES,
    tables.reverse_index_job: tables_sql.VEHICLES_BY_ROUTE,
    tables.csv_export: tables_sql.EXPORTED_RECORDS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, query):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        query(spark, input_dir), REFERENCE_SQL_BY_QUERY[query], input_dir
    )
