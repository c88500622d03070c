"""Test the built-in queries on small synthetic tables against hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from signalyard.jobs.trends import merge_backfill
from signalyard.plans.logs import queries as logs
from signalyard.plans.metrics import queries as series
from signalyard.plans.points import queries as points
from signalyard.plans.scaling import queries as scaling
from signalyard.plans.tables import queries as tables
from signalyard.plans.traces import queries as traces
from signalyard.plans.trends import queries as trends
from signalyard.plans.vehicles import queries as vehicles
from signalyard.presets import metrics
from signalyard.streaming.hashtags import TOTALS
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_sorted_rows,
)

NAN = float("nan")
START_MS = 1_704_067_200_000
# The tile whose north-west corner is longitude 0 and latitude 45.
TOWN_TILE = "120000000000000"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input tables and runs a query. Tables persist across calls in a test."""

    def run_query(query, **inputs: list[tuple]) -> list[tuple]:
        for name, rows in inputs.items():
            pq.write_table(create_arrow_table(rows, name), tmp_path / f"{name}.parquet")
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def make_metric_samples(
    metric: str, values: dict[float, float], **labels: str
) -> list[tuple]:
    return [
        (metric, labels, timestamp_at(second), float(value))
        for second, value in values.items()
    ]


def make_cpu_samples(
    pod: str, values: dict[float, float], **labels: str
) -> list[tuple]:
    return make_metric_samples(
        metrics.CPU, values, namespace="n", pod_name=pod, container_name="c", **labels
    )


def make_vehicle_reports(*rows: tuple) -> list[tuple]:
    """Build vehicle reports with sequential IDs from ``(vehicle, second, longitude, latitude, route)`` tuples."""
    return [
        (
            report_id,
            vehicle,
            timestamp_at(second),
            float(longitude),
            float(latitude),
            None,
            route,
            None,
            None,
        )
        for report_id, (vehicle, second, longitude, latitude, route) in enumerate(rows)
    ]


def test_autoscaling_on_mean_pod_rate_respects_min_and_max_replicas(run):
    workloads = [
        (1, "n", "Deployment", "web", 1, {"autoscale/maxReplicas": "2"}),
        (2, "n", "StatefulSet", "db", 2, {"autoscale/minReplicas": "1"}),
        (3, "other", "Deployment", "web", 1, None),
    ]
    # An increase of 600 in 30 s is extrapolated back by half a sample interval: 600 * 45 / 30 / 300 = 3.
    samples = make_cpu_samples("web-0", {0: 1000, 30: 1600, 60: 1600})
    samples += make_cpu_samples(
        "db-0", {0: 1000, 30: 1040, 60: 1040}
    ) + make_cpu_samples("db-1", {0: 1000, 30: 1080, 60: 1080})
    expected = [
        (1, timestamp_at(0), None, "hold", 1),
        (1, timestamp_at(30), 3.0, "up", 2),
        (1, timestamp_at(60), 2.5, "hold", 2),
        (2, timestamp_at(0), None, "hold", 2),
        (2, timestamp_at(30), 0.3, "down", 1),
        (2, timestamp_at(60), 0.25, "hold", 1),
    ]
    actual = run(
        scaling.autoscale_on_rate_job, workloads=workloads, metric_samples=samples
    )
    assert_same_rows(actual, expected)


def test_scale_down_rule_is_still_evaluated_at_max_replicas(run):
    annotations = {
        "autoscale/up": 'load{app="a"} > 5',
        "autoscale/down": 'load{app="a"} > 0',
        "autoscale/maxReplicas": "2",
        "autoscale/minReplicas": "one",
    }
    actual = run(
        scaling.autoscale_stream_job,
        workloads=[
            (1, "n", "Deployment", "a", 1, annotations),
            (2, "n", "Deployment", "b", 1, {}),
        ],
        metric_samples=make_metric_samples(
            "load", {0: 9, 65: 1, 100: NAN, 155: 1}, app="a"
        ),
    )
    decisions = [
        ("up", 2),
        ("down", 1),
        ("up", 2),
        ("down", 1),
        ("down", 0),
        ("hold", 0),
    ]
    assert actual == [
        (1, timestamp_at(30 * poll), *decision)
        for poll, decision in enumerate(decisions)
    ]


def test_cpu_panels_count_every_sampled_series_and_sum_across_pods(run):
    samples = make_cpu_samples("web-0", {0: 0, 300: 900}, cpu="0") + make_cpu_samples(
        "web-0", {300: 5}, cpu="1"
    )
    samples += make_cpu_samples("web-1", {0: 5000, 300: 1800})
    expected_by_pod = [
        ("n", "web-0", "c", timestamp_at(300), 0.5),
        ("n", "web-1", "c", timestamp_at(300), 2.0),
    ]
    assert_same_rows(
        run(series.panel_cpu_by_pod, metric_samples=samples), expected_by_pod
    )
    assert_same_rows(
        run(series.panel_cpu_total), [("n", "web", "c", timestamp_at(300), 2.5)]
    )


def test_series_ratio_joins_on_labels_and_aggregate_groups_by_namespace(run):
    rows = make_metric_samples(metrics.MEMORY, {0: 90, 1: 80}, namespace="a", pod="")
    rows += make_metric_samples(
        metrics.MEMORY, {0: 30}, namespace="a", pod="p"
    ) + make_metric_samples(metrics.MEMORY, {0: 7})
    limit_metric = "container_spec_memory_limit_bytes"
    rows += make_metric_samples(
        limit_metric, {0: 100}, namespace="a"
    ) + make_metric_samples(limit_metric, {0: 0})
    ratios = run(series.series_ratio_threshold, metric_samples=rows)
    assert ratios == [("namespace=a", timestamp_at(0), 90, 100, 90)]
    initial_aggregates = [
        row
        for row in run(series.series_aggregate)
        if row[:3:2] == (metrics.MEMORY, timestamp_at(0))
    ]
    assert [row[1:] for row in initial_aggregates] == [
        ("", timestamp_at(0), 1, 7, 7, 127),
        ("a", timestamp_at(0), 2, 120, 60, 127),
    ]


def test_summary_uses_evaluation_timestamps_and_forecast_uses_raw_samples(run):
    rows = make_metric_samples(
        metrics.FILE_SYSTEM, {0: 10, 10: 40, 20: 40, 45: NAN}, device="d"
    )
    expected_summary = (
        metrics.FILE_SYSTEM,
        "device=d",
        5,
        timestamp_at(40),
        40,
        34,
        40,
    )
    assert run(series.series_summary, metric_samples=rows) == [expected_summary]
    assert_same_rows(
        run(series.disk_usage_forecast),
        [("device=d", 3, timestamp_at(20), 1.5, 129_645.0)],
    )


def test_dashboard_variables_list_apps_and_releases_by_namespace(run):
    rows = make_metric_samples("other", {0: NAN}, namespace="x", app="kafka-no")
    for app in ("kafka-a", "Kafka-b", "zk-c"):
        rows += make_metric_samples(
            metrics.JVM_INFO,
            {0: 1, 9: 1},
            app=app,
            release="r",
            kubernetes_namespace="n",
        )
    expected = [
        ("kafka_app", "n", "kafka-a"),
        ("namespace", "", "x"),
        ("zookeeper_release", "n", "r"),
    ]
    assert run(series.dashboard_variables, metric_samples=rows) == expected


def test_path_storage_policies_and_on_time_and_late_request_sums(run):
    raw_points = [
        ("prod.requests", 1, 2.0, 59),
        ("prod.requests", 9, 5.0, 60),
        ("prod.requests", 10, 1.0, 0),
    ]
    raw_points += [("prod.requests", 2, NAN, 2), ("stats.a.requests", 1, 1.0, 1)]
    raw_points += [("carbon.x.count", 0, None, 0)]
    rows = [
        (i, path, timestamp_at(ts), value, timestamp_at(arrival_ts))
        for i, (path, ts, value, arrival_ts) in enumerate(raw_points)
    ]
    sums = run(points.request_sums, path_points=rows)
    assert sums == [
        ("prod", timestamp_at(0), 7, 2, 5),
        ("prod", timestamp_at(10), 1, 1, 0),
    ]
    assert [row[1:] for row in run(points.request_aggregator_job)] == [
        (timestamp_at(0), 2, 1),
        (timestamp_at(10), 1, 1),
    ]
    assert run(points.path_storage_policy) == [
        ("carbon.x.count", "carbon", 60, 90, False, "max", 0, 1),
        ("prod.requests", "default", 60, 1, False, "average", 0.5, 4),
        ("stats.a.requests", "default", 60, 1, True, "average", 0.5, 1),
    ]


def test_stops_are_listed_in_order_and_visits_have_headways(run):
    stops = [("1", 7, "B", 0.01, 45.0, None), *[("1", 3, "A", 0.0, 45.0, " Mill")] * 2]
    route_names = [("1", "Ring"), ("2", "Without stops")]
    assert run(
        vehicles.route_catalog_job, route_stops=stops, route_infos=route_names
    ) == [
        ("1", 3, "A", 1, " Mill", 0, 45, "Ring"),
        ("1", 7, "B", 2, None, 0.01, 45, "Ring"),
    ]
    # Latitude offsets of 0.0003 and 0.0005 degrees are 33 m and 56 m north, respectively.
    vehicle_x_rows = [
        ("x", second, 0, 45 + lat_offset, "1")
        for second, lat_offset in ((0, 0), (30, 3e-4), (60, 5e-4), (90, 0))
    ]
    reports = make_vehicle_reports(
        *vehicle_x_rows,
        ("y", 40, 0, 45, "1"),
        ("y", 75, 0.01, 45, "1"),
        ("z", 0, 0, 45, "2"),
    )
    assert run(vehicles.stop_visits, vehicle_reports=reports) == [
        ("x", timestamp_at(0), "1", "A", timestamp_at(30), 2, None),
        ("x", timestamp_at(90), "1", "A", timestamp_at(90), 1, 50),
        ("y", timestamp_at(40), "1", "A", timestamp_at(40), 1, 40),
        ("y", timestamp_at(75), "1", "B", timestamp_at(75), 1, None),
    ]


def test_tracks_tiles_clusters_and_routes_reflect_corrected_reports(run):
    cluster_rows = [
        ("a", 30, 0.001, 44.999, "1"),
        ("b", 30, 0.002, 44.999, "1"),
        ("c", 10, 0.003, 44.999, None),
    ]
    rows = make_vehicle_reports(
        ("d", 0, 0.002, 44.999, "1"),
        *cluster_rows,
        ("d", 0, 9, 9, "2"),
        ("a", 0, 181, 0, "2"),
    )
    tracks = run(vehicles.vehicle_recent_track, vehicle_reports=rows)
    assert [(row[0], *row[2:5]) for row in tracks] == [
        (vehicle, 1, 1, longitude)
        for vehicle, longitude in zip("abcd", (0.001, 0.002, 0.003, 9), strict=True)
    ]
    tile_rows = [(row[0], *row[2:5]) for row in run(vehicles.vehicle_tile_lookup)]
    assert tile_rows == [
        (vehicle, TOWN_TILE, START_MS, rank) for rank, vehicle in enumerate("abc", 1)
    ]
    assert_same_rows(
        run(vehicles.vehicle_cluster_job), [(START_MS, 1, 0.002, 44.999, 3, TOWN_TILE)]
    )
    assert run(tables.reverse_index_job) == [
        ("1", "b", 1),
        ("2", "a", 2),
        ("2", "d", 2),
    ]


def test_upsert_keeps_latest_state_for_out_of_order_batches(spark, namespace):
    newer, corrected, late = make_vehicle_reports(
        ("a", 30, 1, 1, "1"), ("a", 30, 2, 2, "1"), ("a", 0, 3, 3, "1")
    )
    batches = [
        create_df(spark, rows, "vehicle_reports")
        for rows in ([corrected], [newer, late], [late])
    ]
    assert collect_sorted_rows(
        tables.upsert_vehicle_states(batches, namespace), "report_id", "longitude"
    ) == [(1, 2)]


def test_backfill_merge_is_idempotent(spark, namespace):
    totals_table = namespace.create_table("totals", TOTALS)
    totals_table.upsert(create_df(spark, [("#a", 2), ("#b", 1)], TOTALS.schema))
    backfill_df = create_df(spark, [("#a", 3), ("#c", 4)], TOTALS.schema)
    first_result, rerun_result = (
        collect_sorted_rows(merge_backfill(totals_table, backfill_df, "night"))
        for _ in range(2)
    )
    assert first_result == [("#a", 2, 3, 5), ("#b", 1, 0, 1), ("#c", 0, 4, 4)]
    assert rerun_result == [("#a", 5, 3, 5), ("#b", 1, 0, 1), ("#c", 4, 4, 4)]


def test_archive_keeps_duplicate_posts_and_drops_non_post_messages(run):
    post = '{"id": 5,\n "text": "a\\n\\"é\\"", "lang": 7, "entities": {"hashtags": [null, {}]}}'
    payloads = [post, '{"delete": {"id": 5}}', post, post[:-1], None, '{"id": "6"}']
    messages = [(i, timestamp_at(i), payload) for i, payload in enumerate(payloads)]
    actual = run(trends.post_archive_job, post_messages=messages)
    assert actual == [(5, None, None, None, 'a\n"é"', 2)] * 2


def test_late_records_are_partitioned_by_event_time(run):
    arrivals = [
        ("docker", 60),
        ("docker.web", 61),
        ("dockerd", 600),
        ("Docker.web", 601),
    ]
    rows = [
        (i, tag, timestamp_at(-0.5), timestamp_at(arrival_ts), None)
        for i, (tag, arrival_ts) in enumerate(arrivals)
    ]
    actual = run(logs.record_routing_job, tagged_records=rows)
    assert {row[2:4] for row in actual} == {("20231231", "20231231T235959+0000")}
    routes = [(row[1], row[-1]) for row in actual]
    assert routes == [
        ("docker", False),
        ("docker", True),
        ("data", False),
        ("data", True),
    ]


def test_service_reachability_spans_traces_and_handles_cycles(run):
    rows = [
        (trace_id, span_id, [None, 0][span_id], service, None, None, None, None)
        for trace_id, call in enumerate(["ab", "bc", "cb", "cd", "dd"])
        for span_id, service in enumerate(call)
    ]
    actual = [
        "".join(map(str, row))
        for row in run(traces.service_reachability, trace_spans=rows)
    ]
    assert actual == ["ab1", "ac2", "ad3", "bc1", "bd2", "cb1", "cd1"]
