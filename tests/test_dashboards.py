"""Test refreshing dashboards by time range."""

from datetime import timedelta

from signalyard.cli import main
from signalyard.functions.times import TimeRange
from signalyard.jobs.dashboards import (
    PanelStore,
    default_time_range,
    refresh_dashboards,
)
from signalyard.operators.dashboards import evaluate_dashboards
from signalyard.operators.ordered import latest_time
from signalyard.operators.outages import find_outages
from signalyard.presets import metrics
from signalyard.presets.dashboards import DASHBOARDS
from signalyard.presets.fleet_panels import FLEET_PANELS
from signalyard.sources.inputs import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    data_dir,
    create_df,
    collect_sorted_rows,
)


def make_jvm_info_sample(
    offset_s: float, app: str = "kafka-a", value: float = 1.0
) -> tuple:
    return (
        metrics.JVM_INFO,
        {"app": app, "release": "r", "kubernetes_namespace": "n"},
        timestamp_at(offset_s),
        value,
    )


def make_readiness_sample(
    offset_s: float, value: float, pod: str = "kafka-a-0", container: str = "kafka"
) -> tuple:
    return (
        metrics.READY,
        {"namespace": "n", "pod": pod, "container": container},
        timestamp_at(offset_s),
        value,
    )


def test_refresh_matches_full_run_and_overwrites_only_its_time_range(spark, namespace):
    samples_df = read_table(spark, data_dir("sf0.001"), "metric_samples")
    time_range = default_time_range(
        latest_time(samples_df, "ts") - timedelta(minutes=12)
    )
    full_run_df = refresh_dashboards(samples_df, namespace, DASHBOARDS).scan()
    out_of_range_rows = collect_sorted_rows(full_run_df.filter(~time_range.holds("t")))
    assert 0 < len(out_of_range_rows) < full_run_df.count()

    no_samples_df = refresh_dashboards(
        samples_df.limit(0), namespace, DASHBOARDS, time_range
    ).scan()
    assert (
        collect_sorted_rows(no_samples_df.filter(~time_range.holds("t")))
        == out_of_range_rows
    )
    assert set(
        collect_sorted_rows(
            no_samples_df.filter(time_range.holds("t")), "panel", "status"
        )
    ) == {("Availability", "DOWN")}
    backfilled_df = refresh_dashboards(
        samples_df, namespace, DASHBOARDS, time_range
    ).scan()
    assert_same_rows(
        collect_sorted_rows(backfilled_df), collect_sorted_rows(full_run_df)
    )
    assert set(backfilled_df.inputFiles()) & set(full_run_df.inputFiles())


def test_app_stays_down_through_end_of_range_after_its_metrics_stop(spark, namespace):
    container_labels = {
        "namespace": "n",
        "pod_name": "kafka-a-0",
        "container_name": "kafka",
    }
    rows = [
        make_jvm_info_sample(0),
        ("unrelated", {}, timestamp_at(30 * 86_400), float("nan")),
    ]
    for offset_s in range(0, 3601, 60):
        rows += make_readiness_sample(offset_s, 0.0), (
            metrics.MEMORY,
            container_labels,
            timestamp_at(offset_s),
            5.0,
        )
    samples_df = create_df(spark, rows, "metric_samples")
    lines_df = evaluate_dashboards(samples_df, DASHBOARDS)
    assert collect_sorted_rows(
        lines_df.groupBy("panel", "status", "value").count()
    ) == [
        ("Availability", "DOWN", 0, 361),
        ("Memory usage", None, 5, 361),
        ("Total memory usage", None, 5, 361),
    ]
    for end in (0, 86_400):
        lines_df = refresh_dashboards(
            samples_df, namespace, DASHBOARDS, default_time_range(timestamp_at(end))
        ).scan()
    refreshed_timestamps = [
        (timestamp_at(offset_s),) for offset_s in (0, *range(86_100, 86_401, 10))
    ]
    assert (
        collect_sorted_rows(lines_df.filter("status = 'DOWN'"), "t")
        == refreshed_timestamps
    )


def test_outages_match_hand_computed_results(spark, tmp_path):
    year_s = 365 * 86_400
    rows = [
        *(
            make_jvm_info_sample(1),
            make_readiness_sample(-290, 1.0),
            make_readiness_sample(45, 1.0),
            make_readiness_sample(70, 0.0),
            make_readiness_sample(70, 1.0),
        ),
        *(
            make_readiness_sample(100, 2.0),
            make_readiness_sample(90, 1.0, "kafka-a-1"),
            make_readiness_sample(0, 1.0, "kafka-ab-0"),
        ),
        *(
            make_jvm_info_sample(86_390, "spark-x"),
            make_readiness_sample(86_300, 1.0, "spark-r-0", "spark-master"),
        ),
        make_readiness_sample(86_610, 1.0, "x-r-1", "spark-master"),
        make_readiness_sample(year_s + 5, 1.0, "r-0", "spark-master"),
        *(
            make_jvm_info_sample(0, "zk-x", float("nan")),
            make_jvm_info_sample(year_s + 1, "cassandra-late"),
        ),
    ]
    samples_df = create_df(spark, rows, "metric_samples")
    assert collect_sorted_rows(find_outages(samples_df, DASHBOARDS)) == [
        ("kafka", "n", "kafka-a", timestamp_at(20), timestamp_at(40), 3, False),
        (
            "kafka",
            "n",
            "kafka-a",
            timestamp_at(400),
            timestamp_at(year_s),
            year_s // 10 - 39,
            True,
        ),
        (
            "spark",
            "n",
            "r",
            timestamp_at(86_920),
            timestamp_at(year_s),
            year_s // 10 - 8691,
            True,
        ),
    ]
    samples_df.write.parquet(f"{tmp_path}/samples")
    main(
        [
            "list-outages",
            f"--samples={tmp_path}/samples",
            f"--output={tmp_path}/out",
            f"--end={timestamp_at(39)}",
        ]
    )
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/out"), "instants", "ongoing"
    ) == [(2, True)]


def test_availability_is_zero_filled_after_samples_end(spark, namespace):
    labels = [("namespace", "n"), ("pod", "web-1"), ("container", "c")]
    samples_df = create_df(
        spark, [(metrics.READY, labels, timestamp_at(5), 1.0)], "metric_samples"
    )
    store = PanelStore(namespace, {"up": FLEET_PANELS["panel_availability"]})
    for start, end in ((0, 20), (1000, 1010), (1000, 1010)):
        store.refresh(samples_df, timestamp_at(start), timestamp_at(end))
    expected = [
        (timestamp_at(10), 1, 1),
        (timestamp_at(20), 1, 1),
        (timestamp_at(1000), 0, 3),
        (timestamp_at(1010), 0, 3),
    ]
    assert collect_sorted_rows(store.read(), "t", "value", "refresh") == expected
    assert collect_sorted_rows(store.legends()) == [
        ("up", "n|web|c", 4, timestamp_at(1010), 0, 0.5, 1)
    ]
    assert collect_sorted_rows(store.legends(TimeRange(end=timestamp_at(10)))) == [
        ("up", "n|web|c", 1, timestamp_at(10), 1, 1, 1)
    ]
