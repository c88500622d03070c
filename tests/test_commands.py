"""Test jobs through the CLI. Streams are stopped and restarted after each input batch."""

import json
import re

import pyarrow.parquet as pq
import pytest

from signalyard.cli import build_parser, main
from signalyard.functions.geo import Box
from signalyard.jobs.dashboards import PANEL_LINES
from signalyard.jobs.vehicles import PositionStore
from signalyard.presets import metrics
from signalyard.streaming.hashtags import RANKINGS
from signalyard.streaming.rates import RATES
from tests.support import (
    create_arrow_table,
    timestamp_at,
    make_post_row,
    collect_sorted_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    def run(args: list[str], schema: str, *batches: list[tuple]) -> None:
        topic_dir = tmp_path / "topic"
        topic_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                create_arrow_table(rows, schema), topic_dir / f"{batch_id}.parquet"
            )
            main([*args, f"--topic={topic_dir}", f"--checkpoint={tmp_path}/checkpoint"])

    return run


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a function that writes rows to a Parquet dataset and returns its path."""

    def write(rows: list[tuple], schema: str) -> str:
        pq.write_to_dataset(create_arrow_table(rows, schema), tmp_path / "input")
        return str(tmp_path / "input")

    return write


def test_cli_options_match_command_parameters():
    path_args = ["--feed=a", "--topic=b", "--checkpoint=c"]
    filter_args = ["--follow=1", "--follow=2", "--location=-74,40,-73,41"]
    options = build_parser().parse_args(["publish-posts", *path_args, *filter_args])
    assert (options.follow, options.location) == ([1, 2], [Box(-74, 40, -73, 41)])
    with pytest.raises(SystemExit):
        build_parser().parse_args(["publish-posts", *filter_args])


def test_totals_persist_across_restart(deliver, namespace, capsys):
    namespace_arg = f"--namespace={namespace.path}"
    deliver(
        ["count-to-table", namespace_arg],
        "post_messages",
        [make_post_row(9, "Tram")],
        [make_post_row(0, "Tram")],
    )
    main(["popularity", namespace_arg])
    assert json.loads(capsys.readouterr().out) == {
        "popularity": [{"text": "#tram", "weight": 2}]
    }


def test_corrected_position_is_removed_from_old_tile(deliver, namespace):
    def make_report(report_id: int, longitude: float) -> tuple:
        return (
            report_id,
            "bus",
            timestamp_at(0),
            longitude,
            45.0,
            None,
            None,
            None,
            None,
        )

    second_batch = [
        make_report(3, 2.0),
        make_report(1, 3.0),
        make_report(4, float("nan")),
    ]
    command = ["digest-vehicles", f"--namespace={namespace.path}"]
    deliver(command, "vehicle_reports", [make_report(2, 1.0)], second_batch)
    store = PositionStore(namespace)
    for table in (store.by_tile, store.by_vehicle):
        assert collect_sorted_rows(table.scan(), "report_id", "longitude") == [(3, 2.0)]


@pytest.mark.parametrize("storage", ["table", "folders"])
def test_trends_pipeline_rankings_match_across_storage_backends(
    stored, namespace, tmp_path, capsys, storage
):
    path_args = [
        f"--topic={tmp_path}/topic",
        f"--namespace={namespace.path}",
        f"--checkpoint={tmp_path}/run",
    ]
    for tags in (["a"], ["b", "b", "a", "b"]):
        posts = [
            make_post_row(0, *tags, id=1, lang="en", text=text)
            for text in ("a tram", "a bus")
        ]
        feed_path = stored(posts, "post_messages")
        main(
            [
                "run-trends",
                f"--feed={feed_path}",
                *path_args,
                "--track=tram",
                f"--storage={storage}",
            ]
        )
    actual = re.findall(r"(#\w) *\|(\d)", capsys.readouterr().out)
    assert actual == [("#a", "1"), ("#b", "3"), ("#a", "2")]


def test_live_rankings(deliver, namespace):
    deliver(
        ["rank-live", f"--namespace={namespace.path}", "--top=1"],
        "post_messages",
        [make_post_row(0, "b", "a")],
    )
    assert collect_sorted_rows(
        namespace.table("rankings", RANKINGS).scan(), "hashtag", "weight"
    ) == [("#a", 1)]


def test_live_rates(deliver, namespace):
    samples = [
        ("m", [], timestamp_at(offset_s), 2.0 * offset_s) for offset_s in (0, 300)
    ]
    deliver(
        ["stream-rates", f"--namespace={namespace.path}", "--metric=m"],
        "metric_samples",
        samples,
    )
    assert collect_sorted_rows(namespace.table("rates", RATES).scan(), "t", "rate") == [
        (timestamp_at(300), 2.0)
    ]


def test_search_returns_ingested_log_line_exactly_once(spark, tmp_path):
    log_dir = tmp_path / "files/host=h/log_host=stub/source=f"
    store_arg = f"--store={tmp_path}/logs"
    log_dir.mkdir(parents=True)
    (log_dir / "out.log").write_text("one line to find\nanother\n")
    main(["ingest-log-files", f"--root={tmp_path}/files", store_arg])
    main(["list-log-indices", store_arg, f"--output={tmp_path}/indices"])
    index_name = spark.read.json(f"{tmp_path}/indices").first().index_name
    main(
        [
            "search-logs",
            store_arg,
            f"--index={index_name}",
            "--text=find",
            f"--output={tmp_path}/hits",
        ]
    )
    hits = collect_sorted_rows(
        spark.read.json(f"{tmp_path}/hits"), "message", "total_hits"
    )
    assert hits == [("one line to find", 1)]


def test_fetch_graph_reads_points_from_tiered_storage(
    spark, stored, namespace, tmp_path
):
    source_path = stored(
        [(1, "stats.a.max", timestamp_at(610), 7.0, timestamp_at(610))], "path_points"
    )
    store_args = [f"--namespace={namespace.path}", "--rules=tiered", "--now=2024-02-01"]
    main(["store-points", f"--source={source_path}", *store_args])
    main(
        [
            "fetch-graph",
            *store_args,
            "--pattern=stats.*.max",
            "--start=2024-01-01",
            f"--output={tmp_path}/graph",
        ]
    )
    graph_df = spark.read.json(f"{tmp_path}/graph").filter("series > 0")
    assert collect_sorted_rows(graph_df, "step_s", "highest") == [(600, 7.0)]


def test_refresh_defaults_to_last_five_minutes(stored, namespace):
    labels = {"app": "kafka-a", "kubernetes_namespace": "n"}
    samples_path = stored(
        [(metrics.JVM_INFO, labels, timestamp_at(60 * n), 1.0) for n in range(20)],
        "metric_samples",
    )
    main(
        [
            "refresh-dashboards",
            f"--samples={samples_path}",
            f"--namespace={namespace.path}",
            f"--end={timestamp_at(900)}",
        ]
    )
    lines_df = namespace.table("panel_lines", PANEL_LINES).scan()
    assert collect_sorted_rows(lines_df, "t") == [
        (timestamp_at(offset_s),) for offset_s in range(600, 901, 10)
    ]


def test_records_round_trip_through_publish_decode_and_show(stored, tmp_path, capsys):
    schema = "id int, name string"
    source_path = stored([(2, "b"), (1, None)], schema)
    topic_args = [f"--topic={tmp_path}/topic", f"--schema={schema}"]
    main(
        [
            "publish-records",
            f"--source={source_path}",
            *topic_args,
            f"--checkpoint={tmp_path}/sent",
        ]
    )
    main(
        [
            "decode-topic",
            *topic_args,
            f"--output={tmp_path}/out",
            f"--checkpoint={tmp_path}/read",
        ]
    )
    main(["show", f"--table={tmp_path}/out", "--order=id", "--form=json"])
    assert capsys.readouterr().out.split() == [
        '{"id":1,"name":null}',
        '{"id":2,"name":"b"}',
    ]
