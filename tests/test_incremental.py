"""Test that incremental jobs produce the same result as a single run over the full input."""

import random
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from signalyard.jobs.traces import store_service_links
from signalyard.jobs.trends import poll_batch_folders
from signalyard.jobs.vehicles import PositionStore
from signalyard.operators.rates import counter_rates
from signalyard.operators.series import as_named_series
from signalyard.sources.batch_folders import BatchFolders
from signalyard.streaming.rates import RATES, keep_rates
from signalyard.streaming.replay import replay
from signalyard.streaming.vehicles import digest_reports
from tests.support import assert_same_rows, timestamp_at, create_df, collect_sorted_rows


def test_batch_folder_is_processed_once_and_only_after_success_marker(
    spark, namespace, tmp_path
):
    for batch_ms, text in ((5000, "#a b 2\n\n"), (10_000, "#a b 3\n")):
        (tmp_path / f"counts-{batch_ms}").mkdir()
        (tmp_path / f"counts-{batch_ms}/part-0").write_text(text)
    poll = partial(
        poll_batch_folders, BatchFolders(spark, f"{tmp_path}/counts"), namespace, 5
    )
    (tmp_path / "counts-10000/_SUCCESS").touch()
    assert collect_sorted_rows(poll()) == [(1, "#a b", 3)]
    (tmp_path / "counts-5000/_SUCCESS").touch()
    assert (
        collect_sorted_rows(poll()) == collect_sorted_rows(poll()) == [(1, "#a b", 5)]
    )


def test_rerunning_a_day_overwrites_only_its_links(spark, namespace):
    def create_spans_df(child_service: str):
        child_spans = [
            (1, 2 + day, 1, child_service, None, timestamp_at(day * 86_400), 1, None)
            for day in (0, 1)
        ]
        return create_df(
            spark,
            [(1, 1, None, "web", None, timestamp_at(0), 1, None), *child_spans],
            "trace_spans",
        )

    store_service_links(create_spans_df("db"), namespace)
    links_df = store_service_links(
        create_spans_df("cache"), namespace, date(2024, 1, 2)
    ).scan()
    expected = [(date(2024, 1, 1), "db"), (date(2024, 1, 2), "cache")]
    assert collect_sorted_rows(links_df, "day", "child_service") == expected


def test_positions_recover_from_failure_between_table_writes(spark, feed, namespace):
    job = partial(digest_reports, spark, namespace=namespace)
    original, corrected = (
        (n, "bus", timestamp_at(0), float(n), 45.0, None, None, None, None)
        for n in (1, 2)
    )
    feed(job, "vehicle_reports", [original])
    feed(job, "vehicle_reports", [corrected], failing_table="positions")
    store = PositionStore(namespace)
    for table in (store.by_tile, store.by_vehicle):
        assert collect_sorted_rows(table.scan(), "report_id") == [(2,)]


def test_streaming_rates_match_batch_for_out_of_order_samples(spark, namespace):
    rows = [
        ("m", [("pod", "a")], timestamp_at(t), float(t % 400))
        for t in range(3200, 4100, 45)
    ]
    samples_df = create_df(spark, rows, "metric_samples")
    job = partial(keep_rates, spark, namespace=namespace, metric="m")
    replay(samples_df, F.hash("ts"), job, deliveries=3)
    batch_df = counter_rates(as_named_series(samples_df), 10).filter("samples > 1")
    streamed_df = namespace.table("rates", RATES).scan()
    assert_same_rows(
        collect_sorted_rows(streamed_df, "t", "rate"),
        collect_sorted_rows(batch_df, "t", "rate"),
    )
