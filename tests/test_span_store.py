"""Tests for the bucketed span store: daily service links, searches, and scan and shuffle behaviour."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from signalyard.cli import main
from signalyard.functions.times import TimeRange
from signalyard.jobs.traces import SpanStore
from signalyard.operators.traces import SpanFilter, links_for_day, merge_spans
from signalyard.session import session_settings
from tests.support import timestamp_at, executed_plan, create_df, collect_sorted_rows


def january_date(day: int) -> date:
    return date(2024, 1, day)


def span(
    trace_id,
    span_id,
    parent_id,
    service,
    day,
    operation=None,
    duration=None,
    failed=None,
) -> tuple:
    return (
        trace_id,
        span_id,
        parent_id,
        service,
        operation,
        day and timestamp_at((day - 1) * 86_400),
        duration,
        failed,
    )


@pytest.fixture
def opened(monkeypatch):
    """Record the days of January requested by each call to ``SpanStore.reports_on``."""
    requested_days = []
    original_reports_on = SpanStore.reports_on

    def spy_reports_on(store, days):
        requested_days.append(sorted(day.day for day in days))
        return original_reports_on(store, days)

    monkeypatch.setattr(SpanStore, "reports_on", spy_reports_on)
    return requested_days


def test_link_day_reads_only_partitions_containing_its_traces(spark, namespace, opened):
    store = SpanStore(namespace, buckets=3)
    initial_rows = [
        span(1, 1, None, None, 1),
        span(1, 1, None, "web", None),
        span(1, 2, 1, "db", 31),
    ]
    initial_rows += [
        span(2, 1, None, "web", 30),
        span(2, 2, 1, "auth", 30, failed=True),
    ]
    store.load(create_df(spark, initial_rows, "trace_spans"))
    for day in store.days():
        store.link_day(day)
    assert opened == [[1, 31], [30], [1, 31]]
    unchanged_link = (january_date(30), "web", "auth", 1, 1, 1)
    assert collect_sorted_rows(store.links.scan()) == [
        unchanged_link,
        (january_date(31), "web", "db", 1, 0, 2),
    ]

    late_rows = [
        span(1, 2, 1, "cache", 31),
        span(1, 3, 2, "db", 15),
        span(2, 3, 1, "db", 30),
    ]
    store.load(create_df(spark, initial_rows + late_rows, "trace_spans"))
    store.link_day(january_date(31))
    assert collect_sorted_rows(store.links.scan()) == [
        unchanged_link,
        (january_date(31), "web", "cache", 1, 0, 3),
    ]


def test_bucketing_avoids_shuffling_stored_data_and_distributes_large_trace_evenly(
    spark, namespace
):
    store = SpanStore(namespace, buckets=4)
    day = january_date(1)
    large_trace = [
        span(1, 0, None, "web", 1),
        *(span(1, span_id, 0, "db", 1) for span_id in range(1, 4000)),
    ]
    for batch in (large_trace, large_trace[:9], [span(2, 0, None, "web", 2)]):
        store.load(create_df(spark, batch, "trace_spans"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trace_days_df = store.days_of(store.traces_on([day]))
        spans_df = merge_spans(store.reports_on([day]))
        assert re.findall(
            r"Exchange hashpartitioning\((\w+)", executed_plan(trace_days_df)
        ) == ["day"]
        assert "Exchange" not in executed_plan(spans_df)
        assert re.search(
            r"PartitionFilters: \[day#\d+ IN \(undated,2024-01-01\)\]",
            executed_plan(spans_df),
        )
        parent_side_plan = (
            executed_plan(links_for_day(spans_df, day))
            .partition("Join")[2]
            .partition("FileScan")
        )
        assert (
            "Exchange" not in parent_side_plan[0]
            and "Bucketed: true" in parent_side_plan[2]
        )
        assert collect_sorted_rows(links_for_day(spans_df, day)) == [
            (day, "web", "db", 3999, 0)
        ]
        partition_counts_df = (
            spans_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert all(
            900 < count < 1100
            for (count,) in collect_sorted_rows(partition_counts_df, "count")
        )


def test_search_filters_merged_spans_and_returns_complete_traces(
    spark, namespace, opened
):
    rows = [
        # Two reports of one span match the filter once merged; the trace continues three weeks later.
        span(1, 1, None, "web", 5, "get"),
        span(1, 1, None, None, 9, None, 700),
        span(1, 2, 1, "db", 25),
        # Non-matches: trace 2 meets the filter only across two spans, trace 3 only in an overridden report.
        span(2, 1, None, "web", 5, "get", 1),
        span(2, 2, 1, "db", 5, "get", 900),
        span(3, 1, None, "web", 5, "get", 900),
        span(3, 1, None, "web", 4, "get", 900),
        span(4, 1, None, "db", None, failed=True),
        span(5, 1, None, "web", 17, "get", 900),
    ]
    store = SpanStore(namespace)
    assert store.search(SpanFilter()).count() == 0
    store.load(create_df(spark, rows, "trace_spans"))
    opened.clear()
    slow_span_filter = SpanFilter(
        "web",
        "get",
        700,
        during=TimeRange(timestamp_at(4 * 86_400), timestamp_at(5 * 86_400 - 1)),
    )
    assert collect_sorted_rows(store.search(slow_span_filter)) == [
        (1, 1, None, "web", "get", timestamp_at(4 * 86_400), 700, False, True),
        (1, 2, 1, "db", None, timestamp_at(24 * 86_400), None, False, False),
    ]
    assert opened == [[4, 5, 9, 25], [5, 9, 25]]
    assert collect_sorted_rows(
        store.search(SpanFilter(is_error=True)), "trace_id", "ts"
    ) == [(4, None)]


def test_fetch_prunes_index_buckets_for_one_trace_and_joins_for_many(
    spark, namespace, monkeypatch, tmp_path
):
    store = SpanStore(namespace, buckets=4)
    rows = [
        span(trace_id, n, None, "web", 1 + trace_id * n % 3)
        for trace_id in range(40)
        for n in (0, 1)
    ]
    store.load(create_df(spark, [*rows, span(7, 2, 0, "db", None)], "trace_spans"))
    assert "EqualTo(trace_id,7)" in executed_plan(store.fetch([7]))
    assert store.fetch([]).count() == 0

    trace_ids_df = create_df(spark, [(7,), (7,), (9,), (99,), (None,)], "trace_id int")
    expected = [(7, 0), (7, 1), (7, 2), (9, 0), (9, 1)]
    assert (
        collect_sorted_rows(store.fetch(trace_ids_df), "trace_id", "span_id")
        == expected
    )
    monkeypatch.setattr("signalyard.jobs.traces.MAX_LISTED_TRACES", 1)
    assert (
        collect_sorted_rows(store.fetch(trace_ids_df), "trace_id", "span_id")
        == expected
    )

    # Corrupt the index files of all other buckets so that reading any of them fails the test.
    target_bucket = spark.sql("SELECT pmod(hash(9L), 4)").first()[0]
    other_bucket_files = list(
        Path(namespace.path, "days_of_traces").rglob(
            f"part-*_0000[!{target_bucket}].*.parquet"
        )
    )
    for path in other_bucket_files:
        path.write_bytes(bytes(path.stat().st_size))
    assert len(other_bucket_files) == 10
    main(
        [
            "fetch-traces",
            f"--namespace={namespace.path}",
            "--trace=9",
            f"--output={tmp_path}/found",
        ]
    )
    assert (
        collect_sorted_rows(spark.read.json(f"{tmp_path}/found"), "trace_id", "span_id")
        == expected[3:]
    )


def test_recovers_partitions_and_buckets_for_tables_missing_from_catalog(
    spark, namespace, tmp_path
):
    rows = [
        span(7, 0, None, "web", 1),
        *(span(7, n, 0, "db", 2, failed=n == 1) for n in range(1, 30)),
    ]
    create_df(spark, rows, "trace_spans").write.parquet(f"{tmp_path}/spans")
    namespace_arg = f"--namespace={namespace.path}"
    for num_buckets in (3, 5):
        main(
            [
                "store-spans",
                f"--spans={tmp_path}/spans",
                namespace_arg,
                f"--buckets={num_buckets}",
            ]
        )
        for table in spark.sql("SHOW TABLES LIKE 'signalyard_*'").collect():
            spark.sql(f"DROP TABLE {table.tableName}")
    main(["link-stored-days", namespace_arg])
    assert collect_sorted_rows(SpanStore(namespace).links.scan()) == [
        (january_date(2), "web", "db", 29, 1, 2)
    ]
    main(
        [
            "search-traces",
            namespace_arg,
            "--service=db",
            "--failed",
            f"--output={tmp_path}/found",
        ]
    )
    result_df = spark.read.json(f"{tmp_path}/found")
    assert collect_sorted_rows(result_df.groupBy("matched").count()) == [
        (False, 29),
        (True, 1),
    ]
