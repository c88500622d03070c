"""Tests for late-arriving points and expiry in the tiered store of dotted-path series."""

import random

import pytest

from signalyard.jobs.points import PointStore
from signalyard.presets.retention import ROLLUP_RULES, TIERED_RETENTION_RULES
from signalyard.sources.keyed import Namespace
from tests.support import assert_same_rows, timestamp_at, create_df, collect_sorted_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda name: PointStore(
        Namespace(spark, str(tmp_path / name)), TIERED_RETENTION_RULES, ROLLUP_RULES
    )


def create_points_df(spark, rows: list[tuple]):
    point_rows = [
        (point_id, path, timestamp_at(offset_s), float(value), timestamp_at(0))
        for point_id, path, offset_s, value in rows
    ]
    return create_df(spark, point_rows, "path_points")


def test_late_point_updates_rollups_after_finest_tier_expires(spark, open_store):
    initial_rows = [
        (1, "stats.a.max", 0, 100),
        (2, "stats.b.max", 0, 1),
        (3, "stats.b.max", 10, 2),
    ]
    for rows in (
        initial_rows,
        [(4, "stats.a.max", 10, 1), (5, "stats.b.max", 20, 100)],
    ):
        store = open_store("points")
        store.load(create_points_df(spark, rows), timestamp_at(2 * SECONDS_PER_DAY))
        store.expire(timestamp_at(2 * SECONDS_PER_DAY))
    expected = [
        (f"stats.{name}.max", step_s, 100) for name in "ab" for step_s in (60, 600)
    ]
    assert collect_sorted_rows(store.read(), "path", "step_s", "value") == expected


def test_incremental_load_and_expiry_match_single_batch(spark, open_store):
    rng = random.Random(2)
    paths = ["stats.a", "stats.a.min", "stats.a.max", "carbon.x", "other"]
    start_times = [
        0,
        5 * SECONDS_PER_DAY,
        9 * SECONDS_PER_DAY - 600,
        10 * SECONDS_PER_DAY - 900,
    ]
    rows = [
        (
            n,
            rng.choice(paths),
            rng.choice(start_times) + rng.randrange(900),
            rng.randrange(100),
        )
        for n in range(3000)
    ]
    incremental_store = open_store("parts")
    single_batch_store = open_store("once")
    for batch_index in range(3):
        now = timestamp_at(10 * SECONDS_PER_DAY + 100 * batch_index)
        incremental_store.load(
            create_points_df(spark, rows[batch_index::3] + rows[:50]), now
        )
        incremental_store.expire(now)
    single_batch_store.load(create_points_df(spark, rows), now)
    single_batch_store.expire(now)
    assert_same_rows(
        collect_sorted_rows(incremental_store.read()),
        collect_sorted_rows(single_batch_store.read()),
    )
    assert (
        single_batch_store.read().filter("path = 'stats.a' AND step_s = 600").count()
        > 3
    )


def test_fetch_reads_single_tier_covering_time_range(spark, open_store):
    store = open_store("points")
    now = timestamp_at(3 * SECONDS_PER_DAY)
    values_by_path = {
        "stats.a.max": 2,
        "stats..max": 6,
        "stats.a.b.max": 9,
        "stats.aXmax": 9,
    }
    store.load(
        create_points_df(
            spark, [(1, path, 70, value) for path, value in values_by_path.items()]
        ),
        now,
    )
    graph_df = store.fetch("stats.*.max", timestamp_at(0), timestamp_at(120), now)
    assert collect_sorted_rows(graph_df) == [
        (60, timestamp_at(60), 2, 4, 6),
        (60, timestamp_at(120), 0, None, None),
    ]
    assert {
        path.split("/data/")[0].rpartition("/")[2] for path in graph_df.inputFiles()
    } == {"tier_1"}
