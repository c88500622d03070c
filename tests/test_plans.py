"""Assertions on the physical plans of the main operators."""

import re

import pytest

from signalyard.functions.times import TimeRange
from signalyard.operators import multiline
from signalyard.operators.series import filter_to_lookback_range
from signalyard.plans.logs import queries as logs
from signalyard.plans.metrics import queries as metrics
from signalyard.plans.points import queries as points
from signalyard.plans.tables import queries as tables
from signalyard.plans.traces import queries as traces
from signalyard.plans.trends import queries as trends
from signalyard.plans.vehicles import queries as vehicles
from signalyard.presets.fleet_panels import FLEET_PANELS
from signalyard.scratch import materialize
from signalyard.sources.inputs import read_table
from tests.support import timestamp_at, data_dir, executed_plan

DECLARATIVE_QUERIES = (
    trends.trending_hashtags,
    logs.log_structure_all_formats,
    metrics.counter_rate,
    metrics.panel_availability,
    metrics.mbean_series_broker,
    points.point_minute_rollup,
    vehicles.vehicle_recent_track,
    traces.service_link_latency_quantiles,
)


@pytest.mark.parametrize("query", DECLARATIVE_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(spark, query):
    plan = executed_plan(query(spark, data_dir("sf0.001")))
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_trending_hashtags_prunes_columns_preaggregates_and_avoids_global_sort(spark):
    plan = executed_plan(trends.trending_hashtags(spark, data_dir("sf0.001")))
    assert all(
        fragment in plan
        for fragment in (
            "ReadSchema: struct<value:string>",
            "partial_count",
            "TakeOrdered",
        )
    )
    assert plan.count("Exchange") == 1


def test_table_preview_does_not_shuffle(spark):
    assert "Exchange" not in executed_plan(
        tables.table_preview(spark, data_dir("sf0.001"))
    )


def test_multiline_merge_scans_input_twice_and_avoids_collect_set(spark, monkeypatch):
    intermediate_dfs = []
    monkeypatch.setattr(
        multiline,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    events_plan = executed_plan(logs.log_multiline_events(spark, data_dir("sf0.001")))
    scan_counts = [
        plan.count("log_lines.parquet")
        for plan in (*map(executed_plan, intermediate_dfs), events_plan)
    ]
    assert scan_counts == [1, 1]
    assert "collect_set" not in events_plan


@pytest.mark.parametrize("name", FLEET_PANELS)
def test_panel_pushes_down_metric_and_time_filters_to_every_scan(spark, name):
    samples_df = filter_to_lookback_range(
        read_table(spark, data_dir("sf0.001"), "metric_samples"),
        TimeRange(timestamp_at(0), timestamp_at(300)),
    )
    pushed_filters = re.findall(
        r"PushedFilters: .*", executed_plan(FLEET_PANELS[name].lines(samples_df))
    )
    expected = ("(metric,", "GreaterThanOrEqual(ts,", "LessThanOrEqual(ts,")
    assert pushed_filters and all(
        fragment in filters for filters in pushed_filters for fragment in expected
    )


def test_cpu_rates_are_repartitioned_before_aggregation(spark):
    plan = executed_plan(metrics.panel_cpu_total(spark, data_dir("sf0.001")))
    rate_stage_plan = plan.partition("Generate")[0].rpartition("Exchange")[2]
    assert "Aggregate" not in rate_stage_plan
