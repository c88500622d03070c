"""Test queries that have no exact SQL reference against brute force or their error bounds."""

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalyard.operators.hotspots import PlanarProjection, hotspot_centres
from signalyard.plans.logs import queries as logs
from signalyard.plans.logs.sql import MULTILINE_EVENTS
from signalyard.plans.metrics import queries as metrics
from signalyard.plans.traces import queries as traces
from signalyard.plans.trends import queries as trends
from signalyard.plans.trends.sql import EXACT_HASHTAG_REACH, HASHTAG_TOTALS
from signalyard.plans.vehicles import queries as vehicles
from signalyard.presets.bean_rules import KAFKA
from signalyard.presets.log_formats import LOG_FORMATS
from tests.support import (
    create_arrow_table,
    timestamp_at,
    data_dir,
    create_df,
    collect_sorted_rows,
    run_sql,
    to_sorted_rows,
)


@pytest.fixture
def folder():
    return data_dir("sf0.001")


def test_reach_approximates_distinct_author_count(spark, folder):
    exact_rows = to_sorted_rows(run_sql(EXACT_HASHTAG_REACH, folder))
    expected = [
        (tag, count, pytest.approx(authors, rel=0.1))
        for tag, count, authors in exact_rows
    ]
    assert collect_sorted_rows(trends.hashtag_reach_estimate(spark, folder)) == expected


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark, folder):
    min_share, max_error = 0.03, 0.02
    exact_counts = dict(to_sorted_rows(run_sql(HASHTAG_TOTALS, folder)))
    total = sum(exact_counts.values())
    assert len(exact_counts) > 2 / max_error
    actual = collect_sorted_rows(
        trends.hashtag_heavy_hitters(spark, folder, min_share, max_error)
    )
    assert {tag for tag in exact_counts if exact_counts[tag] >= min_share * total} <= {
        row[0] for row in actual
    }
    for tag, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[tag] >= (min_share - max_error) * total
        assert abs(estimate - exact_counts[tag]) <= max_error * total


def test_label_cardinality_approximates_exact_counts(spark, folder):
    rows_by_label = defaultdict(list)
    for sample in pq.read_table(f"{folder}/metric_samples.parquet").to_pylist():
        labels = frozenset(pair for pair in sample["labels"] if pair[1])
        for name, value in labels:
            rows_by_label[sample["metric"], name].append((value, labels))
    expected = [
        (
            *key,
            len(rows),
            *(pytest.approx(len(set(column)), rel=0.1) for column in zip(*rows)),
        )
        for key, rows in sorted(rows_by_label.items())
    ]
    assert (
        collect_sorted_rows(metrics.label_cardinality_estimate(spark, folder))
        == expected
    )


def test_latency_quantiles_approximate_exact_values(spark, tmp_path):
    calls = [(1, n, 0, "db", "read", timestamp_at(0), n, None) for n in range(1, 5001)]
    spans = [(1, 0, None, "web", None, None, None, None), *calls, *calls[:900]]
    pq.write_table(
        create_arrow_table(spans, "trace_spans"), tmp_path / "trace_spans.parquet"
    )
    [link] = collect_sorted_rows(
        traces.service_link_latency_quantiles(spark, str(tmp_path))
    )
    assert link[1:4] == ("web", "db", 5000)
    assert link[4:] == pytest.approx((2500, 4750, 4950), abs=25)


def test_classifier_is_accurate_on_held_out_lines(spark):
    input_dir = data_dir("sf0.01")
    lines_df = spark.read.parquet(f"{input_dir}/log_lines.parquet")
    informative_df = lines_df.filter(
        r"length(message) >= 60 AND message NOT RLIKE '^\\s'"
    )
    held_out_df = logs.log_format_classifier(spark, input_dir).filter("held_out")
    eval_df = held_out_df.join(
        informative_df, ["host", "source", "byte_offset"], "left_semi"
    )
    assert (
        np.mean(
            [a == b for a, b in collect_sorted_rows(eval_df, "log_host", "predicted")]
        )
        >= 0.85
    )


def test_all_log_formats_match_python_reference(spark, folder):
    formats_by_name = {fmt.name: fmt for fmt in LOG_FORMATS}
    rows = logs.log_structure_all_formats(spark, folder).toArrow().to_pylist()
    rows_by_key = {(row["host"], row["file"], row["byte_offset"]): row for row in rows}
    events = run_sql(MULTILINE_EVENTS, folder).to_pylist()
    assert len(rows) == len(events)
    for event in events:
        log_format = formats_by_name.get(event["log_host"])
        patterns = log_format.patterns if log_format else ()
        matches = (
            re.search(pattern, event["message"], re.DOTALL | re.ASCII)
            for pattern in patterns
        )
        match = next(filter(None, matches), None)
        expected = match.groupdict() if match else {"message": event["message"]}
        expected.pop("has_context", None)
        expected["parsed"] = bool(match or not (log_format and log_format.strict))
        row = rows_by_key[event["host"], event["source"], event["byte_offset"]]
        assert {name: row[name] for name in expected} == expected


def test_broker_series_match_python_reference(spark, folder):
    expected = []
    for row in pq.read_table(f"{folder}/mbean_readings.parquet").to_pylist():
        if (
            row["component"] != "kafka"
            or row["value"] is None
            or not math.isfinite(row["value"])
        ):
            continue
        for rule in KAFKA.rules:
            if match := re.search(rule.pattern, row["bean"]):
                texts = [
                    rule.metric,
                    *(text for pair in rule.labels.items() for text in pair),
                ]
                texts = [
                    match.expand(re.sub(r"\$(\d)", r"\\g<\1>", text)) for text in texts
                ]
                sanitised = [re.sub("[^A-Za-z0-9:_]", "_", text) for text in texts]
                labels = sorted(zip(sanitised[1::2], texts[2::2]))
                label_key = ",".join(
                    f"{name}={value}" for name, value in labels if value
                )
                expected.append((row["reading_id"], sanitised[0].lower(), label_key))
                break
    series_df = metrics.mbean_series_broker(spark, folder)
    assert collect_sorted_rows(
        series_df, "reading_id", "metric", "label_key"
    ) == sorted(expected)


def test_hotspots_find_well_separated_clusters(spark):
    true_centres = [(0.0, 45.0), (0.5, 45.5), (1.0, 45.0)]
    rows = [
        (lon + step / 1e4, lat) for lon, lat in true_centres for step in (-1, 0, 0, 1)
    ]
    positions_df = create_df(spark, rows, "longitude double, latitude double")
    centres_df = hotspot_centres(positions_df, 3, PlanarProjection(78_700, 111_200))
    actual = collect_sorted_rows(
        centres_df, "centre_id", "longitude", "latitude", "reports"
    )
    assert np.allclose(
        actual, [(n, *centre, 4) for n, centre in enumerate(true_centres, 1)], atol=1e-3
    )


def test_twelve_hotspots_explain_most_variance(spark):
    centres = np.array(
        collect_sorted_rows(vehicles.vehicle_hotspot_centres(spark, data_dir("sf0.01")))
    )
    coords_m = centres[:, 1:3] * (
        vehicles.TOWN_PROJECTION.east_m,
        vehicles.TOWN_PROJECTION.north_m,
    )
    report_counts = centres[:, 3]
    within_ss = centres[:, 4].sum()
    between_ss = report_counts @ (
        (coords_m - np.average(coords_m, 0, report_counts)) ** 2
    ).sum(axis=1)
    assert len(centres) == 12 and (np.diff(coords_m[:, 0]) >= 0).all()
    assert within_ss <= 0.15 * (within_ss + between_ss)
