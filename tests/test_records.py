"""Tests for JSON message serialization and record previews."""

import json
import math

import pytest
from pyspark.sql.functions import desc

from signalyard.operators.preview import preview
from signalyard.plans.tables.queries import table_preview
from signalyard.sources.topics import decode_messages, encode_messages
from tests.support import (
    timestamp_at,
    data_dir,
    create_df,
    collect_sorted_rows,
    run_sql,
)

RECORD_SCHEMA = "id bigint, value string, ts timestamp, amount double"
RECORDS = [
    (1, None, None, None),
    (2, "", timestamp_at(0.000001), math.nan),
    (3, ' "a" \\ \n\r\u2028 ž🚌 ', timestamp_at(-1e10), -math.inf),
    (4, "null", timestamp_at(1), 0.1 + 0.2),
    (2**63 - 1, "NaN", timestamp_at(2), -0.0),
]


def test_messages_are_valid_json_and_round_trip_losslessly(spark):
    messages_df = encode_messages(create_df(spark, RECORDS, RECORD_SCHEMA))
    for (value,) in collect_sorted_rows(messages_df, "value"):
        assert list(json.loads(value, parse_constant=pytest.fail)) == [
            "id",
            "value",
            "ts",
            "amount",
        ]
    received_df = create_df(
        spark,
        [*collect_sorted_rows(messages_df, "value"), ("{cut off",), (None,)],
        "value string",
    )
    actual = repr(collect_sorted_rows(decode_messages(received_df, RECORD_SCHEMA)))
    assert actual == repr(collect_sorted_rows(create_df(spark, RECORDS, RECORD_SCHEMA)))


def test_preview_renders_each_row_on_one_line(spark):
    records_df = (
        create_df(spark, RECORDS, RECORD_SCHEMA)
        .withColumnsRenamed({"id": "position", "value": "row"})
        .drop("ts")
    )
    preview_df = preview(
        records_df.filter("position < 4"), [desc("position")], 3, ("text", "json")
    ).drop("row")
    assert collect_sorted_rows(preview_df) == [
        (
            1,
            r'3 |  "a" \\ \n\r\u2028 ž🚌  | -Infinity',
            r'{"position":3,"row":" \"a\" \\ \n\r\u2028 ž🚌 ","amount":"-Infinity"}',
        ),
        (2, "2 |  | NaN", '{"position":2,"row":"","amount":"NaN"}'),
        (3, "1 | NULL | NULL", '{"position":1,"row":null,"amount":null}'),
    ]


def test_table_preview_returns_lowest_ids_per_table(spark):
    preview_rows = collect_sorted_rows(table_preview(spark, data_dir("sf0.001")))
    for name in ("tagged_records", "vehicle_reports", "workloads"):
        expected = run_sql(
            f"SELECT * FROM {name} ORDER BY 1 LIMIT 10", data_dir("sf0.001")
        )
        table_rows = [row for row in preview_rows if row[0] == name]
        assert [row[1:3] for row in table_rows] == list(
            enumerate(expected[0].to_pylist(), 1)
        )
        assert all(
            list(json.loads(row[3])) == expected.column_names for row in table_rows
        )
