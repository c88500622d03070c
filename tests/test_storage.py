"""Tests for keyed tables, CSV files and idempotent jobs."""

import shutil
from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error
from signalyard.jobs.metrics import ingest_readings
from signalyard.operators.beans import BeanNaming, BeanRule
from signalyard.scratch import materialize, scratch_step
from signalyard.session import session_settings
from signalyard.sources.csv_files import export_csv, read_csv
from signalyard.sources.keyed import Namespace, TableSpec
from tests.support import timestamp_at, executed_plan, create_df, collect_sorted_rows

NAME_AMOUNT_SCHEMA = "name string, amount bigint"


def test_failed_upsert_leaves_table_unchanged(spark, namespace):
    table = namespace.create_table("last", TableSpec(NAME_AMOUNT_SCHEMA, ("name",)))
    table.upsert(create_df(spark, [("a", 1), ("b", 2)], NAME_AMOUNT_SCHEMA))
    failing_df = table.scan().withColumn("amount", raise_error("lost").cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.lookup(name="b")) == [("b", 2)]
    namespace.drop()
    assert namespace.table_names() == []


def test_vacuum_deletes_only_unreferenced_files_from_current_run(
    spark, namespace, tmp_path
):
    spec = TableSpec(NAME_AMOUNT_SCHEMA, ("name",), partition_by="name")
    namespace.create_table("first", spec).upsert(
        create_df(spark, [("earlier", 1)], NAME_AMOUNT_SCHEMA)
    )
    # Copy the table to simulate one written by a previous run.
    copy_path = shutil.copytree(tmp_path / "tables/first", tmp_path / "tables/copy")
    namespace.table("copy", spec).upsert(
        create_df(spark, [("expired", 2), ("live", None)], NAME_AMOUNT_SCHEMA)
    )
    reopened_table = namespace.table("copy", spec)
    reopened_table.drop_partitions(["earlier", "expired"])
    [unreferenced_path] = reopened_table.vacuum()
    assert collect_sorted_rows(spark.read.parquet(unreferenced_path), "name") == [
        ("earlier",)
    ]
    remaining_partitions = sorted(path.name for path in copy_path.glob("data/*/part*"))
    assert remaining_partitions == ["partition=earlier", "partition=live"]
    assert collect_sorted_rows(reopened_table.scan()) == [("live", None)]


def test_repeated_upserts_clean_up_unreferenced_layers_and_old_commits(spark, tmp_path):
    spec = TableSpec(NAME_AMOUNT_SCHEMA, ("name",), summed=True, partition_by="name")
    batch_df = create_df(spark, [("a", 1)], NAME_AMOUNT_SCHEMA)
    table = Namespace(spark, str(tmp_path), grace_s=0).create_table("sums", spec)
    for _ in range(20):
        table.upsert(batch_df, unique=True)
    assert (
        len(list(tmp_path.glob("sums/data/*"))) == len(table.scan().inputFiles()) == 6
    )
    assert len(list(tmp_path.glob("sums/commits/*.json"))) <= 8
    assert collect_sorted_rows(
        Namespace(spark, str(tmp_path)).table("sums", spec).scan()
    ) == [("a", 20)]


def test_lookup_prunes_partitions_by_key(spark, namespace):
    table = namespace.create_table(
        "pairs",
        TableSpec(NAME_AMOUNT_SCHEMA, ("name", "amount"), partition_by="amount div 10"),
    )
    table.upsert(create_df(spark, [("a", 1), ("a", 25)], NAME_AMOUNT_SCHEMA))
    result_df = table.lookup(amount=25)
    assert (collect_sorted_rows(result_df), len(result_df.inputFiles())) == (
        [("a", 25)],
        1,
    )
    assert collect_sorted_rows(table.lookup(name="a")) == [("a", 1), ("a", 25)]


def test_scratch_step_deletes_its_files_on_exit(spark):
    with scratch_step(spark):
        scoped_files = materialize(spark.range(1)).inputFiles()
    unscoped_files = materialize(spark.range(1)).inputFiles()
    assert [
        Path(urlparse(files[0]).path).exists()
        for files in (scoped_files, unscoped_files)
    ] == [False, True]


def test_session_settings_are_restored_after_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session_settings(spark, {"spark.example": "on"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get("spark.example") == "on"
    assert spark.conf.get("spark.example", None) is None


@pytest.mark.parametrize("columns", [["id", "text"], ["text"], ["id"]])
def test_csv_round_trip_is_lossless(spark, tmp_path, columns):
    texts = [
        None,
        "",
        " ",
        " padded ",
        'a,"b"',
        "back\\",
        "two\nlines\r\n",
        "žluť 🚌",
        r"\N",
        r"\\N",
        "#x",
    ]
    source_df = create_df(
        spark,
        [(index or None, text) for index, text in enumerate(texts)],
        "id int, text string",
    )
    schema = export_csv(source_df, columns, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), schema)
    ) == collect_sorted_rows(source_df, *columns)


def test_ingest_readings_adds_target_labels_and_is_idempotent(spark, namespace):
    naming = BeanNaming("queue", [BeanRule(r"size of (\w+)", "size", {"zone": "$1"})])
    values = [
        (1, "size of q", 2.0),
        (1, "size of q", 3.0),
        (1, "size of q", float("nan")),
    ]
    values += [(1, "size of q", None), (1, "other", 1.0), (9, "size of q", 1.0)]
    rows = [
        (n, target_id, "queue", bean, timestamp_at(0), value)
        for n, (target_id, bean, value) in enumerate(values)
    ]
    readings_df = create_df(spark, rows, "mbean_readings")
    targets_df = create_df(
        spark, [(1, "all", [("__address__", "h:1"), ("zone", "z")])], "scrape_targets"
    )
    for _ in range(2):
        store = ingest_readings(
            readings_df, targets_df, namespace, [naming], {"all": []}
        )
    stored_rows = collect_sorted_rows(store.scan(), "metric", "label_key", "value")
    assert stored_rows == [("size", "exported_zone=q,instance=h:1,zone=z", 3.0)]


def test_multi_layer_scan_sorts_once_and_prunes_unused_columns(spark, namespace):
    schema = f"{NAME_AMOUNT_SCHEMA}, remark string"
    table = namespace.create_table("last", TableSpec(schema, ("name",)))
    table.upsert(create_df(spark, [("a", 5, "old"), ("b", 2, "kept")], schema))
    table.upsert(create_df(spark, [("a", None, "new")], schema))
    amounts_df = table.scan().select("name", "amount")
    plan = executed_plan(amounts_df)
    assert plan.count("Sort [") == 1 and "remark" not in plan
    assert collect_sorted_rows(amounts_df) == [("a", None), ("b", 2)]
