"""Queries that round-trip rows through a table or file format."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from signalyard.jobs.tables import build_reverse_index
from signalyard.operators.joins import skew_join
from signalyard.operators.preview import preview
from signalyard.scratch import scratch_path
from signalyard.sources.csv_files import export_csv, read_csv
from signalyard.sources.inputs import read_table
from signalyard.sources.keyed import Namespace, TableSpec

VEHICLE_STATES = TableSpec(
    "vehicle_id string, report_id bigint, ts timestamp, longitude double, latitude double, "
    "heading int, route_id string, run_id string",
    key=("vehicle_id",),
    newest_by=("ts", "report_id"),
)
VEHICLE_ROUTES = TableSpec(
    "vehicle_id string, report_id bigint, route_id string",
    key=("vehicle_id",),
    newest_by=("report_id",),
)
ROUTE_VEHICLES = TableSpec(
    "route_id string, vehicle_id string", key=("route_id", "vehicle_id")
)


def upsert_vehicle_states(
    batches: Sequence[DataFrame], namespace: Namespace
) -> DataFrame:
    """Upsert batches of reports, in any order, into ``vehicle_states`` and return its rows."""
    states_table = namespace.create_table("vehicle_states", VEHICLE_STATES)
    for reports in batches:
        states_table.upsert(reports)
    return states_table.scan()


def reverse_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each vehicle's last reported route, and index the vehicles by route."""
    namespace = Namespace(spark, scratch_path(spark, "fleet"))
    base_table = namespace.create_table("vehicle_routes", VEHICLE_ROUTES)
    index_table = namespace.create_table("route_vehicles", ROUTE_VEHICLES)
    base_table.upsert(read_table(spark, data_dir, "vehicle_reports"))
    build_reverse_index(base_table, index_table)
    vehicle_counts = (
        index_table.scan().groupBy("route_id").agg(count("*").alias("route_vehicles"))
    )
    return skew_join(index_table.scan(), vehicle_counts, ["route_id"])


def table_preview(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("vehicle_reports", "tagged_records", "workloads"),
) -> DataFrame:
    """Return the first ten rows of each table, ordered by its first column, as JSON and text."""

    def build_preview(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        row_id = col("row")[df.columns[0]].alias("row_id")
        preview_df = preview(df, df.columns[:1], forms=("json", "text"))
        return preview_df.select(
            lit(table_name).alias("table_name"),
            "position",
            row_id,
            "as_json",
            "as_text",
        )

    return reduce(DataFrame.union, map(build_preview, table_names))


def csv_export(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("record_id", "tag", "ts", "record"),
    folder: str | None = None,
) -> DataFrame:
    """Export ``columns`` of the tagged records as CSV files, and read them back."""
    folder = folder or scratch_path(spark, "csv")
    schema = export_csv(read_table(spark, data_dir, "tagged_records"), columns, folder)
    return read_csv(spark, folder, schema)
