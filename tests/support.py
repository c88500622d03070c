"""Shared test helpers for building small tables and comparing results."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.sources.inputs import SCHEMAS

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of 2024 (UTC)."""
    return START_TIME + timedelta(seconds=seconds)


def make_post_row(offset_s: float, *tags: str, **fields) -> tuple:
    """Build a ``post_messages`` row containing a synthetic post."""
    return (
        0,
        timestamp_at(offset_s),
        json.dumps(
            {"entities": {"hashtags": [{"text": tag} for tag in tags]}, **fields}
        ),
    )


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from ``rows``; ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value)


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, using floating-point columns as the last sort keys."""
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``result`` as sorted tuples with timezone-aware timestamps."""
    return to_sorted_rows((result.select(*columns) if columns else result).toArrow())


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for left, right in zip(actual, expected, strict=False):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(result: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the output of ``sql``."""
    actual = result.toArrow()
    expected = run_sql(sql, input_dir)
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
