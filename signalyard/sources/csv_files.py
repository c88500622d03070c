"""CSV export and import with lossless round trips.

Files follow RFC 4180, in UTF-8 with no header. A null is an empty field, and an empty string is a
pair of quotes. In a single-column file an empty field would be a blank line, which readers skip, so
null is written as ``\\N`` and a string of backslashes followed by N is escaped with an extra backslash.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Quoted line breaks make a file unsplittable, so cap each file at a size one task can handle.
_ROWS_PER_FILE = 2_000_000
_NULL_SENTINEL = r"\N"


def export_csv(df: DataFrame, columns: Sequence[str], path: str) -> StructType:
    """Write ``columns`` of ``df`` to a new directory at ``path`` and return the schema for reading."""
    if not columns:
        raise ValueError("choose at least one column")
    selected_df = df.select(*columns)
    if len(columns) == 1:
        writer = _replace_in_text(selected_df, r"\A\\+N\z", r"\\$0").write.option(
            "nullValue", _NULL_SENTINEL
        )
    else:
        writer = selected_df.write
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)
    return selected_df.schema


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``export_csv``."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(parsed_schema).options(**_CSV_OPTIONS, multiLine=True)
    if len(parsed_schema) == 1:
        return _replace_in_text(
            reader.csv(path, nullValue=_NULL_SENTINEL), r"\A\\(\\+N)\z", "$1"
        )
    # Spark reads the nullValue string as null even when quoted, so use one that is not in the data.
    return reader.csv(path, nullValue=uuid.uuid4().hex)


def _replace_in_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    ((column_name, data_type),) = df.dtypes
    if data_type != "string":
        return df
    return df.select(regexp_replace(df[0], pattern, replacement).alias(column_name))
