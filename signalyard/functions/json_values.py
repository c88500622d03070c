"""Strictly typed JSON accessors. A type mismatch returns null instead of coercing the value."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

# Preserve microsecond timestamp precision and include null fields in the output.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def get_variant_field(value: Column, path: str) -> Column:
    """Extract the variant at ``path`` from the variant ``value``."""
    return try_variant_get(value, path, "variant")


def as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested Python data to a single literal of ``data_type``, for use in rule tables."""
    return from_json(lit(json.dumps(value)), data_type)


def to_lossless_json(record: Column) -> Column:
    """Serialize a struct to JSON that round-trips losslessly. NaN and infinities are quoted."""
    return to_json(record, LOSSLESS_JSON_OPTIONS)
