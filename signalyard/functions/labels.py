"""Column expressions for label maps. Empty labels are treated as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_values,
    sort_array,
    transform,
    when,
)

INTERNAL_PREFIX = "__"


def label(name: Column | str) -> Column:
    """Look up ``name`` in the ``labels`` column, defaulting to an empty string."""
    return coalesce(col("labels")[name], lit(""))


def label_columns(*names: str, **aliases: str) -> dict[str, Column]:
    """Return a column per label in ``names``, plus ``aliases`` given as ``column="label"``."""
    column_to_label = {name: name for name in names} | aliases
    return {column: label(name) for column, name in column_to_label.items()}


def label_entries(labels: Column | str) -> Column:
    """Return non-empty labels as a comparable array of ``(key, value)`` structs, sorted by name."""
    entries = map_entries(labels)
    non_empty_entries = F.filter(entries, lambda entry: entry["value"] != "")
    # Higher-order functions are interpreted, so only filter the few rows with empty values.
    return sort_array(
        when(~array_contains(map_values(labels), ""), entries).otherwise(
            non_empty_entries
        )
    )


def format_label_entries(entries: Column | str) -> Column:
    """Format sorted label entries as ``name=value,name=value``."""
    pairs = transform(
        entries, lambda entry: concat(entry["key"], lit("="), entry["value"])
    )
    return concat_ws(",", pairs)


def label_key(labels: Column | str) -> Column:
    """Build a ``name=value,name=value`` key from the non-empty labels, sorted by name."""
    return format_label_entries(label_entries(labels))


def public_labels(labels: Column | str) -> Column:
    """Drop empty labels and internal labels used only for service discovery and scraping."""
    return map_filter(
        labels, lambda name, value: ~name.startswith(INTERNAL_PREFIX) & (value != "")
    )


def overwrite_labels(labels: Column | str, overrides: Column) -> Column:
    """Merge the ``overrides`` map into ``labels``, overwriting existing keys."""
    unchanged_labels = map_filter(
        labels, lambda name, _: ~map_contains_key(overrides, name)
    )
    return map_concat(unchanged_labels, overrides)
