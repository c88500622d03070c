"""Helpers for applying vectorized kernels to a column in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in ``column`` with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into ordered slices of at most ``max_bytes``; a single row may exceed the limit."""
    for batch in batches:
        if batch.nbytes > max_bytes and len(batch) > 1:
            midpoint = len(batch) // 2
            yield from slices([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif len(batch):
            yield batch


def apply_arrow_kernel(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Sequence],
    output_fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with ``output_fields`` (DDL); ``kernel`` returns one array per field."""
    passthrough_schema = df.drop(column).schema
    kernel_schema = StructType.fromDDL(output_fields)
    schema = StructType([*passthrough_schema, *kernel_schema])
    arrow_types = [to_arrow_type(field.dataType) for field in kernel_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, slice_bytes):
            results = map(pa.array, kernel(batch[column]), arrow_types)
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *results],
                schema.names,
            )

    return df.mapInArrow(process_batches, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the non-empty words with their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def group_by_row(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row by their ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` in order."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def cross_product_indices(
    left_lens: np.ndarray, right_lens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the row-wise Cartesian product of two list columns, given their list lengths.

    Returns each pair's row index and the indices of its elements in the flattened columns.
    """
    rows = np.repeat(np.arange(len(left_lens)), left_lens)
    left_indices = np.repeat(np.arange(len(rows)), right_lens[rows])
    return (
        rows[left_indices],
        left_indices,
        concat_ranges((np.cumsum(right_lens) - right_lens)[rows], right_lens[rows]),
    )
