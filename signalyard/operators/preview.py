"""Preview the first rows of a DataFrame, one line per row."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace, struct

from signalyard.functions.json_values import to_lossless_json
from signalyard.operators.ordered import top_rows

PreviewFormat = Literal["text", "json"]

# Escape sequences for the characters that a reader may treat as line terminators.
_LINE_BREAKS = {"\n": r"\n", "\r": r"\r"} | {
    char: rf"\u{ord(char):04x}" for char in "\v\f\x1c\x1d\x1e\x85\u2028\u2029"
}


def preview(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int = 10,
    forms: Sequence[PreviewFormat] = ("text",),
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` as ``position``, struct ``row`` and ``as_<form>``.

    The JSON format is lossless. The text format is pipe-delimited and does not truncate values.
    Each task emits only its local top rows, and only the selected rows are rendered.
    """
    if limit < 1 or not order_by:
        raise ValueError("a preview needs an order and a positive number of rows")
    row = col("row")
    cells = (coalesce(row[name].cast("string"), lit("NULL")) for name in df.columns)
    text = replace(concat_ws(" | ", *cells), lit("\\"), lit("\\\\"))
    rendered = {"text": text, "json": to_lossless_json(row)}
    if not rendered.keys() >= set(forms):
        raise ValueError(f"the forms are {' and '.join(rendered)}")
    row_struct = struct(*(df[index] for index in range(len(df.columns))))
    first_rows = top_rows(df, order_by, limit, name="_position").select(
        "_position", row_struct
    )
    formatted_cols = {
        f"as_{form}": _escape_line_breaks(rendered[form]) for form in forms
    }
    return first_rows.toDF("position", "row").withColumns(formatted_cols)


def _escape_line_breaks(text: Column) -> Column:
    for char, escaped in _LINE_BREAKS.items():
        text = replace(text, lit(char), lit(escaped))
    return text
