"""Utilities for formatting, counting and redacting the text spans detected by a scan."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    size,
    transform,
)

from signalyard.llm.corpus import document_key, join_decisions
from signalyard.scratch import materialize

# Offsets count code points, and the end is exclusive.
SPANS_TYPE = "array<struct<kind string, start int, end int>>"
SPAN_FIELDS = ("kind", "start", "end")
Span = tuple[str, int, int]


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort ``spans`` by start offset, then by the position of their kind in ``kinds``."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def format_spans(spans: Column) -> Column:
    """Format ``spans`` as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", *map(span.getField, SPAN_FIELDS))
    )
    return array_join(entries, ",")


def summarise_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return an ``n_<kind>`` count per base kind, the SHA-256 of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def redact_documents(
    docs: DataFrame, scan: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace each span that ``scan`` detects in the ``text`` column with a ``[kind]`` placeholder.

    Overlapping spans are merged into the first. Texts without spans (including nulls), all other
    columns and the row count are unchanged.
    """
    detections = scan(docs.select(document_key().alias("doc_id"), "text")).filter(
        size("spans") > 0
    )
    spans_by_key = materialize(
        detections.select(col("doc_id").alias("key"), "spans").distinct()
    )
    joined = join_decisions(docs, document_key(), spans_by_key, "left")
    redacted_text = arrow_udf(_redact_texts, "string")(
        make_valid_utf8("row.text"), "spans"
    )
    return joined.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind']}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
