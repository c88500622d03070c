"""Corpus table schemas and helpers for joining per-document decisions back to the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from signalyard.operators.joins import skew_join

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def document_key(*extra_columns: str) -> Column:
    """Build the ``key`` column from the document id and a hash of its text and ``extra_columns``.

    Duplicate rows share a key, different texts with the same id do not, and the key is never null.
    """
    return struct("doc_id", xxhash64("text", *extra_columns).alias("content")).alias(
        "key"
    )


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``decisions``, one per ``key``, to ``docs``, whose columns are nested in a ``row`` struct.

    Nesting prevents name collisions between the caller's columns and the decision columns.
    """
    nested_docs = docs.select(struct("*").alias("row"), key.alias("key"))
    return skew_join(nested_docs, decisions, ["key"], how)
