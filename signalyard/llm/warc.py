"""Read and write WARC archives with payload deduplication.

A collection is a folder containing the ``archives`` and a ``manifest`` that lists them. Each task
attempt writes its own files, and only files from attempts that Spark commits are added to the
manifest, so a lost executor at worst leaves orphaned files that are never read.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
    to_csv,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.llm.batches import SLICE_BYTES, slices, sanitize_text
from signalyard.llm.warc_records import CAPTURE_FIELDS, encode_record, read_records
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize
from signalyard.sources.files import FileSystem

UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
_MANIFEST_SCHEMA = "archive string, bytes bigint"
_STREAM_BUFFER_BYTES = 1 << 20
_CAPTURES_PER_BATCH = 10_000


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a
    response record and the others get revisit records. Files roll over on reaching ``archive_bytes``.

    A null ``html`` becomes an empty payload, a null URL becomes ``about:blank``, and ``fetched_at``
    defaults to ``UNKNOWN_TIME``. Null ids sort last, and all rows that tie on the smallest id,
    including duplicates, are written as responses. Payloads are never truncated, other columns are
    ignored, and empty input produces an empty collection.
    """
    timestamp = coalesce(lit(fetched_at), lit(UNKNOWN_TIME))
    page = struct(
        isnull("page_id").alias("unnamed"),
        "page_id",
        sanitize_text("url"),
        _format_warc_date(timestamp),
    )
    payloads_df = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    hashed_df = payloads_df.withColumn("digest", sha2("payload", 256))
    originals_df = materialize(
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_original = col("page.page_id").eqNullSafe(col("original.page_id"))
    records_df = skew_join(hashed_df, originals_df, ["digest"], "left").withColumn(
        "original", when(~is_original, col("original"))
    )
    FileSystem(pages.sparkSession.sparkContext, folder).make_folder(
        f"{folder}/archives"
    )
    archive_uri = _resolve_archive_uri(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(archive_uri)
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slices(batches, SLICE_BYTES)
        )
        records = (encode_record(**row) for row in rows)
        for record in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with fs.open_output_stream(
                f"{root}/{name}", None, _STREAM_BUFFER_BYTES
            ) as stream:
                bytes_written = stream.write(record)
                while bytes_written < archive_bytes and (
                    next_record := next(records, None)
                ):
                    bytes_written += stream.write(next_record)
            yield pa.record_batch({"archive": [name], "bytes": [bytes_written]})

    records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_captures(
    spark: SparkSession, folder: str, task_bytes: int = 128 << 20
) -> DataFrame:
    """Read and verify all records into ``archive`` and the ``Capture`` fields, with ``date`` as ``fetched_at``."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    archive_uri = _resolve_archive_uri(spark, folder)
    total_bytes = manifest_df.agg(F.sum("bytes")).first()[0] or 0
    schema = StructType.fromDDL(f"archive string, {CAPTURE_FIELDS}")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(archive_uri)
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with fs.open_input_stream(
                f"{root}/{name}", None, _STREAM_BUFFER_BYTES
            ) as stream:
                captures = ((name, *capture) for capture, _ in read_records(stream))
                while rows := list(islice(captures, _CAPTURES_PER_BATCH)):
                    yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // task_bytes
    )
    captures_df = manifest_df.repartition(num_partitions).mapInArrow(
        read_partition, schema
    )
    return captures_df.withColumn("fetched_at", col("date").cast("timestamp")).drop(
        "date"
    )


def read_payloads(captures_df: DataFrame, folder: str) -> DataFrame:
    """Return ``(page_id, payload)`` for the response records in ``captures_df``, read by offset."""
    archive_uri = _resolve_archive_uri(captures_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(archive_uri)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for archive, archive_rows in groupby(rows, itemgetter("archive")):
            with fs.open_input_file(f"{root}/{archive}") as stream:
                yield from _read_payloads_at_offsets(
                    stream, (row["offset"] for row in archive_rows)
                )

    offsets_df = captures_df.where("record_type = 'response'").select(
        "archive", "offset"
    )
    return offsets_df.orderBy("archive", "offset").mapInArrow(
        read_partition, "page_id bigint, payload binary"
    )


def _read_payloads_at_offsets(
    stream: pa.NativeFile, offsets: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    ids, payloads, batch_bytes = [], [], 0
    for offset, next_offset in pairwise(chain(offsets, [None])):
        stream.seek(offset)
        capture, payload = next(read_records(stream, offset))
        ids.append(capture.page_id)
        payloads.append(payload)
        if (
            batch_bytes := batch_bytes + len(payload)
        ) >= SLICE_BYTES or next_offset is None:
            yield pa.record_batch(
                {"page_id": pa.array(ids, pa.int64()), "payload": payloads}
            )
            ids, payloads, batch_bytes = [], [], 0


def _format_warc_date(timestamp: Column) -> Column:
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}
    return to_csv(struct(timestamp), options).alias("date")


def _resolve_archive_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the archives so that Arrow uses the same filesystem as Spark."""
    return (
        FileSystem(spark.sparkContext, folder)
        .uri(f"{folder}/archives")
        .replace("s3a:", "s3:", 1)
    )
