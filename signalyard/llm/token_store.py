"""Read and write token ids as ORC files.

A store has a ``shards`` folder with one file per range of document ids, and a small ``manifest``
table with each shard's offset in the corpus-wide token stream. Token ids are run-length encoded
integers. Stripes are read in parallel, and predicate pushdown on ``doc_id`` skips stripes using their
statistics and row groups using their index and Bloom filter.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from signalyard.llm.batches import apply_arrow_kernel, slices, sanitize_text
from signalyard.llm.word_encoder import TextEncoder, WordEncoder

MAX_BROADCAST_SHARDS = 4_000_000
_TEXT_BYTES_PER_BATCH = 8 << 20
_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, tokens array<int>"
_SHARD_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a ``tokenizers`` file readable by the driver, and the end-of-document token id.

    ``by_word`` selects the much faster ``WordEncoder``, which requires a compatible tokenizer.
    """

    path: str
    end_id: int
    by_word: bool = False


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings: stripe size, row index stride, Bloom filter false positive rate and codec."""

    stripe_bytes: int = 32 << 20
    index_rows: int = 1_000
    bloom_error: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # Format version 0.12 uses RLEv2 for integer columns.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.create.index": "true",
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: TokenizerConfig,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to a new ``folder``, sorted by id.

    Texts are shuffled once, before encoding, and are never truncated. A null text is treated as
    empty and produces only the end-of-document token. Null ids sort last. Rows are not deduplicated:
    all rows with the same id are written, ordered by a hash of their text. Other columns are
    ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    # Cache the encoder in the broadcast value, which lives as long as a worker runs this job.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary.path).read_text("utf-8")}
    )
    encoder_cls = WordEncoder if vocabulary.by_word else TextEncoder

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, tokens_written = broadcast_state.value, 0
        for batch in slices(batches, _TEXT_BYTES_PER_BATCH):
            if "encoder" not in state:
                state["encoder"] = encoder_cls(state["definition"])
            encoded = state["encoder"].encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], vocabulary.end_id)
            offsets += np.arange(len(offsets))
            tokens = pa.ListArray.from_arrays(offsets, ids)
            columns = [
                batch["doc_id"],
                tokens_written + offsets[:-1],
                np.diff(offsets),
                tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "tokens"])
            tokens_written += offsets[-1]

    sort_keys = (asc_nulls_last("doc_id"), "tie")
    (
        docs.select(
            col("doc_id").cast("bigint"), xxhash64("text").alias("tie"), sanitize_text()
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, _ENCODED_SCHEMA)
        .withColumn("shard", spark_partition_id())
        .write.options(**layout.options())
        .orc(f"{folder}/shards")
    )
    shard_sizes_df = (
        _read_shards(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    base_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes_df.select("shard", base_offset.alias("base")).write.orc(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, tokens)``, where ``start`` is the corpus-wide token offset."""
    manifest_df = spark.read.schema("shard int, base bigint").orc(f"{folder}/manifest")
    if manifest_df.count() <= MAX_BROADCAST_SHARDS:
        manifest_df = broadcast(manifest_df)
    joined_df = _read_shards(spark, folder).join(manifest_df, "shard")
    return joined_df.selectExpr(
        "doc_id", "base + offset AS start", "n_tokens", "tokens"
    )


def checksum_tokens(stored_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)``, checksumming token ids as little-endian uint32."""
    tokens_df = stored_df.select("doc_id", "start", "tokens")
    return apply_arrow_kernel(
        tokens_df, "tokens", _compute_checksums, "n_tokens bigint, ids_crc32 bigint"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{folder}/shards")


def _compute_checksums(tokens: pa.ListArray) -> list:
    ids = tokens.flatten().to_numpy().astype("<u4")
    offsets = tokens.offsets.to_numpy()
    boundaries = (offsets - offsets[0]).tolist()
    return [
        np.diff(boundaries),
        [zlib.crc32(ids[start:end]) for start, end in pairwise(boundaries)],
    ]
