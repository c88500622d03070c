"""Near-duplicate detection by SimHash (Charikar, 2002).

Documents with identical fingerprints are collapsed into one node before the pair search, so any
number of exact duplicates costs the same as a single document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, min_by, struct, xxhash64

from signalyard.llm.batches import apply_arrow_kernel, sanitize_text
from signalyard.llm.corpus import document_key, join_decisions
from signalyard.llm.covering import FINGERPRINT_BITS, HammingCode, find_hamming_pairs
from signalyard.operators.graphs import connected_components
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize, materialize_with_count

SHINGLE_SEED = 42
_FINGERPRINTS_PER_TASK = 100_000
_SHINGLES_PER_COUNT = 2**16 - 1


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their 64-bit fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the document's connected component.

    A text shorter than a shingle is treated as one shingle. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Null ids sort last, so a component's id is null only
    if all its ids are. Duplicate rows each get a result, texts are never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = skew_join(
        fingerprints, _find_representatives(fingerprints, max_distance), ["fingerprint"]
    )
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per ``group_near_duplicates`` component.

    Ties on the id are broken by content hash, and identical rows are deduplicated. All columns pass
    through unchanged, regardless of their names.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = (
        _find_representatives(fingerprints, max_distance)
        .filter("own = leader")
        .select("leader.key")
    )
    retained_keys, num_duplicate_keys = materialize_with_count(
        fingerprints.groupBy("key").count().join(representatives, "key", "left_semi"),
        col("count") > 1,
    )
    deduplicated = join_decisions(
        docs, document_key(), retained_keys.filter("count = 1"), "left_semi"
    ).select("row")
    if num_duplicate_keys:
        duplicates = join_decisions(
            docs, document_key(), retained_keys.filter("count > 1"), "left_semi"
        )
        first_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated = deduplicated.union(
            duplicates.groupBy("key").agg(first_row).select("row")
        )
    return deduplicated.select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    kernel = partial(_fingerprint_texts, shingle_words)
    texts = docs.select(document_key(), sanitize_text())
    return materialize(apply_arrow_kernel(texts, "text", kernel, "fingerprint bigint"))


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint`` with its first document (``own``) and its component's first (``leader``)."""
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    nodes, num_nodes = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    # Fingerprints are small but each is replicated hundreds of times, so size partitions by row count.
    num_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        num_nodes // _FINGERPRINTS_PER_TASK,
    )
    repartitioned = nodes.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    pairs = find_hamming_pairs(
        repartitioned, max_distance, HammingCode.for_count(num_nodes)
    )
    edges = pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    components = connected_components(edges).toDF("fingerprint", "component")
    linked_nodes = materialize(nodes.join(components, "fingerprint"))
    representatives = linked_nodes.groupBy("component").agg(
        F.min("own").alias("leader")
    )
    assignments = skew_join(linked_nodes, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return nodes.join(assignments, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "own")
    )


def _fingerprint_texts(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    bits = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return [np.packbits(bits).view(np.int64)]


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    """Return whether each bit is set in more than half of the text's shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
