"""Near-duplicate detection by Jaccard similarity of word shingles, using SetSketch.

1. Sketch each text once, and collapse documents with identical shingle sets into one node.
2. Assign nodes with a matching band of registers to the same LSH bucket, and merge buckets into
   candidate clusters.
3. Use the joint likelihood of two sketches to discard false positives caused by chance collisions or
   a shared passage.
4. Verify the remaining candidates on their full sets, first against their cluster's hub. This
   resolves a group of near-identical documents of any size with one comparison per node.
5. Where a cluster's remaining nodes are still disconnected, ``merge_similar_groups`` verifies the
   unresolved links between them. Buckets are never capped, and their pairs are never enumerated.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from signalyard.llm.batches import (
    apply_arrow_kernel,
    group_by_row,
    list_lengths,
    cross_product_indices,
    sanitize_text,
)
from signalyard.llm.bloom import apply_bloom_filter
from signalyard.llm.circles import (
    BLOCK_SETS,
    group_by_hub,
    merge_similar_groups,
    merge_groups,
    meets_jaccard_threshold,
)
from signalyard.llm.corpus import document_key, join_decisions
from signalyard.llm.set_sketch import REGISTER_DTYPE, JointEstimate, SetSketch
from signalyard.llm.shingles import build_shingle_sets
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize

_SCREEN_SLICE_BYTES = 256 << 10
_CANDIDATES_SCHEMA = (
    "suspects array<struct<node bigint, near_hub boolean, near_other boolean>>"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    Two documents are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. The likelihood test misses such a pair with probability below
    ``risk``. Each task compares about ``block_sketches`` sketches or ``block_sets`` sets at a time;
    neither block size limits recall.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch: SetSketch = SetSketch()
    risk: float = 1e-7
    block_sketches: int = 64
    block_sets: int = BLOCK_SETS

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be 1 to 100 percent"
            )


def group_similar_documents(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for each row. ``component_id`` is the
    smallest id in the document's component, and documents with that id are ``kept``. The similarity
    threshold is inclusive. Every edge is verified on the full sets of 64-bit shingle hashes.

    A text shorter than the shingle width forms one shingle. Null, empty and blank texts have no
    shingles and match nothing. Null ids sort last. Duplicate rows get the same result, texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, settings).drop("key")


def drop_similar_documents(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``group_similar_documents`` keeps, with all columns unchanged."""
    duplicate_keys = materialize(
        _assign_components(docs, settings).filter("NOT kept").select("key").distinct()
    )
    return join_decisions(docs, document_key(), duplicate_keys, "left_anti").select(
        "row.*"
    )


def _assign_components(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    texts = docs.select(document_key(), sanitize_text())
    schema = "size bigint, digest binary, registers binary"
    sketches = materialize(
        apply_arrow_kernel(texts, "text", partial(_sketch_texts, settings), schema)
    )
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key").alias("first")
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(struct(sort_key, "size", "registers")).alias("chosen"))
        .select("digest", "chosen.*", monotonically_increasing_id().alias("node"))
    )
    grouped = nodes.select("node", "digest", "first").join(
        _group_nodes(nodes, texts, settings), "node"
    )
    canonical_ids = grouped.groupBy("group").agg(
        F.min("first")["key"]["doc_id"].alias("leader")
    )
    canonical_by_digest = materialize(
        skew_join(grouped, canonical_ids, ["group"]).select("digest", "leader")
    )
    representatives = nodes.select("digest", "first").join(
        canonical_by_digest, "digest", "left"
    )
    component_id = coalesce("leader", "first.key.doc_id", "key.doc_id")
    return skew_join(sketches, representatives, ["digest"], "left").select(
        "key",
        "key.doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("key.doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _group_nodes(
    nodes: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``(node, group)`` for nodes that may have a near-duplicate."""
    candidates = materialize(
        _screen_candidates(_group_bands_by_hub(nodes, settings.sketch), nodes, settings)
    )
    shingle_sets = materialize(
        _build_candidate_shingle_sets(candidates, nodes, texts, settings.shingle_words)
    )
    hub_sets = shingle_sets.toDF("hub", "hub_size", "hub_shingles")
    hub_pairs = (
        candidates.filter("near_hub").select("hub", "node").join(shingle_sets, "node")
    )
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("bigint")
    is_similar = meets_jaccard_threshold(
        overlap, col("size"), col("hub_size"), settings.percent
    )
    edges = (
        skew_join(hub_pairs, hub_sets, ["hub"])
        .filter(is_similar)
        .selectExpr("hub AS a", "node AS b")
    )
    groups = merge_groups(shingle_sets.selectExpr("node", "node AS group"), edges)

    peer_candidates = candidates.filter("near_other").join(groups, "node")
    unresolved_hubs = (
        peer_candidates.groupBy("hub")
        .agg((F.min("group") < F.max("group")).alias("open"))
        .filter("open")
    )
    unresolved_nodes = materialize(
        skew_join(peer_candidates, unresolved_hubs, ["hub"]).select("node").distinct()
    )
    return merge_similar_groups(
        shingle_sets.join(unresolved_nodes, "node"),
        groups,
        settings.percent,
        settings.block_sets,
    )


def _group_bands_by_hub(nodes: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return ``(hub, node)`` for the non-hub nodes of each candidate cluster.

    The hub is the node with the largest total bucket size. Among near-identical documents, this is
    the one closest to the original.
    """
    bands = nodes.select(
        "node", explode(sketch.band_hashes(col("registers"))).alias("bucket")
    )
    shared_buckets = materialize(bands.groupBy("bucket").count().filter("count > 1"))
    members = skew_join(bands, shared_buckets, ["bucket"])
    weight = F.sum("count").over(Window.partitionBy("node")).alias("weight")
    clusters = group_by_hub(materialize(members.select("bucket", "node", weight)))
    return materialize(clusters.filter("hub != node").select("hub", "node"))


def _screen_candidates(
    clusters: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``(hub, node, near_hub, near_other)`` for nodes that may have a match in their cluster.

    Sketches are not compared across blocks, so every non-hub node in a multi-block cluster is
    conservatively flagged ``near_other``.
    """
    sketches = nodes.select("node", struct("node", "size", "registers").alias("sketch"))
    block_counts = clusters.groupBy("hub").agg(
        ceil(count("*") / settings.block_sketches).alias("blocks")
    )
    node_blocks = skew_join(clusters, block_counts, ["hub"]).selectExpr(
        "hub", "blocks", "pmod(xxhash64(node), blocks) AS block", "node"
    )
    replicated_hubs = block_counts.selectExpr(
        "hub", "blocks", "explode(sequence(0, blocks - 1))", "hub"
    )
    flags = {"on_rim": col("node") != col("hub"), "crowded": col("blocks") > 1}
    member = struct(*(flag.alias(name) for name, flag in flags.items()), "sketch.*")
    blocks = (
        skew_join(node_blocks.union(replicated_hubs), sketches, ["node"])
        .groupBy("hub", "block")
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    screened = apply_arrow_kernel(
        blocks,
        "members",
        partial(_screen_blocks, settings),
        _CANDIDATES_SCHEMA,
        _SCREEN_SLICE_BYTES,
    )
    return screened.select("hub", inline("suspects"))


def _build_candidate_shingle_sets(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return ``(node, size, shingles)`` for candidates and their hubs, avoiding a full text shuffle."""
    required_nodes = candidates.selectExpr(
        "stack(2, node, IF(near_hub, hub, node)) AS node"
    ).distinct()
    key_hash = xxhash64("key").alias("hash")
    required_keys = materialize(
        nodes.join(required_nodes, "node").select("node", "size", "first.key")
    )
    prefiltered = apply_bloom_filter(
        texts.select("*", key_hash), required_keys.select(key_hash), "hash"
    )
    matched = (
        skew_join(prefiltered, required_keys, ["key"])
        .select("node", "size", "text")
        .dropDuplicates(["node"])
    )
    return apply_arrow_kernel(
        matched,
        "text",
        lambda batch: [build_shingle_sets(batch, width)],
        "shingles array<bigint>",
    )


def _sketch_texts(settings: SimilaritySettings, texts: pa.Array) -> list:
    shingle_sets = build_shingle_sets(texts, settings.shingle_words)
    sizes = list_lengths(shingle_sets)
    digests = map(
        xxhash.xxh3_128_digest,
        np.split(shingle_sets.flatten().to_numpy(), np.cumsum(sizes)[:-1]),
    )
    return [
        sizes,
        list(digests),
        [row.tobytes() for row in settings.sketch.registers(shingle_sets)],
    ]


def _screen_blocks(settings: SimilaritySettings, blocks: pa.Array) -> list[pa.Array]:
    """Find candidates by comparing each block's sketches with its hub (listed first) and each other."""
    members = blocks.flatten()
    lengths = list_lengths(blocks)
    is_non_hub, is_multi_block, sizes = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("on_rim", "crowded", "size")
    )
    packed = b"".join(members.field("registers").to_pylist())
    registers = np.frombuffer(packed, REGISTER_DTYPE).reshape(len(members), -1)
    pairs = np.array(cross_product_indices(lengths, lengths)[1:])
    pairs = pairs[:, (pairs[0] < pairs[1]) & ~(is_non_hub & is_multi_block)[pairs[0]]]
    estimate = JointEstimate(*registers[pairs], sizes[pairs])
    pairs = pairs[:, estimate.may_reach(settings.percent / 100, settings.risk)]

    near_hub = np.zeros(len(members), bool)
    near_other = is_non_hub & is_multi_block
    near_hub[pairs[1, ~is_non_hub[pairs[0]]]] = True
    near_other[pairs[:, is_non_hub[pairs[0]]]] = True
    kept_indices = np.flatnonzero(near_hub | near_other)
    candidates = pa.StructArray.from_arrays(
        [
            members.field("node").take(kept_indices),
            near_hub[kept_indices],
            near_other[kept_indices],
        ],
        ["node", "near_hub", "near_other"],
    )
    return [
        group_by_row(
            candidates,
            np.repeat(np.arange(len(blocks)), lengths)[kept_indices],
            len(blocks),
        )
    ]
