"""Per-language divergence between the term distributions of corpus sources.

Texts are deduplicated, keeping their copy count in each source, so each is tokenized only once. All
later stages use weighted counts and integer arithmetic.

A distance is a sum over the whole vocabulary, but is never computed term by term for all pairs. All
terms unseen in a source share one probability, so a pair's sum is a closed form for two empty sources,
corrected for each source using the histogram of its counts, and again for the terms they share.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc,
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from signalyard.llm.batches import (
    list_lengths,
    cross_product_indices,
    concat_ranges,
    slices,
    split_words,
    sanitize_text,
)
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import top_rows
from signalyard.scratch import materialize

SCALE = 1_000_000_000
_GROUP_COLUMNS = ("lang", "slot")
_TERM_COUNT_SLICE_BYTES = 16 << 20
_TALLY_ENTRIES = 1 << 20
_PAIRING_SLICE_BYTES = 512 << 10
# Lowercases A to Z and replaces every non-letter ASCII character with a space.
_CASE_FOLD_TABLE = bytes(
    code if code > 0x7F or chr(code) in string.ascii_letters else 0x20
    for code in range(256)
).lower()


@dataclass(frozen=True)
class DivergenceSettings:
    """Vocabulary, smoothing and reporting settings for ``audit_sources``.

    A language's vocabulary is the terms found in at least ``min_documents`` of its documents, and
    ``smoothing`` is added to each count. Each source's ``top_terms`` most distinctive terms are
    reported. Sources are compared in tiles of ``tile_sources``, which bounds a task's work per term
    without affecting the results.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    tile_sources: int = 64

    def __post_init__(self):
        if min(self.smoothing, self.top_terms, self.tile_sources) < 1:
            raise ValueError(
                "the smoothing, the number of terms and the tile must be positive"
            )


def audit_sources(
    docs: DataFrame, settings: DivergenceSettings = DivergenceSettings()
) -> DataFrame:
    """Compare the sources of ``docs`` (``text``, ``lang``, ``source``) within each language.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each source, and
    the language as a whole, assigns every vocabulary term a smoothed probability in billionths,
    rounded down and incremented by one. The per-term divergence is ``(p - q) ** 2 // (p + q)``.

    Returns ``(lang, source, part, item, value, rank)``. In part ``pair``, the item is another source
    and the value is the summed divergence (triangular discrimination). In part ``term``, the item is a
    term that occurs in the source and is overrepresented relative to its language. Rows are ranked by
    descending value, with ties broken by the item's byte order.

    A null text, language or source is treated as empty, and sources without terms are still compared.
    Duplicate rows all count, texts of any length are processed in full, other columns are ignored, and
    empty input produces empty output.
    """
    rows = docs.select(sanitize_text("lang"), sanitize_text("source"), sanitize_text())
    source_number = row_number().over(Window.partitionBy("lang").orderBy("source"))
    sources = materialize(
        rows.select("lang", "source").distinct().withColumn("slot", source_number - 1)
    )
    term_counts = materialize(
        _count_vocabulary_terms(
            _deduplicate_texts(rows, sources), settings.min_documents
        )
    )
    histogram = materialize(
        term_counts.groupBy(*_GROUP_COLUMNS, "count").agg(
            F.count("*").alias("terms"), count_if("first_use").alias("first_uses")
        )
    )
    models = materialize(_build_source_models(sources, histogram, settings.smoothing))

    def with_probability(counts: DataFrame) -> DataFrame:
        p = _smoothed_probability(col("count"), "size", settings.smoothing)
        return skew_join(counts, models, _GROUP_COLUMNS).withColumn("p", p)

    term_probs = with_probability(term_counts)
    pairs = _compute_pairwise_distances(
        models, with_probability(histogram), term_probs, settings.tile_sources
    )
    terms = (
        term_probs.withColumn(
            "q",
            _smoothed_probability(col("lang_count"), "lang_size", settings.smoothing),
        )
        .filter("p > q")
        .select(
            "lang",
            "source",
            col("term").alias("item"),
            _divergence_term("p", "q").alias("value"),
        )
    )
    sort_keys = [desc("value"), asc("item")]
    group_keys = ["lang", "source"]
    rank = row_number().over(Window.partitionBy(group_keys).orderBy(sort_keys))
    ranked_terms = top_rows(terms, sort_keys, settings.top_terms, group_keys)
    return (
        pairs.withColumns({"part": lit("pair"), "rank": rank})
        .unionByName(ranked_terms.withColumn("part", lit("term")))
        .select(*group_keys, "part", "item", "value", "rank")
    )


def _deduplicate_texts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(lang, text, holders)`` per distinct text; ``holders`` has its copy count per source."""
    hashed = rows.withColumn("digest", unhex(sha2("text", 256)))
    copy_counts = hashed.groupBy("lang", "source", "digest").agg(
        F.count("*").alias("copies")
    )
    text_sources = (
        skew_join(copy_counts, sources, ["lang", "source"])
        .groupBy("lang", "digest")
        .agg(collect_list(struct("slot", "copies")).alias("holders"))
    )
    texts = hashed.groupBy("lang", "digest").agg(any_value("text").alias("text"))
    return texts.join(text_sources.hint("merge"), ["lang", "digest"]).drop("digest")


def _count_vocabulary_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return ``(lang, term, slot, count, lang_count, first_use)`` for each language's vocabulary."""
    counts_schema = "lang string, term string, slot int, documents bigint, count bigint"
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "first_use": col("slot") == F.min("slot").over(term_window),
    }
    return (
        texts.mapInArrow(_count_terms, counts_schema)
        .repartition("lang", "term")
        .groupBy("lang", "term", "slot")
        .agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
        .withColumns(totals)
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document and occurrence counts per term and source, weighted by copy count."""
    for chunk in slices(batches, _TERM_COUNT_SLICE_BYTES):
        for lang in chunk["lang"].unique():
            for counts in _count_language_terms(
                chunk.filter(pc.equal(chunk["lang"], lang))
            ):
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(counts["term"])), **counts}
                )


def _count_language_terms(chunk: pa.RecordBatch) -> Iterator[dict]:
    normalized = [
        text.translate(_CASE_FOLD_TABLE)
        for text in chunk["text"].cast(pa.binary()).to_pylist()
    ]
    words, word_rows = split_words(pa.array(normalized, pa.binary()).view(pa.string()))
    terms = words.dictionary_encode()
    codes = terms.indices.to_numpy().astype(np.int64)
    postings, term_freqs = np.unique(codes << 32 | word_rows, return_counts=True)
    codes, rows = np.divmod(postings, 1 << 32)

    slots, copy_counts = (
        field.to_numpy() for field in chunk["holders"].flatten().flatten()
    )
    source_counts = list_lengths(chunk["holders"])
    offsets = (np.cumsum(source_counts) - source_counts)[rows]
    fan_out = source_counts[rows]
    # A text can appear in any number of sources, so expand its terms in batches to bound memory.
    split_points = np.flatnonzero(np.diff(np.cumsum(fan_out) // _TALLY_ENTRIES)) + 1
    for indices in filter(len, np.split(np.arange(len(postings)), split_points)):
        source_idx = concat_ranges(offsets[indices], fan_out[indices])
        posting_idx = np.repeat(indices, fan_out[indices])
        keys = codes[posting_idx] << 32 | slots[source_idx]
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        term, slot = np.divmod(keys[order[group_starts]], 1 << 32)
        weights = copy_counts[source_idx[order]]
        yield {
            "term": terms.dictionary.take(term),
            "slot": slot.astype(np.int32),
            "documents": np.add.reduceat(weights, group_starts),
            "count": np.add.reduceat(
                weights * term_freqs[posting_idx[order]], group_starts
            ),
        }


def _build_source_models(
    sources: DataFrame, histogram: DataFrame, smoothing: int
) -> DataFrame:
    """Compute each source's token count (``size``), language totals and ``unseen`` term probability."""
    source_totals = histogram.groupBy(*_GROUP_COLUMNS).agg(
        F.sum(col("count") * col("terms")).alias("size"),
        F.sum("first_uses").alias("first_uses"),
    )
    lang_window = Window.partitionBy("lang")
    lang_totals = {
        "lang_size": F.sum("size").over(lang_window),
        "vocabulary": F.sum("first_uses").over(lang_window),
    }
    with_totals = (
        sources.join(source_totals, list(_GROUP_COLUMNS), "left")
        .fillna(0)
        .withColumns(lang_totals)
        .drop("first_uses")
    )
    return with_totals.withColumn(
        "unseen", _smoothed_probability(lit(0), "size", smoothing)
    )


def _smoothed_probability(count: Column, size: str, smoothing: int) -> Column:
    """Compute the smoothed probability using decimals, since scaled counts can overflow 64 bits."""
    total = greatest(col(size) + smoothing * col("vocabulary"), lit(1))
    return 1 + call_function(
        "div", (count + smoothing).cast("decimal(20, 0)") * SCALE, total
    )


def _divergence_term(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _compute_pairwise_distances(
    models: DataFrame, histogram: DataFrame, term_probs: DataFrame, tile: int
) -> DataFrame:
    """Return ``(lang, source, item, value)`` for each ordered pair of sources in a language."""
    other_models = models.selectExpr(
        "lang", "slot AS other", "source AS item", "unseen AS other_unseen"
    )
    unseen_divergence = _divergence_term("unseen", "other_unseen")
    pair_columns = [*_GROUP_COLUMNS, "other"]
    source_corrections = (
        skew_join(histogram, other_models, ["lang"])
        .groupBy(*pair_columns)
        .agg(
            F.sum(
                col("terms")
                * (_divergence_term("p", "other_unseen") - unseen_divergence)
            ).alias("value")
        )
    )
    corrections = (
        source_corrections.unionByName(
            _compute_shared_term_corrections(term_probs, tile)
        )
        .selectExpr(
            "lang", "stack(2, slot, other, other, slot) AS (slot, other)", "value"
        )
        .groupBy(*pair_columns)
        .agg(F.sum("value").alias("correction"))
    )
    distance = col("vocabulary") * unseen_divergence + zeroifnull("correction")
    pairs = (
        skew_join(models, other_models, ["lang"])
        .filter("slot != other")
        .join(corrections, pair_columns, "left")
    )
    return pairs.select("lang", "source", "item", distance.alias("value"))


def _compute_shared_term_corrections(term_probs: DataFrame, tile: int) -> DataFrame:
    """Return ``(lang, slot, other, value)``, pre-aggregated in tasks to avoid a row per term and pair."""
    tiles = (
        term_probs.repartition("lang", "term")
        .groupBy("lang", "term", floor(col("slot") / tile).alias("tile"))
        .agg(collect_list(struct("slot", "p", "unseen")).alias("users"))
    )
    return (
        tiles.join(tiles.toDF("lang", "term", "other_tile", "others"), ["lang", "term"])
        .filter("tile < other_tile OR tile = other_tile AND size(users) > 1")
        .select("lang", "users", "others")
        .mapInArrow(_sum_shared_terms, "lang string, slot int, other int, value bigint")
    )


def _sum_shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for chunk in slices(batches, _PAIRING_SLICE_BYTES):
        rows, left_idx, right_idx = cross_product_indices(
            list_lengths(chunk["users"]), list_lengths(chunk["others"])
        )
        left_fields, right_fields = (
            [field.to_numpy() for field in chunk[side].flatten().flatten()]
            for side in ("users", "others")
        )
        upper_triangle = left_fields[0][left_idx] < right_fields[0][right_idx]
        slot, p, p_unseen = (field[left_idx[upper_triangle]] for field in left_fields)
        other_slot, q, q_unseen = (
            field[right_idx[upper_triangle]] for field in right_fields
        )
        correction = (
            divergence(p, q)
            - divergence(p, q_unseen)
            - divergence(p_unseen, q)
            + divergence(p_unseen, q_unseen)
        )
        pair_columns = {
            "lang": chunk["lang"].take(rows[upper_triangle]),
            "slot": slot,
            "other": other_slot,
        }
        grouped = pa.table(pair_columns | {"value": correction}).group_by(
            list(pair_columns), use_threads=False
        )
        yield from grouped.aggregate([("value", "sum")]).rename_columns(
            [*pair_columns, "value"]
        ).to_batches()
