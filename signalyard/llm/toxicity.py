"""Score toxicity with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Each word is a separate feature. A few words can make a long text toxic, so plain TF-IDF only finds
neighbours with the same language and topic. Following supervised term weighting (Debole and
Sebastiani, 2003), terms whose frequency differs between the two labels are therefore boosted by their
keyness. These discriminative terms can also be stems, so that inflected forms of an insult match each
other in any language.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from signalyard.llm.batches import (
    apply_arrow_kernel,
    group_by_row,
    list_lengths,
    slices,
    sanitize_text,
)
from signalyard.llm.block_max import BlockMaxIndex, Vectors
from signalyard.llm.corpus import document_key
from signalyard.llm.terms import STEM_MARK, Vocabulary, distinct_terms
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize, materialize_with_metrics

_SEARCH_RESULT_SCHEMA = (
    "evidence array<struct<example_id bigint, toxic int, similarity double>>, norm double, "
    "others array<struct<word bigint, times bigint>>"
)
# Search in large batches to amortize the work on each index block across many texts.
_SLICE_BYTES = 8 << 20
_TERMS_PER_PAGE = 1024
# Avoids division by zero when weighting the vote of an example at distance 0.
_DISTANCE_OFFSET = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for fitting the toxicity classifier.

    ``max_examples`` caps the seeded sample of labelled rows, which in turn limits the size of the
    vocabulary and the index sent to every task. A term is discriminative if its keyness, the
    log-likelihood ratio between the labels, is at least ``min_keyness``. The default is twice the
    logarithm of the number of terms, which is rarely reached by chance. Stems are word prefixes of
    each length in ``stem_lengths``.
    """

    neighbours: int = 10
    max_examples: int = 20_000
    min_keyness: float | None = None
    stem_lengths: Sequence[int] = (5, 6, 7)
    seed: int = 0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) using ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id``, ``score`` (the calibrated probability of label 1) and ``evidence`` (the
    nearest examples with their labels and similarities, with ties broken by lowest id). Rows with
    the same text get the same score. Document frequencies are counted over all of ``docs``.

    Labels with a null id or a value other than 0 or 1 are ignored. Examples are deduplicated by text
    and are toxic if any duplicate is. Texts that share no term with an example, including null and
    empty ones, have no evidence and are scored using the prior from examples with no discriminative
    term. If there are no examples, all scores are 0. Duplicate rows each get a result, texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    examples_df = _sample_examples(docs, labels, settings)
    texts = docs.select("doc_id", sanitize_text())
    vocabulary, boosts = _fit_vocabulary(examples_df, settings)
    corpus_size = docs.count()
    weights = boosts * (
        1
        + np.log(
            (1 + corpus_size) / (1 + _count_document_frequencies(texts, vocabulary))
        )
    )
    search_fn, prior = _index_examples(examples_df, vocabulary, weights, boosts > 1)
    # Fetch one extra neighbour so the same results can be reused for leave-one-out calibration.
    search = _BroadcastFunction(
        docs.sparkSession, partial(search_fn, settings.neighbours + 1)
    )
    hits_df = apply_arrow_kernel(
        texts.select(document_key(), "text"),
        "text",
        search,
        _SEARCH_RESULT_SCHEMA,
        _SLICE_BYTES,
    )
    results_df = materialize(hits_df.withColumn("row", monotonically_increasing_id()))
    search.packed.unpersist()
    calibrate = _fit_calibration(
        *_leave_one_out(results_df, examples_df, settings.neighbours, prior)
    )
    top_k_df = results_df.withColumn(
        "evidence", F.slice("evidence", 1, settings.neighbours)
    )
    score = calibrate(_vote_log_odds(col("evidence"), prior)).alias("score")
    return _rescale_similarities(top_k_df, corpus_size).select(
        "key.doc_id", score, "evidence"
    )


class _BroadcastFunction:
    """A large callable that is broadcast in compressed form and deserialized once per task."""

    def __init__(self, spark: SparkSession, function: Callable):
        pickled = cloudpickle.dumps(function)
        compressed = pa.compress(pickled, "zstd", asbytes=True)
        self.packed = spark.sparkContext.broadcast((compressed, len(pickled), "zstd"))

    @cached_property
    def _function(self) -> Callable:
        return cloudpickle.loads(pa.decompress(*self.packed.value))

    def __call__(self, *args):
        return self._function(*args)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    sampled_labels_df = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .orderBy(xxhash64(lit(settings.seed), "doc_id"), "doc_id", "toxic")
        .limit(settings.max_examples)
    )
    labelled_df = docs.select("doc_id", sanitize_text()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return materialize(
        labelled_df.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )


def _fit_vocabulary(
    examples_df: DataFrame, settings: ToxicitySettings
) -> tuple[Vocabulary, np.ndarray]:
    """Return a vocabulary of all example words and discriminative stems, and each term's boost factor."""
    term_stats_df, totals = materialize_with_metrics(
        apply_arrow_kernel(
            examples_df,
            "text",
            partial(distinct_terms, settings.stem_lengths),
            "terms array<string>",
        )
        .select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
        .withColumn("hash", xxhash64("term")),
        terms=count("*"),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    selected = (
        _select_discriminative_terms(term_stats_df, totals, settings)
        if totals["toxic"] and totals["clean"]
        else []
    )
    word_hashes = (
        term_stats_df.filter(~col("term").endswith(STEM_MARK))
        .select("hash")
        .toArrow()["hash"]
    )
    selected_hashes = np.array([row.hash for row in selected], np.int64)
    hashes = np.union1d(word_hashes.to_numpy(), selected_hashes)
    boosts = np.ones(len(hashes))
    boosts[np.searchsorted(hashes, selected_hashes)] += [
        row.keyness for row in selected
    ]
    stems = pa.array(
        [row.term for row in selected if row.term.endswith(STEM_MARK)], pa.string()
    )
    return Vocabulary(hashes, stems, settings.stem_lengths), boosts


def _select_discriminative_terms(
    term_stats_df: DataFrame, totals: dict, settings: ToxicitySettings
) -> list[Row]:
    """Select terms significantly associated with either label, using Dunning's log-likelihood ratio."""

    def label_keyness(label: str) -> Column:
        label_ratio = totals[label] / (totals["toxic"] + totals["clean"])
        observed = col(label)
        expected = (col("toxic") + col("clean")) * label_ratio
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    threshold = (
        2 * math.log(totals["terms"])
        if settings.min_keyness is None
        else settings.min_keyness
    )
    scored_df = term_stats_df.withColumn(
        "keyness", label_keyness("toxic") + label_keyness("clean")
    )
    return _drop_redundant_stems(
        scored_df.filter(col("keyness") >= threshold).collect(), settings.stem_lengths
    )


def _drop_redundant_stems(
    term_stats: list[Row], stem_lengths: Sequence[int]
) -> list[Row]:
    """Drop stems whose label counts equal those of a more specific term with that prefix.

    Such stems add no information and would only cause false positives on words with the same prefix.
    """
    redundant_stems = {
        (stem, row.toxic, row.clean)
        for row in term_stats
        for length in stem_lengths
        if (stem := row.term[:length] + STEM_MARK) != row.term
    }
    return [
        row
        for row in term_stats
        if (row.term, row.toxic, row.clean) not in redundant_stems
    ]


def _count_document_frequencies(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count how many of ``texts`` contain each vocabulary term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary.hashes), np.int64)
        for batch in slices(batches, _SLICE_BYTES):
            np.add.at(doc_freqs, vocabulary.count(batch["text"])[0].terms, 1)
        pages = np.split(
            doc_freqs, range(_TERMS_PER_PAGE, len(doc_freqs), _TERMS_PER_PAGE)
        )
        yield pa.record_batch(
            {"page": range(len(pages)), "counts": [page.tobytes() for page in pages]}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_totals = defaultdict(int)
        for row in (
            row for batch in slices(batches, _SLICE_BYTES) for row in batch.to_pylist()
        ):
            page_totals[row["page"]] += np.frombuffer(row["counts"], np.int64)
        for page, counts in page_totals.items():
            yield pa.record_batch({"page": [page], "counts": [counts.tobytes()]})

    # Shuffle partial counts in packed pages; one row per term and task would cost more than the counting.
    partial_counts_df = texts.select("text").mapInArrow(
        count_partition, "page bigint, counts binary"
    )
    merged_pages = (
        partial_counts_df.repartition("page")
        .mapInArrow(merge_counts, partial_counts_df.schema)
        .collect()
    )
    counts = b"".join(counts for _, counts in sorted(merged_pages))
    return np.frombuffer(counts, np.int64)


def _index_examples(
    examples_df: DataFrame,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    is_discriminative: np.ndarray,
) -> tuple[Callable[[int, pa.Array], list], float]:
    """Index the examples and return a nearest-neighbour search function and a prior.

    The prior is the smoothed toxic rate among examples with no discriminative term.
    """

    def count_terms(texts: pa.Array) -> list[pa.Array]:
        offsets, *columns = vocabulary.count(texts)[0]
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), column)
            for column in columns
        ]

    term_counts_df = apply_arrow_kernel(
        examples_df, "text", count_terms, "terms array<int>, times array<int>"
    )
    sample = term_counts_df.toArrow().sort_by("doc_id")
    offsets = np.append(0, np.cumsum(list_lengths(sample["terms"])))
    entries = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("terms", "times")
    )
    counts = Vectors(offsets, *entries)
    ids = sample["doc_id"].to_numpy()
    labels = sample["toxic"].to_numpy()
    discriminative_rows = (
        np.searchsorted(
            offsets, np.flatnonzero(is_discriminative[counts.terms]), "right"
        )
        - 1
    )
    baseline_labels = np.delete(labels, discriminative_rows)
    overall_rate = (labels.sum() + 1) / (len(labels) + 2)
    scales = 1 / _tf_idf(counts, weights).norms().clip(1)
    frequencies = counts._replace(weights=1 + np.log(counts.weights))
    index = BlockMaxIndex(frequencies, len(weights), scales=scales)
    search_fn = partial(_search_neighbours, index, vocabulary, weights, ids, labels)
    return search_fn, float(
        (baseline_labels.sum() + overall_rate) / (len(baseline_labels) + 1)
    )


def _tf_idf(counts: Vectors, weights: np.ndarray) -> Vectors:
    return counts._replace(weights=(1 + np.log(counts.weights)) * weights[counts.terms])


def _search_neighbours(
    index: BlockMaxIndex,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    ids: np.ndarray,
    labels: np.ndarray,
    k: int,
    texts: pa.Array,
) -> list:
    """Return each text's ``k`` nearest examples, vector norm and out-of-vocabulary word counts.

    The neighbours and the norm are computed from in-vocabulary terms only.
    """
    known_counts, oov_counts = vocabulary.count(texts)
    queries = _tf_idf(known_counts, weights)
    # The index stores unweighted term frequencies, so apply the examples' term weights on the query side.
    weighted_queries = queries._replace(
        weights=queries.normalised().weights * weights[queries.terms]
    )
    rows, neighbours, similarities = index.nearest(weighted_queries, k)
    hits = pa.StructArray.from_arrays(
        [ids[neighbours], labels[neighbours], similarities],
        ["example_id", "toxic", "similarity"],
    )
    oov_words = pa.StructArray.from_arrays(
        [oov_counts.terms, oov_counts.weights], ["word", "times"]
    )
    evidence = group_by_row(hits, rows, len(texts))
    return [
        evidence,
        queries.norms(),
        group_by_row(oov_words, oov_counts.rows, len(texts)),
    ]


def _rescale_similarities(results_df: DataFrame, corpus_size: int) -> DataFrame:
    """Scale similarities down to account for out-of-vocabulary (OOV) words.

    OOV words affect a text's vector norm but not its neighbours, and their IDF needs a corpus-wide count.
    """
    oov_df = results_df.select("row", inline("others"))
    idf = 1 + log((1 + corpus_size) / (1 + col("count")))
    squared_norms_df = (
        skew_join(oov_df, oov_df.groupBy("word").count().hint("merge"), ["word"])
        .groupBy("row")
        .agg(F.sum(((1 + log("times")) * idf) ** 2).alias("squares"))
    )
    norm_ratio = col("norm") / sqrt(col("norm") ** 2 + zeroifnull("squares"))
    scaled = transform(
        "evidence",
        lambda hit: hit.withField("similarity", hit["similarity"] * norm_ratio),
    )
    return results_df.join(squared_norms_df.hint("merge"), "row", "left").withColumn(
        "evidence", scaled
    )


def _leave_one_out(
    results_df: DataFrame, examples_df: DataFrame, k: int, prior: float
) -> list[np.ndarray]:
    """Return each example's vote from its ``k`` nearest neighbours, excluding itself, and its label."""
    neighbours = F.filter(
        "evidence", lambda hit: hit["example_id"] != col("key.doc_id")
    )
    votes_df = (
        results_df.join(broadcast(examples_df.select(document_key(), "toxic")), "key")
        .groupBy("key", "toxic")
        .agg(F.min(_vote_log_odds(F.slice(neighbours, 1, k), prior)).alias("vote"))
    )
    return [
        column.to_numpy()
        for column in votes_df.select("vote", "toxic").toArrow().columns
    ]


def _vote_log_odds(evidence: Column, prior: float) -> Column:
    """Return the log odds of toxic to clean votes, weighted by inverse cosine distance.

    The prior counts as one vote.
    """

    def sum_votes(label: int, initial: float) -> Column:
        similarities = F.filter(evidence, lambda hit: hit["toxic"] == label)[
            "similarity"
        ]
        weights = transform(
            similarities, lambda sim: sim / (1 - sim + _DISTANCE_OFFSET)
        )
        return aggregate(weights, lit(initial), lambda total, weight: total + weight)

    return log(sum_votes(1, prior) / sum_votes(0, 1 - prior))


def _fit_calibration(
    votes: np.ndarray, labels: np.ndarray
) -> Callable[[Column], Column]:
    """Fit a logistic regression of smoothed labels on leave-one-out votes (Platt scaling)."""
    if not len(votes):
        return lambda vote: lit(0.0)
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (fitted * (1 - fitted)) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - fitted))
        coefficients += step / max(1.0, np.abs(step).max())
    slope, intercept = coefficients.tolist()
    if slope <= 0:
        slope, intercept = 0.0, math.log(targets.mean() / (1 - targets.mean()))
    return lambda vote: 1 / (1 + exp(-(slope * vote + intercept)))
