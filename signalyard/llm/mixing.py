"""Mix sources to target weights using capped water-filling.

The sampling plan has one row per source. A document's copy count depends only on that row and the
document's seeded sampling hash, so texts are never sorted or grouped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from signalyard.functions.text import case_when
from signalyard.llm.corpus import join_decisions
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import rank_rows, add_preceding_sums
from signalyard.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weigh`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. A total of
    ``budget`` times the corpus word count is allocated to the sources by weight, with each source
    capped at ``max_epochs`` times its own word count.
    """

    weigh: Weighting
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        (col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", case_when(cases, default))


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_rows(sources, [asc_nulls_last("source")])
        return ranked.withColumn(
            "weight", lit(list(weights))[(col("rank") - 1) % len(weights)]
        )

    return add_weights


def plan_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, copies)`` for each row, with sizes in words.

    Each document is sampled once per full epoch of its source. The final partial epoch selects
    documents in seeded order while they fit, then adds the one that best fills the remaining gap, so
    a source misses its target by at most half a document. Results are deterministic across reruns
    and repartitioning.

    Null text has size 0, and texts are never truncated. Null sources are grouped as one source; a
    source with no words or zero weight contributes nothing. Rows with the same id, text and source
    are sampled together and get the same copy count. Null ids are treated like any other id. Other
    columns are ignored, and empty input produces empty output.
    """
    doc_sizes = _measure_documents(docs, mixture.seed)
    planned = skew_join(doc_sizes, _plan_sources(doc_sizes, mixture), ["key"])
    return planned.select(
        "doc_id", "size", "source_size", "target", _copy_count(col("draw"))
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row of ``docs`` by its planned copy count, with all columns unchanged."""
    plan = _plan_sources(_measure_documents(docs, mixture.seed), mixture)
    copies = _copy_count(_sampling_hash(mixture.seed, "row.doc_id", "row.text"))
    repeats = explode(array_repeat(lit(0), copies))
    return (
        join_decisions(docs, struct("source"), plan)
        .select("row", repeats)
        .select("row.*")
    )


def water_fill(sources: DataFrame, word_budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``, a capped weighted share of ``word_budget``, to ``(source_size, weight)`` rows.

    Each iteration clamps the sources that have reached their cap and redistributes the remaining
    budget among the others, raising the water level. If every source is capped, the targets sum to
    less than ``word_budget``.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= level * weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, level * weight))
        level = max(level, (word_budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_hash(seed: int, id_col: str, text_col: str) -> Column:
    """Return a seeded hash in ``[0, 2 ** 63)`` that determines the document sampling order."""
    return shiftrightunsigned(xxhash64(lit(seed), id_col, text_col), 1).alias("draw")


def _copy_count(sampling_hash: Column) -> Column:
    in_partial_epoch = (sampling_hash < col("cut")) | (sampling_hash == col("filler"))
    return (col("epochs") + when(in_partial_epoch, 1).otherwise(0)).alias("copies")


def _measure_documents(docs: DataFrame, seed: int) -> DataFrame:
    word_count = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint").alias("size")
    )
    source_key = struct("source").alias("key")
    return materialize(
        docs.select(
            "doc_id", source_key, word_count, _sampling_hash(seed, "doc_id", "text")
        )
    )


def _plan_sources(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``(key, source_size, target, epochs, cut, filler)`` for each source."""
    sources = doc_sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(sources, words=F.sum("source_size"))
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    weighted = mixture.weigh(sources).select(
        struct("source").alias("key"), "source_size", weight
    )
    word_budget = mixture.budget * (metrics["words"] or 0)
    epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    allocations = water_fill(materialize(weighted), word_budget, mixture.max_epochs)
    targets = allocations.withColumn("epochs", epochs)
    remainders = targets.selectExpr(
        "key", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    return materialize(
        targets.join(_plan_partial_epochs(doc_sizes, remainders), "key", "left")
    )


def _plan_partial_epochs(
    doc_sizes: DataFrame, remainders: DataFrame, block_bits: int = 12
) -> DataFrame:
    """Return ``(key, cut, filler)`` for each source's partial epoch.

    ``cut`` is the sampling hash of the first document that does not fit in the remaining budget
    (``rest``). ``filler`` is the hash of the excluded document that best fills the gap, if any.
    """
    sizes_by_hash = doc_sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    block = shiftright("draw", 63 - block_bits)
    running_totals = add_preceding_sums(
        sizes_by_hash, ["key"], col("draw"), block, before=col("size")
    )
    excluded = materialize(
        skew_join(running_totals, remainders, ["key"]).filter("before + size > rest")
    )
    cutoffs = excluded.groupBy("key").agg(
        F.min("draw").alias("cut"), F.max(col("rest") - col("before")).alias("gap")
    )
    abs_error = F.abs(col("size") - col("gap"))
    best_fit = F.min(when(abs_error < col("gap"), struct(abs_error, "draw")))["draw"]
    return (
        skew_join(excluded, cutoffs, ["key"])
        .groupBy("key", "cut")
        .agg(best_fit.alias("filler"))
    )
