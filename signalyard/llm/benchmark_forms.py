"""Index a benchmark as token windows (n-grams) for contamination matching.

Items with the same template and slot pattern share a ``form``. A window that appears in many forms,
such as an instruction, is weak evidence for any of them, so its tokens are down-weighted. A form's
lowest-weight windows, which together cannot reach the match threshold, are never searched for on their
own; the remaining windows are its anchors. Every match therefore contains an anchor, and a document
that contains only the instruction produces no candidate pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from signalyard.llm.templates import (
    NO_TEMPLATE_HASH,
    slice_window,
    is_placeholder,
    tokenize_variants,
    windows,
)
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize_with_metrics

# Use integer weights so that sums are deterministic regardless of row order.
FULL_WEIGHT = 10**9


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Number of consecutive tokens that must match. A shorter item is a single window.
        min_tokens: Number of matched item tokens that is sufficient to flag a document.
        min_coverage: Fraction of matched item tokens that is sufficient even below ``min_tokens``.
        max_conflicts: Maximum ratio of conflicts to slots for a span with changed slot values to
            count as a match.
        max_twins: If more distinct items than this share a window, its tokens are weighted by the
            inverse of that item count.
        min_template_tokens: Shorter items have no template and require a full, literal match.
        common_texts: A short item is ignored as too common if it appears in more distinct texts than
            this and also exceeds ``common_share``.
        common_share: Fraction of documents that a short item must exceed to be considered too common.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    max_conflicts: float = 0.05
    max_twins: int = 3
    min_template_tokens: int = 5
    common_texts: int = 20
    common_share: float = 0.0001

    def suffices(self, weight: Column, total: Column) -> Column:
        """Return whether ``weight`` meets the token or coverage threshold for an item's ``total`` weight."""
        return (weight >= self.min_tokens * FULL_WEIGHT) | (
            weight / total >= self.min_coverage
        )


class BenchmarkIndex:
    """An index of benchmark items (``item_id``, ``text``) for contamination matching.

    Attributes:
        items: ``(form, item)`` for each tokenization variant of each distinct item.
        windows: ``(form, total, short, hash, anchor, places, was, weights)`` for each form's windows.
        lengths: The distinct window lengths.
        any_short: Whether any item is too short for a template.
        any_light: Whether there are any non-anchor windows.
    """

    def __init__(self, benchmark: DataFrame, rules: ContaminationRules):
        size = F.size("shapes")
        is_short = size < rules.min_template_tokens
        window_length = least(size, lit(rules.window))
        variants, metrics = materialize_with_metrics(
            _parse_items(benchmark).filter(col("literal") | ~is_short),
            lengths=collect_set(window_length),
            short=count(when(is_short, 1)),
        )
        self.items = variants.select("form", "item").distinct()
        self.lengths = sorted(metrics["lengths"]) or [rules.window]
        self.any_short = bool(metrics["short"])

        first_variant = F.min(
            struct("shouted", "item", "literal", "values", "shapes")
        ).alias("first")
        forms = variants.groupBy("form").agg(first_variant).select("form", "first.*")
        form_windows = (
            windows(forms, self.lengths)
            .filter(col("length") == window_length)
            .withColumns({"short": is_short, "was": slice_window("values")})
        )
        self.windows, metrics = materialize_with_metrics(
            _add_window_weights(form_windows, rules),
            light=count(when(~col("anchor"), 1)),
        )
        self.any_light = bool(metrics["light"])


def _parse_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize items and add each variant's ``form``: its template and pattern of equal slot values."""
    # Add an uppercase variant, because names are indistinguishable from words in single-case text.
    case_variants = posexplode(array("text", upper("text"))).alias("shouted", "text")
    item = struct("item_id", xxhash64("text").alias("content")).alias("item")
    slots = zip_with(
        "shapes", "values", lambda shape, value: when(is_placeholder(shape), value)
    )
    pattern = xxhash64(transform("slots", lambda value: array_position("slots", value)))
    form = struct(
        xxhash64("literal", "shapes").alias("template"), pattern.alias("pattern")
    )
    df = tokenize_variants(benchmark.select(item, case_variants)).withColumn(
        "slots", array_compact(slots)
    )
    return df.withColumn("form", form).drop("slots")


def _add_window_weights(
    form_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Add per-token ``weights`` and an ``anchor`` flag to each window."""
    is_valid = col("hash") != NO_TEMPLATE_HASH
    frequency = count_distinct("form.template").alias("sharing")
    frequencies = (
        form_windows.filter(is_valid).groupBy("hash", "shouted").agg(frequency)
    )
    weight = expr(
        f"IF(sharing > {rules.max_twins}, {FULL_WEIGHT} div sharing, {FULL_WEIGHT})"
    )
    weighted = skew_join(
        form_windows, frequencies, ["hash", "shouted"], "left"
    ).withColumns(
        {"weight": weight, "places": expr("sequence(place, place + length - 1)")}
    )
    by_form = Window.partitionBy("form")
    weight_sums = {
        "total": F.sum("weight").over(by_form),
        "lighter": F.sum("weight").over(by_form.orderBy("weight")),
    }
    qualifying_weight = when(
        rules.suffices(col("lighter"), col("total")), col("weight")
    )
    forms = (
        weighted.select("form", "weight", explode("places").alias("place"))
        .groupBy("form", "place")
        .agg(F.min("weight").alias("weight"))
        .withColumns(weight_sums)
        .groupBy("form", "total")
        .agg(
            sort_array(collect_list(struct("place", "weight")))["weight"].alias(
                "weights"
            ),
            F.min(qualifying_weight).alias("anchor_weight"),
        )
    )
    is_anchor = (col("weight") >= col("anchor_weight")).alias("anchor")
    return (
        weighted.filter(is_valid)
        .join(forms, "form")
        .select(
            "form",
            "total",
            "short",
            "hash",
            is_anchor,
            "places",
            "was",
            slice_window("weights").alias("weights"),
        )
    )
