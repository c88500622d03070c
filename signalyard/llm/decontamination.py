"""Template-based benchmark decontamination using only DataFrame operations.

Documents and benchmark items are converted to templates, whose windows are hash-joined; a Bloom filter
drops nearly all windows of clean text before the shuffle. Aligned matches are then checked for
consistent slot substitutions, which distinguishes a question with different numbers, names or units
from a text that merely has the same structure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_and,
    col,
    collect_set,
    count_distinct,
    count_if,
    flatten,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from signalyard.llm.benchmark_forms import BenchmarkIndex, ContaminationRules
from signalyard.llm.bloom import apply_bloom_filter
from signalyard.llm.corpus import document_key, join_decisions
from signalyard.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    slice_window,
    is_placeholder,
    tokenize_variants,
    windows,
)
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Check each row of ``docs`` (``doc_id``, ``text``) for benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus ``item_id``, ``coverage`` and
    ``changed_slots`` for the item with the highest coverage. Ties are broken by fewest changes, then
    smallest id. ``n_common_items`` counts the matching short items that, according to ``rules``, are
    too common in ``docs`` to count as contamination.

    Null and empty texts match nothing on either side, and texts of any length are processed in full.
    Null ids are treated like any other id. Duplicate documents get the same result, and duplicate
    items count once. Other columns are ignored. Empty ``docs`` produces no rows, and an empty
    ``benchmark`` flags nothing.
    """
    forms = BenchmarkIndex(benchmark, rules)
    is_distinctive = ~col("common")
    ranking_key = struct(-col("coverage"), "changed_slots", "item.item_id", "coverage")
    match_summary = materialize(
        skew_join(_find_contamination(docs, forms, rules), forms.items, ["form"])
        .groupBy("key", "item", "common")
        .agg(F.min(ranking_key).alias("best"))
        .groupBy("key")
        .agg(
            count_if(is_distinctive).alias("n_items"),
            F.min(when(is_distinctive, col("best"))).alias("best"),
            count_if("common").alias("n_common_items"),
        )
    )
    return skew_join(
        docs.select(document_key()), match_summary, ["key"], "left"
    ).select(
        "key.doc_id",
        isnotnull("best").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.changed_slots",
        zeroifnull("n_common_items").alias("n_common_items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, with all columns unchanged."""
    matches = _find_contamination(docs, BenchmarkIndex(benchmark, rules), rules)
    contaminated_keys = materialize(
        matches.filter("NOT common").select("key").distinct()
    )
    return join_decisions(docs, document_key(), contaminated_keys, "left_anti").select(
        "row.*"
    )


def _find_contamination(
    docs: DataFrame, forms: BenchmarkIndex, rules: ContaminationRules
) -> DataFrame:
    """Return ``(key, form, coverage, changed_slots, common)`` for each form found in a document."""
    pair_columns = ("key", "form", "total", "short")
    # An alignment contains each token of its item at most once, regardless of document length.
    alignments = (
        _match_windows(docs, forms)
        .repartition("key", "form")
        .groupBy(*pair_columns, "shift")
        .agg(array_distinct(flatten(collect_set("tokens"))).alias("tokens"))
    )
    matches = (
        alignments.filter(
            _is_consistent_substitution(col("tokens"), rules.max_conflicts)
        )
        .select(*pair_columns, inline("tokens"))
        .groupBy(*pair_columns, "place", "weight")
        .agg(bool_and(col("was") != col("now")).alias("changed"))
        .groupBy(*pair_columns)
        .agg(
            F.sum("weight").alias("weight"), count_if("changed").alias("changed_slots")
        )
        .filter(rules.suffices(col("weight"), col("total")))
        .withColumn("coverage", col("weight") / col("total"))
    )
    if not forms.any_short:
        return matches.withColumn("common", lit(False))
    matches = materialize(matches)
    threshold = max(rules.common_texts, rules.common_share * docs.count())
    text_counts = (
        matches.filter("short")
        .groupBy("form")
        .agg(count_distinct("key.content").alias("texts"))
    )
    return skew_join(matches, text_counts, ["form"], "left").withColumn(
        "common", zeroifnull("texts") > threshold
    )


def _match_windows(docs: DataFrame, forms: BenchmarkIndex) -> DataFrame:
    """Return ``(key, form, total, short, shift, tokens)`` for windows shared by a document and a form.

    ``tokens`` holds the benchmark value (``was``) and document value (``now``) at each item position in
    the window. Non-anchor windows are looked up only for (document, form) pairs with an anchor match.
    """
    doc_windows = windows(
        tokenize_variants(docs.select(document_key(), "text")), forms.lengths
    )
    window_columns = slice_window("shapes").alias("shape"), slice_window(
        "values"
    ).alias("now")
    candidates = apply_bloom_filter(doc_windows, forms.windows, "hash")
    hits = candidates.select("key", "place", "hash", *window_columns).distinct()
    if forms.any_light:
        hits = materialize(hits)
    matches = skew_join(hits, forms.windows.filter("anchor"), ["hash"])
    if forms.any_light:
        anchored_pairs = matches.select("key", "form").distinct()
        non_anchor_windows = skew_join(
            anchored_pairs, forms.windows.filter("NOT anchor"), ["form"]
        )
        matches = matches.unionByName(non_anchor_windows.join(hits, ["key", "hash"]))
    token_fields = col("places").alias("place"), col("weights").alias("weight")
    return matches.select(
        "key",
        "form",
        "total",
        "short",
        (col("place") - col("places")[0]).alias("shift"),
        arrays_zip(*token_fields, "shape", "was", "now").alias("tokens"),
    )


def _is_consistent_substitution(tokens: Column, max_conflicts: float) -> Column:
    """Check that all literal words match and the slot values follow a consistent substitution.

    A name or unit mapped to two different values is a conflict, as are two names mapped to one.
    Numbers can be equal by coincidence, so their conflicts count half. A sentence's first word is
    merged with a name that follows it, so names are compared by their last word only.
    """

    def count_conflicts(slot_type: int, from_field: str, to_field: str) -> Column:
        def to_pair(token: Column) -> Column:
            target = (
                substring_index(token[to_field], " ", -1)
                if slot_type == NAME
                else token[to_field]
            )
            return array(token[from_field], target)

        slots = F.filter(tokens, lambda token: token["shape"] == slot_type)
        return size(array_distinct(transform(slots, to_pair))) - size(
            array_distinct(slots[from_field])
        )

    name_conflicts = count_conflicts(NAME, "was", "now") + count_conflicts(
        NAME, "now", "was"
    )
    conflicts = (
        name_conflicts
        + count_conflicts(UNIT, "was", "now")
        + count_conflicts(NUMBER, "was", "now") / 2
    )
    literals = F.filter(tokens, lambda token: ~is_placeholder(token["shape"]))
    slot_count = size(tokens) - size(literals)
    return (literals["was"] == literals["now"]) & (
        conflicts <= max_conflicts * slot_count
    )
