"""Test water-filling against hand-computed values and sampling against per-source targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from signalyard.llm import mixing
from signalyard.llm.mixing import (
    Mixture,
    fixed_weights,
    mix_documents,
    plan_documents,
    water_fill,
)
from signalyard.llm.queries import MIXTURE
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    words_of,
)
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("words", "targets"),
    [
        (60, [0, 20, 20, 0, 20]),
        # The second source hits its cap only after the first source's excess is redistributed.
        (270, [0, 30, 105, 0, 135]),
        (9000, [0, 30, 105, 0, 3000]),
    ],
)
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, words, targets):
    rows = [(0, 5.0), (10, 1.0), (35, 1.0), (500, 0.0), (1000, 1.0)]
    targets_df = water_fill(
        create_df(spark, rows, "source_size bigint, weight double"), words, 3
    )
    assert [target for *_, target in collect_sorted_rows(targets_df)] == pytest.approx(
        targets
    )


def test_sources_are_weighted_by_sort_order_and_meet_targets(spark):
    doc_counts = {"B": 300, "a": 100, "b": 10, "é": 100, None: 90}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, make_random_text(n, 1 + 2 * (n % 10)), source)
        for n, source in enumerate(sources)
    ]
    docs = make_documents_df(spark, rows)
    plan = collect_sorted_rows(plan_documents(docs, MIXTURE))
    assert collect_sorted_rows(plan_documents(docs.repartition(5), MIXTURE)) == plan

    words_per_weight = (6000 - 300) / 6
    expected_targets = {
        "B": words_per_weight,
        "a": 2 * words_per_weight,
        "b": 300,
        "é": words_per_weight,
        None: 2 * words_per_weight,
    }
    for source, expected in expected_targets.items():
        _, sizes, source_sizes, targets, copies = zip(
            *(row for row in plan if sources[row[0]] == source), strict=True
        )
        assert (set(source_sizes), set(targets)) == (
            {10 * doc_counts[source]},
            {expected},
        )
        assert abs(sum(map(int.__mul__, sizes, copies)) - expected) <= 19 / 2
        assert max(copies) <= 3 and max(copies) - min(copies) <= 1


def test_sample_with_edge_cases_matches_plan_and_varies_by_seed(spark):
    rows = make_edge_case_documents() + [
        (n, make_random_text(n), "site") for n in range(100)
    ]
    docs = make_documents_df(spark, rows)
    weights = fixed_weights({"odd": 50, None: 5, "site": 1})
    plan = collect_sorted_rows(
        plan_documents(docs, Mixture(weights, budget=2)), "doc_id", "size", "copies"
    )
    assert Counter(row[:2] for row in plan) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )

    mixed_df, reseeded_df = (
        mix_documents(docs, Mixture(weights, budget=2, seed=seed)) for seed in (0, 1)
    )
    assert mixed_df.columns == docs.columns
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")
    )
    assert copy_counts == Counter(
        doc_id for doc_id, _, copies in plan for _ in range(copies)
    )
    assert 9005 not in copy_counts
    assert copy_counts != Counter(
        doc_id for (doc_id,) in collect_sorted_rows(reseeded_df, "doc_id")
    )


def reference_targets(source_sizes: dict) -> dict:
    """Compute water-filling targets with exact fractions, capping one source at a time."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = 3 * source_sizes[over_cap[0]]
        del weights[over_cap[0]]


def reference_copy_counts(doc_sizes: list[int], target: Fraction) -> list[int]:
    """Return the number of copies of each document, given their sizes in sampling order."""
    epochs, remaining = divmod(target, sum(doc_sizes))
    copies, cutoff = [epochs] * len(doc_sizes), 0
    while remaining and doc_sizes[cutoff] <= remaining:
        copies[cutoff], remaining, cutoff = (
            epochs + 1,
            remaining - doc_sizes[cutoff],
            cutoff + 1,
        )
    error, best_fit_index = min(
        (abs(doc_sizes[index] - remaining), index)
        for index in range(cutoff, len(doc_sizes))
    )
    copies[best_fit_index] += error < remaining
    return copies


def test_mixing_matches_python_reference_on_random_corpus(spark):
    rng = random.Random(4)
    sources = [*"abcdefgé", None]
    doc_sources = rng.choices(
        sources, [rng.choice([1, 3, 9, 60]) for _ in sources], k=600
    )
    docs = make_documents_df(
        spark,
        [
            (n, make_random_text(n, rng.randint(1, 90)), source)
            for n, source in enumerate(doc_sources)
        ],
    )
    doc_sizes_by_source = {source: {} for source in doc_sources}
    for _, doc_id, text in collect_sorted_rows(
        docs.select(mixing._sampling_hash(0, "doc_id", "text"), "doc_id", "text")
    ):
        doc_sizes_by_source[doc_sources[doc_id]][doc_id] = len(words_of(text))
    targets = reference_targets(
        {
            source: sum(doc_sizes.values())
            for source, doc_sizes in doc_sizes_by_source.items()
        }
    )
    expected = {
        doc_id: (pytest.approx(float(targets[source])), copies)
        for source, doc_sizes in doc_sizes_by_source.items()
        for doc_id, copies in zip(
            doc_sizes,
            reference_copy_counts([*doc_sizes.values()], targets[source]),
            strict=True,
        )
    }
    plan = collect_sorted_rows(
        plan_documents(docs, MIXTURE), "doc_id", "target", "copies"
    )
    assert {doc_id: (target, copies) for doc_id, target, copies in plan} == expected
    assert {copies for *_, copies in plan} >= {0, 1, 3}


def test_empty_input_returns_no_rows(spark):
    assert plan_documents(make_documents_df(spark, []), MIXTURE).count() == 0
