"""Test SetSketch properties and compare near-duplicate groups with brute-force Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import circles
from signalyard.llm.minhash import (
    SimilaritySettings,
    drop_similar_documents,
    group_similar_documents,
)
from signalyard.llm.set_sketch import BASE, RATE, JointEstimate, SetSketch
from tests.llm.support import (
    make_documents_df,
    load_fixture_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import collect_sorted_rows


def make_sketches(sets) -> np.ndarray:
    return SetSketch().registers(pa.array(list(sets), pa.list_(pa.int64())))


def make_overlapping_sketches(
    n_shared: int, n_left_only: int, n_right_only: int, n_pairs: int = 400
) -> tuple:
    elements = np.random.default_rng(0).integers(
        -(2**63), 2**63, (n_pairs, n_left_only + n_shared + n_right_only)
    )
    sizes = np.full((2, n_pairs), [[n_left_only + n_shared], [n_shared + n_right_only]])
    return (
        make_sketches(elements[:, : n_left_only + n_shared]),
        make_sketches(elements[:, n_left_only:]),
        sizes,
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["", "the", f"w{rng.random()}"])
    return " ".join(words)


def reference_duplicate_groups(rows: list[tuple], shingle_size: int) -> Counter:
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if (
            n_shared
            and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared)
            and j not in groups[i]
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    row_counts = Counter()
    for (doc_id, *_), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        component_id = min({rows[member][0] for member in group} - {None}, default=None)
        row_counts[doc_id, len(shingles), component_id, doc_id == component_id] += 1
    return row_counts


def test_sketches_merge_by_register_max_and_estimate_cardinality():
    elements = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    *subset_sketches, union_sketch = make_sketches(
        [[], elements[:1], elements[1:300], elements[100:], elements]
    )
    assert (
        not subset_sketches[0].any()
        and (np.max(subset_sketches, axis=0) == union_sketch).all()
    )
    for registers, size in zip(
        (*subset_sketches[1:], union_sketch), (1, 299, 49_900, 50_000), strict=True
    ):
        assert 1 / (RATE * np.mean(BASE ** -registers.astype(float))) == pytest.approx(
            size, rel=0.25
        )


@pytest.mark.parametrize(
    ("shared", "own", "other"), [(80, 10, 10), (4, 0, 1), (300, 0, 700), (0, 9, 9)]
)
def test_joint_estimate_is_unbiased_with_no_false_negatives(shared, own, other):
    left_sketches, right_sketches, sizes = make_overlapping_sketches(shared, own, other)
    true_jaccard = shared / (shared + own + other)
    estimate = JointEstimate(left_sketches, right_sketches, sizes)
    register_match_rate = (left_sketches == right_sketches).mean(axis=1)
    assert register_match_rate.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimate.similarity().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (
        estimate.similarity().std()
        <= (1.05 if own else 0.2) * register_match_rate.std()
    )
    assert set(estimate.may_reach(0.8, 1e-7)) == {true_jaccard >= 0.8}


@pytest.mark.parametrize(
    "settings",
    [SimilaritySettings(4), SimilaritySettings(5, block_sketches=4, block_sets=12)],
)
def test_groups_match_brute_force(spark, settings):
    rng = random.Random(0)
    edit_chain = [make_random_text(1, 100)]
    for _ in range(60):
        edit_chain.append(
            apply_random_edits(edit_chain[-1], rng.choice([1, 2, 3]), rng)
        )
    borderline = [
        apply_random_edits(make_random_text(2, 120), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    templated = [
        f"{make_random_text(3, 100)} {make_random_text(n, rng.randint(8, 30))}"
        for n in range(100, 250)
    ]
    at_threshold = [
        make_random_text(4, length + settings.shingle_words - 1)
        for length in (4, 5, 63, 79, 80, 100)
    ]
    short_texts = ["Two Words", "two\twords", "two words more", "words two", "É", "é"]
    synthetic_texts = [
        *edit_chain,
        *borderline,
        *templated,
        *at_threshold,
        *short_texts,
        *[make_random_text(5)] * 30,
    ]
    rows = (
        load_fixture_documents()
        + make_edge_case_documents()
        + [(None, make_random_text(5)), *enumerate(synthetic_texts, 10_000)]
    )
    groups_df = group_similar_documents(make_documents_df(spark, rows), settings)
    assert Counter(collect_sorted_rows(groups_df)) == reference_duplicate_groups(
        rows, settings.shingle_words
    )


def test_large_cluster_and_shared_passage_skip_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(circles, "_compare")
    near_duplicates = [f"{make_random_text(1, 100)} {n}" for n in range(3000)]
    shared_passage_texts = [
        f"{make_random_text(2, 100)} {make_random_text(n, 16)}" for n in range(10, 3010)
    ]
    docs = make_documents_df(
        spark, list(enumerate(near_duplicates + shared_passage_texts))
    )
    deduplicated_df = drop_similar_documents(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (n,) for n in (0, *range(3000, 6000))
    ]


def test_handles_empty_input_and_blank_documents(spark):
    assert group_similar_documents(make_documents_df(spark, [])).collect() == []
    groups_df = group_similar_documents(
        make_documents_df(spark, [(1, None), (2, " "), (3, " ")])
    )
    assert collect_sorted_rows(groups_df) == [(n, 0, n, True) for n in (1, 2, 3)]
