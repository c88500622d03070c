"""Test SimHash fingerprints, the anchor join and near-duplicate groups against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from signalyard.llm.covering import HammingCode, find_hamming_pairs
from signalyard.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    make_documents_df,
    load_fixture_documents,
    make_edge_case_documents,
    make_random_text,
    words_of,
)
from tests.support import create_df, collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


@pytest.mark.parametrize(
    ("check_bits", "max_distance"), [(5, 2), (6, 2), (5, 1), (4, 3)]
)
def test_anchor_join_returns_each_pair_within_distance_once(
    spark, check_bits, max_distance
):
    rng, fingerprints = random.Random(3), set()
    for value in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(12):
            fingerprints.add(to_signed_int64(value))
            value ^= 1 << rng.randrange(64)
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = find_hamming_pairs(
        fingerprints_df, max_distance, HammingCode(check_bits)
    ).collect()
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_code_length_grows_to_provide_an_anchor_per_fingerprint():
    assert [
        HammingCode.for_count(count).length for count in (0, 2**26, 2**26 + 1)
    ] == [31, 31, 63]


def test_grouping_and_deduplication_match_brute_force(spark):
    base_words = make_random_text(1, 3000).split()
    chain_rows = [(2000 - n, " ".join(base_words[2 * n :]), "chain") for n in range(60)]
    duplicate_rows = [
        (
            3000 + n,
            make_random_text(2).upper() if n % 2 else make_random_text(2),
            "copies",
        )
        for n in range(150)
    ]
    rows = (
        load_fixture_documents()
        + make_edge_case_documents()
        + chain_rows
        + duplicate_rows
    )
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if hamming_distance(left, right) <= 2:
            groups |= dict.fromkeys(
                groups[left] | groups[right], groups[left] | groups[right]
            )
    assert any(
        hamming_distance(*pair) > 2
        for group in groups.values()
        for pair in combinations(group, 2)
    )
    doc_fingerprints = [
        (row[0], fingerprint)
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    ]
    component_ids = {
        min(group): min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups.values()
    }

    docs = make_documents_df(spark, rows)
    expected = Counter(
        (doc_id, fingerprint, component_ids[min(groups[fingerprint])])
        for doc_id, fingerprint in doc_fingerprints
    )
    assert Counter(collect_sorted_rows(group_near_duplicates(docs))) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")
    ) == Counter(component_ids.values())


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
