"""Test block-max search against brute force and the toxicity classifier on held-out labels."""

import math
import pickle
import re
from collections import Counter

import numpy as np
import pytest

from signalyard.llm.block_max import BlockMaxIndex, Vectors
from signalyard.llm.queries import nearest_example_toxicity
from signalyard.llm.toxicity import ToxicitySettings, score_toxicity
from tests.llm.support import (
    make_documents_df,
    load_fixture_rows,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import data_dir, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_random_matrix(seed: int, num_rows: int, num_terms: int) -> np.ndarray:
    """Return a sparse matrix of small counts, so that it has empty rows and many ties."""
    rng = np.random.default_rng(seed)
    return rng.integers(1, 4, (num_rows, num_terms)) * (
        rng.random((num_rows, num_terms)) < 0.08
    )


def as_vectors(matrix: np.ndarray) -> Vectors:
    rows, terms = matrix.nonzero()
    return Vectors(
        np.searchsorted(rows, range(len(matrix) + 1)), terms, matrix[rows, terms]
    ).normalised()


@pytest.mark.parametrize(
    ("examples", "block_size", "k"), [(900, 16, 5), (70, 64, 100), (3, 8, 2)]
)
def test_search_matches_brute_force(examples, block_size, k):
    example_matrix = make_random_matrix(1, examples, 30)
    query_matrix = make_random_matrix(2, 200, 30)
    index = BlockMaxIndex(as_vectors(example_matrix), 30, block_size)
    query_ids, neighbour_ids, similarities = index.nearest(as_vectors(query_matrix), k)
    norms = np.outer(
        np.linalg.norm(query_matrix, axis=1), np.linalg.norm(example_matrix, axis=1)
    )
    for query_id, cosines in enumerate(
        query_matrix @ example_matrix.T / np.maximum(norms, 1)
    ):
        expected_ids = [
            i for i in np.argsort(-cosines.round(9), kind="stable")[:k] if cosines[i]
        ]
        assert neighbour_ids[query_ids == query_id].tolist() == expected_ids
        assert similarities[query_ids == query_id] == pytest.approx(
            cosines[expected_ids]
        )


def test_search_prunes_most_blocks(monkeypatch):
    index = BlockMaxIndex(as_vectors(make_random_matrix(1, 20_000, 30)), 30, 64)
    query_counts = []
    original_score_block = index.score_block
    monkeypatch.setattr(
        index,
        "score_block",
        lambda *args: query_counts.append(len(args[1])) or original_score_block(*args),
    )
    index.nearest(as_vectors(make_random_matrix(2, 100, 30)), 10)
    assert 0 < sum(query_counts) < 0.5 * 100 * index.block_count


def test_index_size_scales_with_postings_not_terms_times_blocks():
    terms = np.arange(20_000)
    examples = Vectors(np.arange(len(terms) + 1), terms, np.ones(len(terms)))
    assert len(pickle.dumps(BlockMaxIndex(examples, len(terms)))) < 100 * len(terms)


def test_evidence_uses_tf_idf_cosine_with_corpus_wide_frequencies(spark):
    texts = {
        1: "red red fox",
        2: "blue fox",
        3: "Red, blue; owl!",
        4: "fox owl",
        5: "fox",
    }
    labels_df = create_df(spark, [(1, 1), (2, 0), (4, 0)], LABELS_SCHEMA)
    unweighted_settings = ToxicitySettings(neighbours=2, min_keyness=math.inf)
    scored_df = score_toxicity(
        make_documents_df(spark, list(texts.items())), labels_df, unweighted_settings
    )
    rare_idf = 1 + math.log(6 / 3)
    common_idf = 1 + math.log(6 / 5)
    repeated_weight = (1 + math.log(2)) * rare_idf
    assert [tuple(hit) for hit in scored_df.filter("doc_id = 3").first().evidence] == [
        (
            1,
            1,
            pytest.approx(
                repeated_weight / math.hypot(repeated_weight, common_idf) / math.sqrt(3)
            ),
        ),
        (
            2,
            0,
            pytest.approx(rare_idf / math.hypot(rare_idf, common_idf) / math.sqrt(3)),
        ),
    ]


def reference_vectors(
    texts: dict[int, str], labels: dict[int, int], min_keyness: float
) -> dict[int, dict]:
    """Return each text's keyness-weighted TF-IDF unit vector over all of its words."""
    term_counts = {
        doc_id: Counter(re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in texts.items()
    }
    doc_freqs = Counter(word for counts in term_counts.values() for word in counts)
    class_freqs = [
        Counter(w for n in labels if labels[n] == label for w in term_counts[n])
        for label in (0, 1)
    ]
    shares = [
        freqs.total() / (class_freqs[0].total() + class_freqs[1].total())
        for freqs in class_freqs
    ]

    def compute_weight(word: str) -> float:
        observed = [freqs[word] for freqs in class_freqs]
        keyness = sum(
            2 * n * math.log(n / sum(observed) / p)
            for n, p in zip(observed, shares, strict=True)
            if n
        )
        idf = 1 + math.log((1 + len(texts)) / (1 + doc_freqs[word]))
        return idf * (1 + keyness * (keyness >= min_keyness))

    def to_unit_vector(counts: Counter) -> dict:
        vector = {
            word: (1 + math.log(tf)) * compute_weight(word)
            for word, tf in counts.items()
        }
        norm = math.hypot(*vector.values())
        return {word: value / norm for word, value in vector.items()}

    return {doc_id: to_unit_vector(counts) for doc_id, counts in term_counts.items()}


def test_evidence_matches_brute_force_over_full_vocabulary(spark):
    texts = {
        doc_id: text
        for text, doc_id in dict(
            load_fixture_rows("documents", "text", "doc_id")
        ).items()
    }
    labels = {
        doc_id: toxic
        for doc_id, toxic in load_fixture_rows("labels", "doc_id", "toxic")
        if doc_id in texts
    }
    example_id = max(labels, key=lambda doc_id: len(texts[doc_id]))
    texts |= {
        -1: texts[example_id],
        -2: f"{make_random_text(1)} {texts[example_id].split()[0]}",
    }
    settings = ToxicitySettings(min_keyness=6, stem_lengths=())
    vectors = reference_vectors(texts, labels, 6)
    docs_df = make_documents_df(spark, list(texts.items()))
    scored_df = score_toxicity(
        docs_df, create_df(spark, list(labels.items()), LABELS_SCHEMA), settings
    )
    evidence = dict(scored_df.select("doc_id", "evidence").collect())
    for doc_id, hits in evidence.items():
        cosines = {
            m: sum(v * vectors[m].get(w, 0) for w, v in vectors[doc_id].items())
            for m in labels
        }
        top_cosines = sorted(filter(None, cosines.values()), reverse=True)[:10]
        assert [hit.similarity for hit in hits] == pytest.approx(top_cosines, abs=1e-9)
        assert [cosines[hit.example_id] for hit in hits] == pytest.approx(
            top_cosines, abs=1e-9
        )
    assert tuple(evidence[-1][0]) == (example_id, labels[example_id], pytest.approx(1))
    assert 0 < evidence[-2][0].similarity < 0.2


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    true_labels = dict(load_fixture_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    scored_rows = (
        nearest_example_toxicity(spark, data_dir("sf0.1")).filter("held_out").collect()
    )
    labelled_rows = [
        (true_labels[row.doc_id], row)
        for row in scored_rows
        if row.doc_id in true_labels
    ]
    confusion_matrix = Counter((toxic, row.predicted) for toxic, row in labelled_rows)
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )
    assert np.mean([(row.score - toxic) ** 2 for toxic, row in labelled_rows]) < 0.02


def test_handles_edge_case_documents_and_labels(spark):
    # The insult is synthetic test data.
    train_rows = [
        (n, f"{make_random_text(n)} {'dunderhead' * (n < 30)}") for n in range(120)
    ]
    rows = [
        *train_rows,
        *make_edge_case_documents(),
        (500, f"{make_random_text(500, 50_000)} DUNDERHEAD!"),
    ]
    labels = [(n, int(n < 30)) for n in range(120)] + [
        (0, 1),
        (None, 1),
        (9004, None),
        (777, 1),
    ]
    scored_rows = score_toxicity(
        make_documents_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert all(0 < row.score < 1 for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {*range(30), 500}


def test_flags_unseen_insult_variant_by_stem(spark):
    # The insult and its suffixes are synthetic; each variant occurs only once.
    train_rows = [
        (
            n,
            f"{make_random_text(n)} {f'dunderhead{make_random_text(n + 1000, 1)}' * (n < 30)}",
        )
        for n in range(120)
    ]
    docs_df = make_documents_df(
        spark, [*train_rows, (500, "What dunderheadedness!"), (501, "Dundee in autumn")]
    )
    labels_df = create_df(spark, [(n, int(n < 30)) for n in range(120)], LABELS_SCHEMA)
    flagged_df = score_toxicity(docs_df, labels_df).filter(
        "doc_id >= 500 AND score >= 0.5"
    )
    assert [row.doc_id for row in flagged_df.collect()] == [500]


def test_number_of_significant_terms_is_not_capped(spark):
    # The insults are synthetic; each appears in 20 toxic texts and no clean texts.
    insults = [f"x{i:03x}" for i in range(1500)]
    toxic_texts = [
        f"{' '.join(insults[n % 30 :: 30])} {make_random_text(n, 1)}"
        for n in range(600)
    ]
    train_rows = list(
        enumerate(toxic_texts + [make_random_text(n, 30) for n in range(600, 1200)])
    )
    docs_df = make_documents_df(
        spark, [*train_rows, *enumerate(insults, 5000), (9000, make_random_text(9000))]
    )
    labels_df = create_df(
        spark, [(n, int(n < 600)) for n, _ in train_rows], LABELS_SCHEMA
    )
    flagged_rows = (
        score_toxicity(docs_df, labels_df)
        .filter("doc_id >= 5000 AND score >= 0.5")
        .collect()
    )
    assert sorted(row.doc_id for row in flagged_rows) == list(range(5000, 6500))
    assert all(row.evidence for row in flagged_rows)


def test_handles_empty_labels_or_documents(spark):
    labels_df = create_df(spark, [], LABELS_SCHEMA)
    assert score_toxicity(
        make_documents_df(spark, [(1, "any")]), labels_df
    ).collect() == [(1, 0.0, [])]
    assert score_toxicity(make_documents_df(spark, []), labels_df).count() == 0
