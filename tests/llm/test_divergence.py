"""Test the source divergence audit against a dense pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from signalyard.llm import divergence
from signalyard.llm.divergence import DivergenceSettings, audit_sources
from tests.llm.support import (
    load_fixture_rows,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def make_corpus_df(spark, rows):
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "text string, lang string, source string")
    )
    return docs_df.withColumns(
        dict.fromkeys(("slot", "term", "digest", "item", "count"), lit("mine"))
    )


def chi_square_term(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def reference_language_audit(
    texts: list[tuple[str, str]], min_documents: int
) -> list[tuple]:
    counts = defaultdict(Counter)
    doc_freqs = Counter()
    for source, text in texts:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[source].update(terms)
        doc_freqs.update(set(terms))
    vocabulary = [
        term for term, doc_freq in doc_freqs.items() if doc_freq >= min_documents
    ]

    def fit_unigram_model(term_counts: Counter) -> dict[str, int]:
        total = sum(term_counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocabulary
        }

    models = {name: fit_unigram_model(c) for name, c in counts.items()}
    q = fit_unigram_model(sum(counts.values(), Counter()))
    rows = []
    for source, p in models.items():
        distances = {
            other: sum(
                chi_square_term(p[term], models[other][term]) for term in vocabulary
            )
            for other in models.keys() - {source}
        }
        terms = {
            t: chi_square_term(p[t], q[t])
            for t in vocabulary
            if counts[source][t] and p[t] > q[t]
        }
        for part, scores, top_k in (("pair", distances, None), ("term", terms, 10)):
            ranked = sorted(
                scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:top_k]
            rows += [
                (source, part, *entry, rank) for rank, entry in enumerate(ranked, 1)
            ]
    return rows


def reference_audit(rows: list[tuple], min_documents: int = 10) -> list[tuple]:
    texts_by_lang = defaultdict(list)
    for text, lang, source in rows:
        texts_by_lang[lang or ""].append((source or "", text or ""))
    return sorted(
        (lang, *row)
        for lang, texts in texts_by_lang.items()
        for row in reference_language_audit(texts, min_documents)
    )


def test_audit_matches_hand_computed_example(spark):
    rows = [
        ("Tea, tea!", "en", "a"),
        ("Tea, tea!", "en", "a"),
        ("jam", "en", "b"),
        ("JAM x", "en", "b"),
    ]
    # Smoothed probabilities of (tea, jam): a = (6/8, 2/8), b = (2/6, 4/6), pooled = (6/10, 4/10).
    # Each is scaled by 10**9 and incremented by one.
    distance = chi_square_term(750_000_001, 333_333_334) + chi_square_term(
        250_000_001, 666_666_667
    )
    assert collect_sorted_rows(
        audit_sources(make_corpus_df(spark, rows), DivergenceSettings(min_documents=2))
    ) == [
        ("en", "a", "pair", "b", distance, 1),
        ("en", "a", "term", "tea", 16_666_666, 1),
        ("en", "b", "pair", "a", distance, 1),
        ("en", "b", "term", "jam", 66_666_666, 1),
    ]


@pytest.mark.parametrize("tile_sources", [3, 64])
def test_audit_matches_dense_reference(spark, monkeypatch, tile_sources):
    monkeypatch.setattr(divergence, "_TALLY_ENTRIES", 100 * tile_sources**2)
    rng = random.Random(0)
    words = ["Éa", "éa", "a1b", "Z", "z_z", "漢字", "🙂", "￮", "İ", " ", "@[`{"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(6))) for _ in range(30)]
    rows = load_fixture_rows("documents", "text", "lang", "source")
    rows += [(rng.choice(texts), "few", f"s{rng.randrange(11)}") for _ in range(300)]
    rows += [
        (text, lang, source)
        for _, text, source in make_edge_case_documents()
        for lang in (None, "", "en")
    ]
    rows += [("same old text", "one", "only")] * 12 + [
        ("rare", "none", "a"),
        (None, "none", "b"),
    ]
    audit_df = audit_sources(
        make_corpus_df(spark, rows), DivergenceSettings(tile_sources=tile_sources)
    )
    assert collect_sorted_rows(audit_df) == reference_audit(rows)


def test_probabilities_stay_exact_for_counts_in_the_trillions(spark):
    count, size = 7 * 10**12 + 1, 9 * 10**13 + 7
    counts_df = create_df(
        spark, [(count, size, 5)], "count bigint, size bigint, vocabulary bigint"
    )
    actual = counts_df.select(
        divergence._smoothed_probability(col("count"), "size", 2)
    ).first()[0]
    assert actual == 1 + 10**9 * (count + 2) // (size + 10)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_corpus_df(spark, [])).collect() == []
