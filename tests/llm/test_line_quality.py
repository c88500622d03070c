"""Test the quality rules against a Python reference and hand-computed cases."""

import re
import string
from collections import Counter

from signalyard.llm.line_quality import (
    METRIC_COLUMNS,
    QualityThresholds,
    clean_documents,
    evaluate_quality,
)
from tests.llm.support import (
    make_documents_df,
    load_fixture_documents,
    make_edge_case_documents,
    make_random_text,
    make_fuzz_texts,
    words_of,
)
from tests.support import collect_sorted_rows


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *metrics, failed


def test_metrics_match_python_reference(spark):
    edge_cases = [
        "a a a a a a",
        "a b c d e\na b c d e\n\n \n \na b c d e\r",
        "a b c",
        "d e a b c d e <#>",
    ]
    rows = (
        load_fixture_documents()
        + make_edge_case_documents()
        + [(9100 + n, text) for n, text in enumerate(edge_cases)]
    )
    actual = collect_sorted_rows(
        evaluate_quality(make_documents_df(spark, rows)),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )
    assert not any(failed and kept for *_, failed, kept in actual)


def test_line_frequency_counts_distinct_documents_per_host(spark):
    banner = make_random_text(100, 40)
    rows = [
        (1, f"Copyright 2021, Acme\n{make_random_text(1)}\n\n{banner}", "a"),
        (2, f"{make_random_text(2)}\n  COPYRIGHT 1999 ACME!\n{banner}", "a"),
        (3, f"copyright 2024 acme\n{banner}\n{make_random_text(3, 12)}", "a"),
        # On this host the line is in two distinct documents; duplicate rows and lines count once.
        *[
            (
                4,
                f"Copyright 2021, Acme\n{make_random_text(4)}\ncopyright 2020 acme",
                None,
            )
        ]
        * 3,
        (None, f"Copyright 2021, Acme\n{make_random_text(5)}", None),
    ]
    docs = make_documents_df(spark, rows)
    thresholds = QualityThresholds(line_documents=2)
    actual = collect_sorted_rows(
        evaluate_quality(docs, thresholds),
        "doc_id",
        "kept",
        "n_removed_words",
        "removed_lines",
    )
    assert actual == [
        (None, True, 0, []),
        (1, True, 43, [0, 3]),
        (2, True, 43, [1, 2]),
        (3, False, 43, [0, 1]),
        *[(4, True, 0, [])] * 3,
    ]
    cleaned_df = clean_documents(docs, thresholds)
    assert cleaned_df.columns == docs.columns
    expected = [
        (1, f"{make_random_text(1)}\n", "a"),
        (2, make_random_text(2), "a"),
        *rows[3:],
    ]
    assert Counter(
        collect_sorted_rows(cleaned_df, "doc_id", "text", "source")
    ) == Counter(expected)


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    duplicate_rows = [
        (n, f"Accept all cookies\n{make_random_text(100)}") for n in range(100, 150)
    ]
    unique_rows = [(n, f"Accept all cookies\n{make_random_text(n)}") for n in range(5)]
    cleaned_df = clean_documents(make_documents_df(spark, duplicate_rows + unique_rows))
    expected = [(n, make_random_text(n)) for n, _ in unique_rows] + [
        (n, make_random_text(100)) for n, _ in duplicate_rows
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_filtering_matches_python_reference_on_random_corpus(spark):
    def normalize_line(line: str) -> str:
        stripped = "".join(
            c for c in line.lower() if c not in string.punctuation + string.whitespace
        )
        return re.sub("[0-9]+", "0", stripped) or "".join(line.split())

    fragments = [
        "}\n",
        "- - -\n",
        "---\n",
        "PAGE 7\n",
        "page 1,024\n",
        "\n",
        *["ÉTÉ ", "été "] * 2,
    ]
    fragments += [f"{make_random_text(n, n % 9)}\n" for n in range(40)]
    texts = make_fuzz_texts(fragments, 150, 5) * 2
    rows = [(n, text, [None, "a", "a"][n % 3]) for n, text in enumerate(texts)]
    distinct_docs = {
        (host, frozenset(map(normalize_line, filter(words_of, text.split("\n")))))
        for _, text, host in rows
    }
    docs_per_host = Counter(host for host, _ in distinct_docs)
    doc_frequency = Counter(
        (host, line) for host, lines in distinct_docs for line in lines
    )
    expected = []
    for doc_id, text, host in rows:
        lines, n_words = text.split("\n"), len(words_of(text))
        threshold = max(5, 0.1 * docs_per_host[host])
        removed_lines = [
            n
            for n, line in enumerate(lines)
            if doc_frequency[host, normalize_line(line)] > threshold
        ]
        n_removed_words = sum(len(words_of(lines[n])) for n in removed_lines)
        kept = (
            not reference_quality_metrics(text)[-1]
            and n_words - n_removed_words >= 10
            and 100 * n_removed_words <= 70 * n_words
        )
        expected.append((doc_id, kept, n_removed_words, removed_lines))
    quality_df = evaluate_quality(
        make_documents_df(spark, rows), QualityThresholds(line_share=0.1)
    )
    assert (
        collect_sorted_rows(
            quality_df, "doc_id", "kept", "n_removed_words", "removed_lines"
        )
        == expected
    )
    assert 50 < sum(kept for _, kept, *_ in expected) < 250


def test_boilerplate_must_also_exceed_host_share_threshold(spark):
    shared_line_rows = [
        (n, f"read more\n{make_random_text(n)}", host)
        for n in range(3)
        for host in ("small", "large")
    ]
    rows = shared_line_rows + [(n, make_random_text(n), "large") for n in range(3, 30)]
    thresholds = QualityThresholds(line_documents=2, line_share=0.1)
    cleaned_df = clean_documents(make_documents_df(spark, rows), thresholds).filter(
        "text LIKE 'read more%'"
    )
    assert collect_sorted_rows(cleaned_df, "source") == [("large",)] * 3


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0
