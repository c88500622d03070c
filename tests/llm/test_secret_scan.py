"""Test secret detection rules against reference regexes, and learned formats on held-out tokens.

Every credential here is a random string generated for the test.
"""

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, inline

from signalyard.llm import secret_scan
from signalyard.llm.grammars import FormatAutomaton, merge_states, build_prefix_tree
from signalyard.llm.queries import summarise_secrets
from signalyard.llm.secret_scan import find_secrets
from tests.llm.support import (
    make_documents_df,
    load_fixture_documents,
    make_edge_case_documents,
    make_fuzz_texts,
)
from tests.support import create_df, collect_sorted_rows

BASE62 = string.ascii_letters + string.digits
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def tokens(seed: int, count: int, prefix: str, alphabet: str, length: int) -> list[str]:
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def expected_summary(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[kind] for kind in RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_state_merging_recovers_a_regular_language():
    repeats = np.random.default_rng(0).geometric(0.4, 2000)
    start, after_x, after_y = merge_states(
        build_prefix_tree("xy" * count for count in repeats), 0.001
    )
    assert (start.children, after_x.children) == ({"x": after_x}, {"y": after_y})
    assert after_y.children == {"x": after_x}
    assert abs(after_y.counts["x"] / after_y.counts.total() - 0.6) < 0.03


def test_automaton_accepts_unseen_tokens_and_enforces_prefix_and_length():
    automaton = FormatAutomaton(tokens(0, 200, "demo_", BASE62, 30))

    def score_tokens(values: list[str]) -> np.ndarray:
        return automaton.log_likelihood(
            np.array([list(value.encode()) for value in values])
        )

    assert automaton.state_count < 12
    assert np.isfinite(score_tokens(tokens(1, 500, "demo_", BASE62, 30))).all()
    assert np.isinf(score_tokens(tokens(1, 20, "dome_", BASE62, 30))).all()
    assert np.isinf(score_tokens(tokens(1, 20, "demo_", BASE62, 31))).all()


def test_base_spans_match_regex_reference(spark):
    keywords = [
        "token",
        "ToKen=",
        "API_KEY: '",
        'passwd" = ',
        "to\u212aen=",
        "AKIA",
        "ſecret=",
    ]
    fragments = [*" :='é🙂\n./", *keywords, "0123abcd", "deadbeef", "QWERTY12", "xyz"]
    rows = (
        load_fixture_documents()
        + make_edge_case_documents()
        + list(enumerate(make_fuzz_texts(fragments, 4000), 10_000))
    )
    summaries = collect_sorted_rows(
        summarise_secrets(make_documents_df(spark, rows)).drop("spans")
    )
    assert Counter(summaries) == Counter(
        (row[0], *expected_summary(row[1])) for row in rows
    )
    assert all(sum(row[column] for row in summaries) > 10 for column in range(1, 4))


def test_learns_formats_from_labels_and_corpus(spark):
    labelled_rows = [("demo", value) for value in tokens(0, 100, "demo_", BASE62, 36)]
    labelled_rows += [
        labelled_rows[0],
        ("demo", None),
        (None, "x"),
        ("demo", "é" * 41),
        ("demo", ""),
    ]
    assignments = [
        f"token = {value}" for value in tokens(1, 60, "", "0123456789ABCDEF", 32)
    ]
    held_out_tokens = tokens(2, 40, "demo_", BASE62, 36) + tokens(
        3, 40, "", "0123456789ABCDEF", 32
    )
    templates = ["é {}.", "x={}&y", "https://host.example/{}/raw", "({})"]
    positive_texts = [
        templates[n % 4].format(value) for n, value in enumerate(held_out_tokens)
    ]
    negative_texts = [
        "demo_AbstractSingletonProxyFactoryBeanTwo",
        "antidisestablishmentarianisation",
        "1" * 15,
    ]
    docs = make_documents_df(
        spark, list(enumerate(positive_texts + negative_texts + assignments))
    )

    secrets_df = find_secrets(
        docs, create_df(spark, labelled_rows, "format string, value string")
    )
    learned_spans = collect_sorted_rows(
        secrets_df.filter(col("doc_id") < len(positive_texts + negative_texts)).select(
            "doc_id", inline("learned")
        )
    )
    assert [
        (positive_texts + negative_texts)[doc_id][start:end]
        for doc_id, start, end, *_ in learned_spans
    ] == held_out_tokens
    assert [name for *_, name, _ in learned_spans] == ["demo"] * 40 + ["<HEX:32>"] * 40


def test_learns_every_format_in_corpus_with_many_formats(spark):
    prefixes = [
        f"{first}{second}_" for first in "abcde" for second in string.ascii_lowercase
    ]
    assignments = [
        " ".join(
            f"token: {value}" for value in tokens(seed, 40, prefix, string.digits, 30)
        )
        for seed, prefix in enumerate(prefixes)
    ]
    held_out_by_format = {
        f"{prefix}<mixed:33>": tokens(500, 1, prefix, string.digits, 30)[0]
        for prefix in prefixes
    }
    # Both labelled formats match the last token, and the higher-scoring one sorts after all others.
    labelled_rows = [
        ("a wide", value) for value in tokens(501, 40, "zz_", "0123456789abcdef", 30)
    ]
    labelled_rows += [
        ("z narrow", value) for value in tokens(502, 40, "zz_", string.digits, 30)
    ]
    held_out_by_format["z narrow"] = tokens(503, 1, "zz_", string.digits, 30)[0]
    rows = [
        *enumerate(held_out_by_format.values()),
        *((-1, text) for text in assignments),
    ]

    secrets_df = find_secrets(
        make_documents_df(spark, rows),
        create_df(spark, labelled_rows, "format string, value string"),
    )
    learned_df = (
        secrets_df.filter("doc_id >= 0")
        .select("doc_id", inline("learned"))
        .drop("bits")
    )
    assert collect_sorted_rows(learned_df) == [
        (doc_id, 0, 33, name) for doc_id, name in enumerate(held_out_by_format)
    ]


def test_rows_with_duplicate_or_null_ids_keep_their_own_learned_spans(spark):
    training_tokens = tokens(0, 100, "demo_", BASE62, 30) + tokens(
        1, 100, "demo_", BASE62, 34
    )
    labelled_df = create_df(
        spark,
        [("demo", value) for value in training_tokens],
        "format string, value string",
    )
    short_token = tokens(2, 1, "demo_", BASE62, 30)[0]
    long_token = tokens(3, 1, "demo_", BASE62, 34)[0]
    rows = [
        (1, short_token),
        (1, short_token),
        (1, "plain"),
        (None, f"{long_token} {short_token}"),
        (None, None),
    ]
    actual = find_secrets(make_documents_df(spark, rows), labelled_df).collect()
    assert Counter(
        (row.doc_id, *(span[:2] for span in row.learned)) for row in actual
    ) == Counter([(1, (0, 35)), (1, (0, 35)), (1,), (None, (0, 39), (40, 75)), (None,)])


@pytest.mark.parametrize("length", [12, 15])
def test_short_formats_learned_from_assignments_match_without_keyword(spark, length):
    held_out_token, *training_tokens = tokens(0, 101, "zq_", BASE62, length - 3)
    texts = [
        f"see {held_out_token}.",
        "internationally acknowledged",
        *(f"token: {value}" for value in training_tokens),
    ]
    secrets_df = find_secrets(make_documents_df(spark, list(enumerate(texts)))).filter(
        "doc_id < 2"
    )
    learned_df = secrets_df.select("doc_id", inline("learned")).drop("bits")
    assert collect_sorted_rows(learned_df) == [
        (0, 4, 4 + length, f"zq_<mixed:{length}>")
    ]


def test_detects_labelled_format_below_minimum_rule_length(spark):
    held_out_token, *training_tokens = tokens(0, 101, "k9_Q", BASE62, 5)
    labelled_df = create_df(
        spark,
        [("pin", value) for value in training_tokens],
        "format string, value string",
    )
    secrets_df = find_secrets(
        make_documents_df(spark, [(1, f"see {held_out_token} somewhere")]), labelled_df
    )
    assert collect_sorted_rows(secrets_df.select(inline("learned")).drop("bits")) == [
        (4, 13, "pin")
    ]


def test_detects_long_variable_length_and_embedded_tokens(spark):
    long_token, *training_tokens = tokens(0, 41, "", BASE62, 3000)
    labelled_df = create_df(
        spark,
        [("long", value) for value in training_tokens],
        "format string, value string",
    )
    assignments = [
        f"token={value}"
        for n in range(20, 50)
        for value in tokens(n, 10, "zq_", BASE62, n)
    ]
    (held_out_token,) = tokens(1, 1, "zq_", BASE62, 33)
    positive_texts = [
        f"see {long_token}.",
        held_out_token,
        f"MY_KEY_{held_out_token}",
        f"key-{held_out_token}_old",
        f"{'x' * 999}{held_out_token}",
    ]
    secrets_df = find_secrets(
        make_documents_df(spark, list(enumerate(positive_texts + assignments))),
        labelled_df,
    )
    learned_spans = collect_sorted_rows(
        secrets_df.filter(col("doc_id") < len(positive_texts)).select(
            "doc_id", inline("learned")
        )
    )
    matches = [
        (positive_texts[doc_id][start:end], name)
        for doc_id, start, end, name, _ in learned_spans
    ]
    assert matches == [(long_token, "long"), *[(held_out_token, "zq_<mixed>")] * 4]


def test_learned_spans_match_brute_force_scoring(spark, monkeypatch):
    examples = {
        "fixed": tokens(0, 50, "ab_", BASE62, 14),
        "hex": tokens(1, 50, "", "0123456789ABCDEF", 15),
        "varied": [
            value for n in range(10, 40) for value in tokens(n, 2, "Zq", BASE62, n)
        ],
    }
    examples["a twin"] = examples["fixed"]
    fragments = ["ab_", "Zq", " ", " ", "-", "word"] * 50 + tokens(
        2, 300, "", BASE62, 7
    )
    fragments += tokens(3, 30, "", "0123456789ABCDEF", 15)
    texts = make_fuzz_texts(fragments, 600, 12)
    baseline_models = []
    fit_baseline = secret_scan._ordinary_text
    monkeypatch.setattr(
        secret_scan,
        "_ordinary_text",
        lambda sample: baseline_models.append(fit_baseline(sample))
        or baseline_models[0],
    )
    labelled_rows = [
        (name, value) for name, values in examples.items() for value in values
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    labelled_df = create_df(spark, labelled_rows, "format string, value string")
    secrets_df = find_secrets(docs, labelled_df, secret_scan.SecretSettings(min_bits=0))

    def score_candidate_spans(text: str, automaton: FormatAutomaton):
        start_pattern, end_pattern = (
            (automaton.stem, r"[-_ ]|$") if automaton.stem else (r"(?<!\S)", r" |$")
        )
        for start in (match.start() for match in re.finditer(start_pattern, text)):
            word = text[start:].partition(" ")[0]
            lengths = [
                m.start()
                for m in re.finditer(end_pattern, word)
                if m.start() in automaton.lengths
            ]
            for encoded in (
                np.array([list(word[:n].encode())]) for n in lengths[:1] + lengths[-1:]
            ):
                bits = automaton.log_likelihood(
                    encoded
                ) - secret_scan._compute_baseline_bits(baseline_models[0], encoded)
                yield start, start + encoded.size, bits[0]

    best_by_span = {}
    for name, automaton in sorted(
        (name, FormatAutomaton(values)) for name, values in examples.items()
    ):
        for doc_id, text in enumerate(texts):
            for start, end, bits in score_candidate_spans(text, automaton):
                if bits > best_by_span.get((doc_id, start, end), ("", 0))[1]:
                    best_by_span[doc_id, start, end] = name, bits
    expected = sorted((*span, name) for span, (name, _) in best_by_span.items())
    assert (
        collect_sorted_rows(secrets_df.select("doc_id", inline("learned")).drop("bits"))
        == expected
    )
    assert {"a twin", "hex", "varied"} == {name for *_, name in expected}


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).count() == 0
