"""Test anchor-based PII detection against full-text regexes. All personal data here is synthetic."""

import hashlib
import re
from collections import Counter

from pyspark.sql.functions import col

from signalyard.llm.personal_data import BASE_KINDS, find_personal_data
from signalyard.llm.spans import redact_documents, summarise_spans
from tests.llm.support import (
    make_documents_df,
    load_fixture_documents,
    make_edge_case_documents,
    make_fuzz_texts,
)
from tests.support import executed_plan, collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(product - 9 * (product > 9) for product in weighted_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_summary(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[kind] for kind in RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_regex_reference(spark):
    numbers = ["1", "25", "256", "007", "4111 1111-1111", ".9.8", "+49 30"]
    fragments = [*"@@...+ -()aZ_é🙂٣\n", *numbers, "@b.c", "tel:", "::"]
    rows = (
        load_fixture_documents()
        + make_edge_case_documents()
        + list(enumerate(make_fuzz_texts(fragments, 20_000), 10_000))
    )
    pii_df = find_personal_data(make_documents_df(spark, rows))
    summaries = collect_sorted_rows(
        pii_df.select("doc_id", *summarise_spans(col("spans"), BASE_KINDS)).drop(
            "spans"
        )
    )
    assert Counter(summaries) == Counter(
        (row[0], *expected_summary(row[1])) for row in rows
    )
    assert all(sum(row[column] for row in summaries) > 50 for column in range(1, 5))
    assert "Exchange" not in executed_plan(pii_df)


def test_redacts_base_keyword_and_uri_scheme_spans(spark):
    cases = {
        "é ann@mail.example, bob [at] mail [dot] example.": "é [email], [mailbox].",
        "mailto:ann%40mail.example": "mailto:[mailbox]",
        "ftp://ann:hunter2@files.example/x": "ftp://[login]/x",
        "at 192.0.2.1 or [2001:db8::1]:80, not 1.2.3.256": "at [ip] or [[host]]:80, not 1.2.3.256",
        "Lives at 221B Old Mill Road, off the road": "Lives at [street], off the road",
        "Phone: (202) 555-0143 or +1 202 555 0143": "Phone: [tel] or [phone]",
        "IBAN GB82 WEST 1234 5698 7654 32 ok": "IBAN [iban] ok",
        "Account no. 12345678 and SSN: 078-05-1120": "Account no. [account] and SSN: [ssn]",
        "4111-1111-1111-1111" + " x" * 50_000: "[card]" + " x" * 50_000,
    }
    non_pii_texts = [
        "IBAN GB83 WEST 1234 5698 7654 32",
        "at 12:30:45, std::bad",
        "account 12",
        "1" * 50_000,
        "",
        None,
    ]
    cases |= {text: text for text in non_pii_texts}
    docs = make_documents_df(spark, [(None, text, text) for text in cases] * 2)
    redacted_df = redact_documents(docs, find_personal_data)
    assert redacted_df.columns == docs.columns
    assert Counter(collect_sorted_rows(redacted_df, "source", "text")) == Counter(
        [*cases.items()] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
