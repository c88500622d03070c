"""Test the wildcard automaton against regexes and URL rules against hand-computed results."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from signalyard.llm.queries import SITE_RULES
from signalyard.llm.url_filter import GlobRule, classify_urls
from signalyard.llm.urls import canonical_url, surt_key
from signalyard.llm.wildcards import WildcardAutomaton
from tests.llm.support import make_fuzz_texts, with_conflicting_columns
from tests.support import executed_plan, create_df, collect_sorted_rows

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": ".",
    "*a": "[^/]*a",
    "**b": ".*b",
    "[a-b]": "[ab]",
    r"\*": r"\*",
}


def create_pages_df(spark, urls):
    rows = [(page_id or None, url) for page_id, url in enumerate(urls)]
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )


def test_multiword_automaton_matches_regexes():
    rng = random.Random(1)
    globs = [
        rng.choices(list(GLOB_TO_REGEX), k=length)
        for length in (6, 5, 4, 3)
        for _ in range(40)
    ]
    globs.append(["a"] * 150)
    patterns = [
        re.compile("".join(map(GLOB_TO_REGEX.get, glob)), re.DOTALL) for glob in globs
    ]
    texts = [
        text
        for size in range(9)
        for text in make_fuzz_texts(list("aab/é*\n"), 200, size)
    ] + ["a" * 150]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), -1)
        for text in texts
    ]
    automaton = WildcardAutomaton(["".join(glob) for glob in globs])
    assert automaton.first_match([text.encode() for text in texts]).tolist() == expected
    assert len(set(expected)) > 30


def test_site_rules_take_precedence_over_blocklist(spark):
    long_path = "/" + "p" * 30_000 + ".exe"
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/x": ("example.net", "/EN/x", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://planet/a.net/": ("planet", "/a.net/", None, "allow"),
        "x://casino.org/fr/1": ("casino.org", "/fr/1", "org/fr/", "allow"),
        "https://me@CASINO.org:8080": ("me@casino.org:8080", "", None, "block"),
        "https://É.com/casino/?u=a://b.net/": ("É.com", "/casino/", None, "allow"),
        "https://a.com//wp-%61dmin/./x": ("a.com", "//wp-%61dmin/./x", None, "block"),
        f"https://a.com{long_path}": ("a.com", long_path, None, "block"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(create_pages_df(spark, [*cases, *cases]), SITE_RULES)
    actual = Counter(
        collect_sorted_rows(classified_df, "host", "path", "rule", "verdict")
    )
    assert actual == Counter([*cases.values()] * 2)
    assert "Exchange" not in executed_plan(classified_df)


def test_longest_glob_wins_with_ties_broken_by_rule_order(spark):
    rules = [
        GlobRule("block", "a.com/**"),
        GlobRule("allow", "a.com/x**"),
        GlobRule("block", "a.com/**x"),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, ["s://a.com/x", "s://a.com/y", "s://b.com/"]),
        (),
        rules,
        "block",
    )
    assert collect_sorted_rows(classified_df, "glob", "verdict") == [
        (None, "block"),
        ("a.com/**", "block"),
        ("a.com/x**", "allow"),
    ]


def test_canonical_url_and_surt_key(spark):
    url = lit("HTTPS://u:p@WWW.Example.com.:443//A/./%7Eb+%2F%zz?Q=1#top")
    actual = spark.range(1).select(canonical_url(url), surt_key(url)).first()
    assert actual == ("www.example.com/a/~b+%2f%zz?q=1", "com,example)/a/~b+%2f%zz?q=1")


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(create_pages_df(spark, []), SITE_RULES).count() == 0
    assert collect_sorted_rows(
        classify_urls(create_pages_df(spark, ["s://a.net/"]), (), ()), "verdict"
    ) == [("allow",)]
