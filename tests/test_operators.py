"""Operator tests on small edge-case inputs with hand-computed expected results."""

import random
from itertools import pairwise

import pytest

from signalyard.operators.graphs import resolve_roots, shortest_hops
from signalyard.operators.hashtags import word_cloud_sizes, count_hashtags, top_hashtags
from signalyard.operators.log_formats import LogFormat, parse_events
from signalyard.operators.multiline import merge_multiline_events
from signalyard.operators.posts import PostFilter, parse_posts
from signalyard.operators.rates import counter_rates
from signalyard.operators.series import as_series, instant_values
from signalyard.presets.log_formats import LOG_FORMATS
from tests.support import timestamp_at, executed_plan, create_df, collect_sorted_rows


def test_count_hashtags_counts_only_ascii_strings_in_valid_json_objects(spark):
    # Synthetic posts, including deliberately malformed ones.
    tags = r'[{"text":"Spark"},{"text":"\u0053PARK"},{"text":"\u212a"},{"text":7},{},null,{"text":""}]'
    post = '{"entities":{"hashtags":' + tags + "}}"
    values = [
        post,
        post + " junk",
        post[:-1],
        f"[{post}]",
        '{"entities":null}',
        "",
        None,
    ]
    messages_df = create_df(spark, [(value,) for value in values], "value string")
    assert collect_sorted_rows(count_hashtags(messages_df)) == [("#", 1), ("#spark", 2)]


def test_parse_posts_rejects_trailing_text_and_allows_duplicate_keys(spark):
    # Synthetic posts, including deliberately malformed ones.
    post = '{"entities":{"urls":[],"urls":[],"hashtags":[{"text":"x","text":"a"}]}}'
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        "]",
        ",{}]",
        ",{}",
        ",",
        ',{"x":[0',
        "}",
        post,
    ]
    values = [
        f" {post}\n",
        *(post + suffix for suffix in suffixes),
        "null",
        "7",
        '"text"',
    ]
    parsed_df = parse_posts(
        create_df(spark, [(value,) for value in values], "value string"), "tags"
    )
    assert collect_sorted_rows(parsed_df.filter("is_object OR tags IS NOT NULL")) == [
        (values[0], True, ["a"])
    ]


@pytest.mark.parametrize(("k", "length"), [(0, 3), (2, 2), (5000, 3)])
def test_top_hashtags_returns_int_ranks_and_breaks_ties_by_tag(spark, k, length):
    ranked_df = top_hashtags(
        create_df(
            spark, [("#z", 1), ("#b", 5), ("#a", 5)], "hashtag string, count bigint"
        ),
        k,
    )
    assert ranked_df.dtypes[0] == ("rank", "int")
    assert (
        collect_sorted_rows(ranked_df)
        == [(1, "#a", 5), (2, "#b", 5), (3, "#z", 1)][:length]
    )


def test_post_filter_requires_a_selector():
    with pytest.raises(ValueError, match="at least one"):
        PostFilter()


def test_word_cloud_sizes_scale_relative_to_max_weight(spark):
    counts_df = create_df(
        spark, [("#a", 10), ("#b", 5), ("#c", 2)], "hashtag string, count bigint"
    )
    assert collect_sorted_rows(word_cloud_sizes(counts_df), "rank", "size") == [
        (1, 63),
        (2, 33),
        (3, 15),
    ]


def test_multiline_merge_spans_blocks_and_deduplicates_lines(spark):
    texts = [
        " stray",
        " frames",
        "ERROR x",
        *["\tat y"] * 9,
        "Caused by: z",
        "",
        "INFO ok",
    ]
    lines = [
        ("h", "f", n * 10, "zookeeper", timestamp_at(n), text)
        for n, text in enumerate(texts)
    ]
    events_df = merge_multiline_events(
        create_df(spark, lines[::-1] + lines, "log_lines"), LOG_FORMATS, block_bytes=32
    )
    bounds = [(0, 2), (2, 13), (13, 14), (14, 15)]
    expected = [(start * 10, "\n".join(texts[start:end])) for start, end in bounds]
    assert collect_sorted_rows(events_df, "byte_offset", "message") == expected


def test_custom_log_format_tries_patterns_in_order(spark):
    shop_format = LogFormat(
        "shop", (r"order (?P<order>\d+)", r"(?P<word>[a-z]+)!"), strict=True
    )
    rows = [
        ("shop", "new! order 7"),
        ("shop", "hello!"),
        ("shop", ""),
        (None, "order 8"),
    ]
    parsed_df = parse_events(
        create_df(spark, rows, "log_host string, message string"), [shop_format]
    )
    assert collect_sorted_rows(parsed_df, "message", "order", "word", "parsed") == [
        ("", None, None, False),
        ("hello!", None, "hello", True),
        ("new! order 7", "7", None, True),
        ("order 8", None, None, True),
    ]


def create_single_series_df(spark, samples):
    rows = [
        ("m", [("pod", "a")], timestamp_at(offset_s), float(value))
        for offset_s, value in samples
    ]
    return as_series(create_df(spark, rows, "metric_samples"))


def test_counter_rates_correct_for_resets(spark):
    samples = [
        (30, 10),
        (90, 40),
        (90, 1),
        (120, "nan"),
        (150, 5),
        (210, 35),
        (270, 65),
    ]
    rates = collect_sorted_rows(
        counter_rates(create_single_series_df(spark, samples), 300),
        "t",
        "increase",
        "rate",
    )
    assert rates == [(timestamp_at(300), 95, pytest.approx(0.389583, abs=1e-6))]


def test_instant_values_use_inclusive_five_minute_lookback(spark):
    vector_df = instant_values(
        create_single_series_df(spark, [(1740, 1), (1740, 2), (1800, "inf")]), 60
    )
    assert collect_sorted_rows(vector_df, "t", "value") == [
        (timestamp_at(t), 2) for t in range(1740, 2041, 60)
    ]


@pytest.mark.parametrize(
    "links_per_task", [100, 10, 1], ids=["in tasks", "mixed", "by joins"]
)
def test_resolve_roots_follows_deep_chains_and_excludes_cycles(spark, links_per_task):
    chain_links = [(1, node, node - 1) for node in range(1, 41)]
    cyclic_links = [(2, 1, 2), (2, 2, 1), (2, 3, 1), (2, 4, 4)]
    links_df = create_df(
        spark, chain_links + cyclic_links, "tree bigint, node bigint, target bigint"
    )
    roots_df = resolve_roots(links_df, links_per_task)
    assert collect_sorted_rows(roots_df) == [
        (1, node, 0, node) for node in range(1, 41)
    ]


@pytest.mark.parametrize(
    ("nodes", "edges_per_task"), [(400, 2000), (8, 1)], ids=["in tasks", "by joins"]
)
def test_shortest_hops_match_breadth_first_search(spark, nodes, edges_per_task):
    rng = random.Random(0)
    node_names = [f"n{index}" for index in range(nodes)]
    adjacency = {name: rng.choices(node_names, k=3) for name in node_names[1:]}
    expected = []
    for source in node_names:
        visited, frontier, hops = {source}, {source}, 0
        while (
            frontier := {
                target for node in frontier for target in adjacency.get(node, ())
            }
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(source, target, hops) for target in frontier]
    rows = [
        (source, target)
        for source, targets in adjacency.items()
        for target in (*targets, None)
    ]
    hops_df = shortest_hops(
        create_df(spark, rows, "source string, target string"), edges_per_task
    )
    assert ("MapInArrow" in executed_plan(hops_df)) == (edges_per_task > 1)
    assert collect_sorted_rows(hops_df) == sorted(expected)


@pytest.mark.parametrize(("step_s", "range_s"), [(10, 300), (60, 25)])
def test_counter_rates_match_brute_force_without_aggregating_after_explode(
    spark, step_s, range_s
):
    rng = random.Random(0)
    times = sorted({*rng.sample(range(2500), 150), 1800, 3600, 3900, 9000})
    samples = [(offset_s, rng.randrange(50)) for offset_s in times]
    expected = []
    for t in range(0, 9400, step_s):
        if values := [
            value for offset_s, value in samples if t - range_s <= offset_s <= t
        ]:
            reset_correction = sum(
                previous for previous, current in pairwise(values) if current < previous
            )
            expected.append(
                (
                    timestamp_at(t),
                    len(values),
                    values[-1] - values[0] + reset_correction,
                )
            )
    rates_df = counter_rates(create_single_series_df(spark, samples), step_s, range_s)
    assert "Aggregate" not in executed_plan(rates_df).partition("Generate")[0]
    assert collect_sorted_rows(rates_df, "t", "samples", "increase") == expected
