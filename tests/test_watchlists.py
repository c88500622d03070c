"""Test author, phrase and bounding-box matching against brute force. Inline posts are synthetic."""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from signalyard.operators.boxes import (
    join_containing_boxes,
    explode_to_cells,
    rows_in_boxes,
)
from signalyard.operators.containment import (
    index_phrases,
    key_phrases_by_rarest_word,
    match_phrases,
    word_set,
)
from signalyard.operators.watchlists import (
    WatchlistMatcher,
    Watchlist,
    geotagged_posts,
    match_watchlist,
)
from signalyard.scratch import materialize, scratch_step
from signalyard.session import session_settings
from signalyard.sources.inputs import read_table
from signalyard.streaming import posts as post_streams
from tests.support import (
    data_dir,
    executed_plan,
    create_df,
    make_post_row,
    collect_sorted_rows,
)

BOXES_SCHEMA = "box bigint, west double, south double, east double, north double"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def extract_words(text) -> set[str]:
    return {
        word.lower()
        for word in re.findall(r"[^\W_]+", text if isinstance(text, str) else "")
    }


def parse_json_object(value: str | None) -> dict:
    try:
        parsed = json.loads(value or "")
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def assert_only_equi_joins(df) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow", executed_plan(df)
    )


def test_watchlist_with_100k_phrases_and_authors_matches_brute_force(spark):
    messages_df = read_table(spark, data_dir("sf0.001"), "post_messages")
    rng = random.Random(0)
    posts = {row.msg_id: parse_json_object(row.value) for row in messages_df.collect()}
    vocabulary = sorted(
        {word for post in posts.values() for word in extract_words(post.get("text"))}
    )
    phrases = {
        " ".join(rng.sample(vocabulary, rng.choice([2, 3, 3, 3])))
        for _ in range(110_000)
    }
    words_by_phrase = {phrase: extract_words(phrase) for phrase in phrases}
    author_by_msg_id = {
        msg_id: (post.get("user") or {}).get("id") for msg_id, post in posts.items()
    }
    author_ids = {
        *range(-100_000, 0),
        *(
            user_id
            for user_id in [*author_by_msg_id.values()][::9]
            if type(user_id) is int
        ),
    }
    expected = []
    for msg_id, post in sorted(posts.items()):
        words, is_followed = (
            extract_words(post.get("text")),
            author_by_msg_id[msg_id] in author_ids,
        )
        matched_phrases = [
            phrase
            for phrase, required_words in words_by_phrase.items()
            if required_words <= words
        ]
        if post.get("lang") == "en" and (matched_phrases or is_followed):
            expected.append(
                (
                    msg_id,
                    is_followed,
                    len(matched_phrases),
                    min(matched_phrases, default=None),
                )
            )

    watchlist = Watchlist(
        create_df(spark, [(user_id,) for user_id in author_ids], "user_id bigint"),
        create_df(spark, [(phrase,) for phrase in phrases], "phrase string"),
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        matched_df = match_watchlist(messages_df, watchlist)
        assert_only_equi_joins(matched_df)
        assert (
            collect_sorted_rows(
                matched_df, "msg_id", "by_follow", "phrases", "least_phrase"
            )
            == expected
        )
    assert len(phrases) > 100_000 and len(expected) > 100


def test_phrase_is_keyed_by_rarest_word_and_requires_all_words_to_match(spark):
    long_text = " ".join(f"w{i}" for i in range(3000))
    rows = [
        *enumerate(
            ["the Tram", "the tram, the ROOF", "the bus", f"{long_text} roof", None]
        )
    ]
    texts_df = create_df(spark, rows, "row bigint, text string").select(
        "row", word_set("text").alias("words")
    )
    phrases = [
        "The tram",
        "The tram",
        "roof the roof",
        "the zebra",
        "w7 w2999",
        "?!",
        None,
    ]
    phrases_df = create_df(spark, [(phrase,) for phrase in phrases], "phrase string")
    join_keys = dict(
        collect_sorted_rows(
            key_phrases_by_rarest_word(texts_df, phrases_df), "phrase", "word"
        )
    )
    assert join_keys == {
        "The tram": "tram",
        "roof the roof": "roof",
        "w7 w2999": "w2999",
    }
    matches = collect_sorted_rows(match_phrases(texts_df, phrases_df))
    assert matches == [
        (0, "The tram"),
        (1, "The tram"),
        (1, "roof the roof"),
        (3, "w7 w2999"),
    ]


def test_index_falls_back_to_rarest_word_across_phrases_without_sample_texts(spark):
    phrases_df = create_df(spark, [("a tram",), ("A bus",), ("a",)], "phrase string")
    index_df = index_phrases(phrases_df, create_df(spark, [], "words array<string>"))
    assert dict(collect_sorted_rows(index_df, "phrase", "word")) == {
        "a tram": "tram",
        "A bus": "bus",
        "a": "a",
    }


def test_later_batches_match_unseen_values_without_rereading_watchlist_tables(spark):
    first_batch = [make_post_row(0, lang="en", text="a tram")]
    second_batch = [
        make_post_row(1, lang="en", text="Zebra, a tram!"),
        make_post_row(
            2, lang="en", user={"id": 7}, coordinates={"coordinates": [2, 1]}
        ),
        make_post_row(3, lang="en", text="zebra"),
    ]
    # The files backing the watchlist tables are deleted when the first batch's scratch step exits.
    with scratch_step(spark):
        authors_df = materialize(create_df(spark, [(7,)], "user_id int"))
        phrases_df = materialize(
            create_df(spark, [("a tram",), ("a zebra",)], "phrase string")
        )
        boxes_df = materialize(create_df(spark, [(0, 0, 0, 2, 2)], BOXES_SCHEMA))
        matcher = WatchlistMatcher(Watchlist(authors_df, phrases_df, boxes_df))
        assert collect_sorted_rows(
            matcher.match(create_df(spark, first_batch, "post_messages")), "phrases"
        ) == [(1,)]
    matched_df = matcher.match(create_df(spark, second_batch, "post_messages"))
    assert collect_sorted_rows(matched_df, "by_follow", "phrases", "boxes") == [
        (False, 2, 0),
        (True, 0, 1),
    ]


def test_spatial_join_matches_brute_force_with_at_most_four_cells_per_box(spark):
    rng, box_bounds = random.Random(0), []
    for _ in range(3000):
        west, south = (round(rng.gauss(0, 10 ** rng.uniform(-3, 2)), 4) for _ in "xy")
        width, height = (
            rng.choice([0, 0.25, 1, 10 ** rng.uniform(-12, 2.5)]) for _ in "xy"
        )
        box_bounds.append((west, south, west + width, south + height))
    points = [(box[rng.choice([0, 2])], box[rng.choice([1, 3])]) for box in box_bounds]
    points += [(math.nextafter(x, 1e9), y) for x, y in points[:500]] + [
        (-0.0, 0.0),
        (0.0, 0.0),
    ] * 50
    points += [(1e300, -700.0), (math.nan, 0.0), (None, 1.0)]
    box_bounds += [
        (-math.inf, -800, math.inf, -600),
        (5, 0, -5, 1),
        (0, 0, math.nan, 1),
        (None, 0, 1, 1),
    ]

    west, south, east, north = np.array(box_bounds, float).T
    expected = []
    for point_id, (x, y) in enumerate(np.array(points, float)):
        if len(
            containing_box_ids := np.flatnonzero(
                (west <= x) & (x <= east) & (south <= y) & (y <= north)
            )
        ):
            expected.append((point_id, len(containing_box_ids), containing_box_ids[-1]))
    boxes_df = create_df(
        spark, [(box_id, *box) for box_id, box in enumerate(box_bounds)], BOXES_SCHEMA
    )
    point_rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = create_df(spark, point_rows, "n int, longitude double, latitude double")
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_only_equi_joins(join_containing_boxes(points_df, boxes_df))
        assert (
            collect_sorted_rows(
                rows_in_boxes(points_df, boxes_df, last=F.max("box")),
                "n",
                "boxes",
                "last",
            )
            == expected
        )
    assert (
        max(Counter(collect_sorted_rows(explode_to_cells(boxes_df), "box")).values())
        == 4
    )
    assert rows_in_boxes(points_df, boxes_df.filter("box < 0")).count() == 0


def test_geotagged_posts_require_numeric_coordinate_pair(spark):
    coordinate_cases = [
        [1, -2.5],
        [2],
        [1, 2, 3],
        ["1", 2],
        [None, 2],
        "1,2",
        {"0": 1, "1": 2},
        [400, 1e2],
    ]
    posts = [
        make_post_row(0, coordinates={"coordinates": coords})
        for coords in coordinate_cases
    ]
    messages_df = create_df(spark, posts, "post_messages")
    assert collect_sorted_rows(
        geotagged_posts(messages_df), "longitude", "latitude"
    ) == [(1, -2.5), (400, 100)]


def test_watchlist_micro_batch_uses_small_partitions(
    spark, feed, tmp_path, monkeypatch
):
    watchlist = Watchlist(phrases=create_df(spark, [("tram",)], "phrase string"))
    writes = []

    def record_write(df, *_):
        partition_size = df.sparkSession.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", None
        )
        writes.append((partition_size, collect_sorted_rows(df, "least_phrase")))

    def start_job(topic, run):
        return post_streams.ingest_matching_posts(
            topic.messages(spark), run, watchlist, f"{tmp_path}/kept"
        )

    monkeypatch.setattr(post_streams, "append_once", record_write)
    feed(
        start_job,
        "post_messages",
        [
            make_post_row(0, lang="en", text="A tram"),
            make_post_row(1, lang="en", text="A bus"),
        ],
    )
    assert writes == [("16m", [("tram",)])]
