"""Parse, validate and filter raw social posts.

A message is a row whose ``value`` holds JSON text. Bad input never fails a job: a missing, null or
mistyped field is parsed as null, as is every field of a malformed message.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from signalyard.functions.geo import Box
from signalyard.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    get_variant_field,
)
from signalyard.functions.text import WORD_PATTERN, is_ascii, tokens
from signalyard.operators.joins import skew_join

# Randomized so that it cannot collide with a key in a message.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def _extract_hashtag_texts(entities: Column) -> Column:
    hashtags = try_variant_get(entities, "$.hashtags", "array<struct<text:variant>>")
    return transform(hashtags["text"], as_string)


def _parse_point(place: Column) -> Column:
    coordinates = transform(
        try_variant_get(place, "$.coordinates", "array<variant>"), as_number
    )

    def as_point(pair: Column) -> Column:
        is_pair = (size(pair) == 2) & (size(array_compact(pair)) == 2)
        return when(
            is_pair, struct(pair[0].alias("longitude"), pair[1].alias("latitude"))
        )

    return transform(array(coordinates), as_point)[0]


# Maps each post column to its top-level JSON field and parser.
_POST_COLUMNS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "post_id": ("id", as_integer),
    "user_id": ("user", lambda user: as_integer(get_variant_field(user, "$.id"))),
    "created_at": ("created_at", as_string),
    "lang": ("lang", as_string),
    "text": ("text", as_string),
    "longitude": (
        "coordinates",
        lambda point: as_number(get_variant_field(point, "$.coordinates[0]")),
    ),
    "latitude": (
        "coordinates",
        lambda point: as_number(get_variant_field(point, "$.coordinates[1]")),
    ),
    "point": ("coordinates", _parse_point),
    "tags": ("entities", _extract_hashtag_texts),
}


def parse_posts(messages: DataFrame, *columns: str) -> DataFrame:
    """Add ``is_object`` (the value is one complete JSON object) and the requested post columns.

    Available columns are post_id, user_id, created_at, lang, text, longitude, latitude, point (a
    longitude/latitude struct, if the coordinates are exactly two numbers) and tags (an array of
    hashtag texts, with null for entries without text). The JSON is parsed once, and only the fields
    needed for the requested columns are extracted.

    This enables ``spark.sql.variant.allowDuplicateKeys`` on the session and leaves it enabled,
    because the DataFrame is evaluated lazily.
    """
    fields = sorted({_POST_COLUMNS[column][0] for column in columns})
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    schema = f"array<struct<{fields_ddl}, `{_END_SENTINEL}`: boolean>>"
    # Spark ignores anything after the first JSON value, so wrap the text in an array with a
    # sentinel. The sentinel is the second element only if the text is exactly one complete value.
    wrapped_json = concat(lit("["), "value", lit(f',{{"{_END_SENTINEL}":true}}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # JSON allows duplicate keys, but Spark only accepts them via this config. The last value is kept.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Use explode as an optimizer barrier: a plain projection would be inlined into every filter on it.
    parsed = messages.withColumn(
        "_json", explode(array(from_json(wrapped_json, schema, strict_options)))
    )
    is_complete = (size("_json") == 2) & get("_json", 1)[_END_SENTINEL]
    post = col("_post")
    post_cols = {
        name: _POST_COLUMNS[name][1](post[_POST_COLUMNS[name][0]]) for name in columns
    }
    return (
        parsed.withColumn("_post", when(is_complete, get("_json", 0)))
        .withColumns({"is_object": post.isNotNull(), **post_cols})
        .drop("_json", "_post")
    )


@dataclass(frozen=True)
class PostFilter:
    """Filter criteria: a post must be in one of ``languages`` and match at least one selector.

    Attributes:
        follow: Author IDs.
        track: Phrases. A phrase matches if the text contains all its words, ignoring order and case.
        locations: Bounding boxes to match the post's coordinates against.
        languages: Language codes; empty means any language.
    """

    follow: Sequence[int] = ()
    track: Sequence[str] = ()
    locations: Sequence[Box] = ()
    languages: Sequence[str] = ("en",)

    def __post_init__(self):
        if not (self.follow or self.track or self.locations):
            raise ValueError("give at least one of follow, track and locations")
        if not all(any(map(str.isalnum, phrase)) for phrase in self.track):
            raise ValueError("every tracked phrase needs a word")


def _any_of(conditions: list[Column]) -> Column:
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def match_selectors(messages: DataFrame, wanted: PostFilter) -> DataFrame:
    """Parse messages and add the non-null flags ``by_follow``, ``by_track`` and ``by_location``."""
    posts = parse_posts(
        messages, "post_id", "user_id", "lang", "text", "longitude", "latitude"
    )
    words = col("_words")
    coordinates = (col("longitude"), col("latitude"))
    missing_words = [
        array_except(tokens(lit(phrase), WORD_PATTERN), words)
        for phrase in wanted.track
    ]
    selectors = {
        "by_follow": _any_of([col("user_id").isin(list(wanted.follow))]),
        "by_track": _any_of([size(missing) == 0 for missing in missing_words]),
        "by_location": _any_of(
            [box.contains(*coordinates) for box in wanted.locations]
        ),
    }
    tokenized = posts.withColumn(
        "_words", explode(array(tokens(col("text"), WORD_PATTERN)))
    )
    return tokenized.withColumns(selectors).drop("_words")


def filter_posts(messages: DataFrame, wanted: PostFilter) -> DataFrame:
    """Return the messages that match the ``wanted`` filter, unchanged."""
    matches = match_selectors(messages, wanted).filter(
        "by_follow OR by_track OR by_location"
    )
    if wanted.languages:
        matches = matches.filter(col("lang").isin(list(wanted.languages)))
    return matches.select(*messages.columns)


def to_json_lines(messages: DataFrame) -> DataFrame:
    """Return the posts in ``messages`` as single-line JSON documents in ``value``.

    This is lossless: in valid JSON, a raw line break can only be whitespace between tokens.
    """
    posts = parse_posts(messages, "post_id").filter(col("post_id").isNotNull())
    return posts.select(regexp_replace("value", r"[\r\n]", " ").alias("value"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Assign each message a status (empty, corrupt, notice or post) and count its valid tags."""
    status = (
        when(coalesce("value", lit("")) == "", "empty")
        .when(~col("is_object"), "corrupt")
        .when(col("post_id").isNull(), "notice")
        .otherwise("post")
    )
    tags = coalesce("tags", array().cast("array<string>"))
    valid_tag_count = size(F.filter(tags, is_ascii))
    return parse_posts(messages, "post_id", "tags").select(
        "msg_id",
        status.alias("status"),
        when(status == "corrupt", col("value")).alias("corrupt_record"),
        "post_id",
        valid_tag_count.alias("tags_kept"),
        (size(tags) - valid_tag_count).alias("tags_dropped"),
    )


def flag_redeliveries(classified: DataFrame) -> DataFrame:
    """Add a ``redelivered`` flag, true if an earlier message has the same ``post_id``."""
    duplicates = (
        classified.filter(col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.min("msg_id").alias("_first"), count("*").alias("_deliveries"))
        .filter("_deliveries > 1")
    )
    is_redelivered = coalesce(col("msg_id") > col("_first"), lit(False))
    joined = skew_join(classified, duplicates, ["post_id"], "left")
    return joined.select(*classified.columns, is_redelivered.alias("redelivered"))
