"""Filter posts against tables of authors, phrases and bounding boxes.

``PostFilter`` compiles a few selectors into one expression. Watchlists store selectors in tables
of any size and match each type with an equi-join. Streaming jobs index the tables once, so each
micro-batch only performs lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from signalyard.operators.boxes import POSITION, BoxIndex, rows_in_boxes
from signalyard.operators.containment import index_phrases, look_up_phrases, word_set
from signalyard.operators.joins import skew_join
from signalyard.operators.posts import parse_posts
from signalyard.scratch import materialize, outlasting_step

MATCH_SCHEMA = "by_follow boolean, phrases bigint, least_phrase string, boxes bigint"


@dataclass(frozen=True)
class Watchlist:
    """Filter criteria: a post must be in one of ``languages`` and match a row in any of the tables.

    Attributes:
        authors: A table with the column ``user_id``.
        phrases: A table with the column ``phrase``. A post matches if its text contains every word
            of the phrase, in any order.
        boxes: A table with the columns ``west``, ``south``, ``east`` and ``north``.
        languages: Language codes. An empty sequence allows any language.
    """

    authors: DataFrame | None = None
    phrases: DataFrame | None = None
    boxes: DataFrame | None = None
    languages: Sequence[str] = ("en",)

    def __post_init__(self):
        if self.authors is None and self.phrases is None and self.boxes is None:
            raise ValueError("give at least one table of authors, phrases or boxes")


def geotagged_posts(messages: DataFrame) -> DataFrame:
    """Return messages with exactly two numeric coordinates, adding the coordinates and ``lang``."""
    posts = parse_posts(messages, "lang", "point").filter("point IS NOT NULL")
    return posts.select(*messages.columns, "lang", "point.*")


def match_watchlist(messages: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return each message that matches ``watchlist`` once, with ``MATCH_SCHEMA`` columns appended.

    The added columns give whether the author is listed, the number of matching phrases and boxes,
    and the first matching phrase in sort order. The input columns are unchanged.
    """
    return WatchlistMatcher(watchlist).match(messages)


class _Indexes(NamedTuple):
    authors: DataFrame | None
    phrases: DataFrame | None
    boxes: BoxIndex | None


class WatchlistMatcher:
    """Apply ``match_watchlist`` to successive batches of messages.

    The watchlist tables are read and indexed once, on the first batch. That batch's word
    frequencies determine which words are treated as rare, which affects the performance of later
    batches but never their results.
    """

    def __init__(self, watchlist: Watchlist):
        self._watched = watchlist
        self._indexes: _Indexes | None = None

    def match(self, messages: DataFrame) -> DataFrame:
        posts = self._parse(messages)
        if self._indexes is None:
            with outlasting_step():
                self._indexes = self._index(posts)
        matches = (
            _find_matches(posts, self._indexes)
            .groupBy("row")
            .agg(
                (count("by_follow") > 0).alias("by_follow"),
                count("phrases").alias("phrases"),
                F.min("least_phrase").alias("least_phrase"),
                zeroifnull(F.sum("boxes")).alias("boxes"),
            )
        )
        return posts.join(matches, "row").select("message.*", *matches.columns[1:])

    def _parse(self, messages: DataFrame) -> DataFrame:
        """Parse only the fields the watchlist needs, filter by language and assign row ids."""
        watchlist = self._watched
        required_fields = {
            field: column
            for table, field, column in (
                (watchlist.authors, "user_id", "user_id"),
                (watchlist.phrases, "text", word_set("text").alias("words")),
                (watchlist.boxes, "point", "point.*"),
            )
            if table is not None
        }
        posts = parse_posts(messages, "lang", *required_fields)
        if watchlist.languages:
            posts = posts.filter(col("lang").isin(list(watchlist.languages)))
        row_id = monotonically_increasing_id()
        message = struct(*messages.columns)
        return materialize(
            posts.select(
                row_id.alias("row"), message.alias("message"), *required_fields.values()
            )
        )

    def _index(self, posts: DataFrame) -> _Indexes:
        authors = self._watched.authors
        phrases = self._watched.phrases
        boxes = self._watched.boxes
        author_id = col("user_id").cast("bigint")
        return _Indexes(
            (
                None
                if authors is None
                else materialize(authors.select(author_id).distinct())
            ),
            None if phrases is None else index_phrases(phrases, posts),
            None if boxes is None else BoxIndex.of(boxes),
        )


def _find_matches(posts: DataFrame, indexes: _Indexes) -> DataFrame:
    """Return one record per author match, phrase match and box count, keyed by the post's ``row``."""
    matches = posts.sparkSession.createDataFrame(
        [], f"row bigint, {MATCH_SCHEMA}"
    ).limit(0)
    if indexes.authors is not None:
        author_matches = skew_join(posts, indexes.authors, ["user_id"], "left_semi")
        matches = matches.unionByName(
            author_matches.selectExpr("row", "true AS by_follow"), True
        )
    if indexes.phrases is not None:
        phrase_matches = look_up_phrases(posts.select("row", "words"), indexes.phrases)
        phrase_counts = phrase_matches.selectExpr(
            "row", "1 AS phrases", "phrase AS least_phrase"
        )
        matches = matches.unionByName(phrase_counts, True)
    if indexes.boxes is not None:
        box_matches = rows_in_boxes(posts.select("row", *POSITION), indexes.boxes)
        matches = matches.unionByName(box_matches.select("row", "boxes"), True)
    return matches
