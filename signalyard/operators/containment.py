"""Set containment join between the words of texts and phrases, for tables of any size.

A text that contains every word of a phrase must contain its rarest word. Each phrase therefore uses
its word with the lowest document frequency as the key of an equi-join. In that join a text is
represented by a 64-bit signature of its words, so rows stay small and few false positives are shuffled
(Helmer and Moerkotte, "Evaluation of main memory join algorithms for joins with set comparison join
predicates", 1997).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    call_function,
    col,
    count,
    count_if,
    explode,
    forall,
    lit,
    struct,
)

from signalyard.functions.text import WORD_PATTERN, tokens
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize


def word_set(text_col: str) -> Column:
    """Return the distinct lowercased words in ``text_col``."""
    return array_distinct(tokens(col(text_col), WORD_PATTERN))


def match_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``(row, phrase)`` for each text and each phrase whose words all occur in it.

    ``texts`` must have a unique ``row`` and a ``words`` column built with ``word_set``. Phrases are
    deduplicated, and a ``phrase`` without words matches nothing.
    """
    return look_up_phrases(texts, key_phrases_by_rarest_word(texts, phrases))


def look_up_phrases(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Like ``match_phrases``, but use an index from ``index_phrases``, built from any texts."""
    with_signature = texts.select("row", _signature("words").alias("offered"), "words")
    probes = with_signature.select("row", "offered", explode("words").alias("word"))
    candidates = skew_join(probes, index, ["word"]).filter("needed & ~offered = 0")
    has_all_words = forall("phrase_words", lambda word: array_contains("words", word))
    return (
        skew_join(candidates, texts, ["row"])
        .filter(has_all_words)
        .select("row", "phrase")
    )


def key_phrases_by_rarest_word(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Key each phrase by its rarest ``word`` in ``texts``, dropping it if no text has that word."""
    return index_phrases(phrases, texts).filter("in_texts > 0")


def index_phrases(phrases: DataFrame, sample_texts: DataFrame) -> DataFrame:
    """Materialize an index that keys each phrase by its rarest ``word`` in ``sample_texts``.

    Ties, such as with a small or empty sample, go to the word that occurs in the fewest phrases.
    """
    phrase_words = materialize(
        phrases.select("phrase", word_set("phrase").alias("phrase_words"))
    ).withColumn("word", explode("phrase_words"))
    text_words = sample_texts.select(
        explode("words").alias("word"), lit(True).alias("is_text")
    )
    frequencies = (
        text_words.union(phrase_words.select("word", lit(False)))
        .groupBy("word")
        .agg(count_if("is_text").alias("in_texts"), count("*").alias("in_all"))
    )
    rarest = F.min(struct("in_texts", "in_all", "word", "phrase_words")).alias("rarest")
    return materialize(
        skew_join(phrase_words, frequencies, ["word"])
        .groupBy("phrase")
        .agg(rarest)
        .select("rarest.word", "rarest.in_texts", "phrase", "rarest.phrase_words")
        .withColumn("needed", _signature("phrase_words"))
    )


def _signature(words_col: str) -> Column:
    def set_word_bit(acc: Column, word: Column) -> Column:
        return acc.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(word))
        )

    return aggregate(words_col, lit(0).cast("bigint"), set_word_bit)
