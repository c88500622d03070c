"""Quality filtering: remove boilerplate lines repeated across a host's documents, and reject
documents with too little content left.

Each text is scanned once to build a profile of counts and line hashes. All aggregations and joins
run on these profiles.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from signalyard.llm.batches import (
    apply_arrow_kernel,
    group_by_row,
    split_words,
    sanitize_text,
)
from signalyard.llm.corpus import document_key, join_decisions
from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_IGNORED_IN_LINES = (string.punctuation + string.whitespace).encode()
_ZERO_RUN_PATTERN = re.compile(b"00+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate for a host if it appears in more than ``line_documents`` of the host's
    distinct documents and in more than ``line_share`` of them. A document must have at least
    ``min_words`` words both before and after boilerplate removal. At most ``removed_percent`` of its
    words may be removed, and at most ``repeat_percent`` may fall in repeated five-word windows.
    """

    line_documents: int = 5
    line_share: float = 0.001
    min_words: int = 10
    removed_percent: int = 70
    repeat_percent: int = 20


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Compute quality metrics and flags for each row of ``docs`` (``doc_id``, ``text``, ``host``).

    Returns ``doc_id``, the ``METRIC_COLUMNS`` of the original text, ``base_failed`` (too short or too
    repetitive), ``kept``, ``n_removed_words`` and ``removed_lines`` (zero-based boilerplate line
    numbers). Line comparison ignores case, whitespace and ASCII punctuation (except in
    punctuation-only lines), and treats all numbers as equal. Documents are distinct if their sets of
    normalised lines differ. A mirrored page therefore does not become boilerplate, even with
    different counters or dates, and is left to deduplication, which keeps one copy.

    Null text is treated as empty and fails. Null hosts are grouped as one host, and null ids are
    treated like any other id. Duplicate rows get the same result. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    return _evaluate_rules(docs, thresholds, host).select("key.doc_id", "*").drop("key")


def clean_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with boilerplate lines removed from ``text``.

    All other columns pass through unchanged, regardless of their names.
    """
    kept = (
        _evaluate_rules(docs, thresholds, host)
        .filter("kept")
        .select("key", "removed_lines")
        .distinct()
    )
    joined = join_decisions(docs, document_key(host), materialize(kept))
    lines = col("lines")
    removed_indices = col("removed_lines")
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    cleaned_text = array_join(transform(kept_indices, lambda index: lines[index]), "\n")
    with_lines = joined.withColumn("lines", split("row.text", "\n"))
    return with_lines.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _evaluate_rules(
    docs: DataFrame, thresholds: QualityThresholds, host: str
) -> DataFrame:
    texts = docs.select(
        document_key(host), xxhash64(host).alias("host"), sanitize_text()
    )
    fields = [f"{name} bigint" for name in METRIC_COLUMNS]
    fields.append("lines array<struct<number int, hash bigint, words bigint>>")
    profiles = materialize(
        apply_arrow_kernel(texts, "text", _profile_texts, ", ".join(fields))
    )

    lines = profiles.select("key", "host", inline("lines"))
    removed_lines = (
        skew_join(
            lines,
            _find_boilerplate_lines(profiles, thresholds),
            ["host", "hash"],
            "left_semi",
        )
        .groupBy("key")
        .agg(sort_array(collect_set(struct("number", "words"))).alias("removed"))
    )
    n_words = col("n_words")
    n_removed = zeroifnull(
        aggregate("removed.words", lit(0).cast("bigint"), lambda acc, x: acc + x)
    )
    too_repetitive = 100 * col("n_repeat_words") > thresholds.repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    too_much_removed = (n_words - n_removed < thresholds.min_words) | (
        100 * n_removed > thresholds.removed_percent * n_words
    )
    return skew_join(profiles, removed_lines, ["key"], "left").select(
        "key",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_much_removed).alias("kept"),
        n_removed.alias("n_removed_words"),
        coalesce("removed.number", array()).alias("removed_lines"),
    )


def _find_boilerplate_lines(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``(host, hash)`` for lines that exceed both document frequency thresholds."""
    hashes = sort_array(array_distinct("lines.hash"))
    frequent_lines = (
        profiles.select("host", hashes.alias("hashes"))
        .distinct()
        .select("host", explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
        .filter(col("count") > thresholds.line_documents)
    )
    host_counts = profiles.groupBy("host").agg(
        count_distinct(xxhash64(hashes)).alias("documents")
    )
    exceeds_share = col("count") > thresholds.line_share * col("documents")
    boilerplate = skew_join(frequent_lines, host_counts, ["host"]).filter(exceeds_share)
    return materialize(boilerplate.select("host", "hash"))


def _profile_texts(texts: pa.Array) -> list:
    """Compute each text's ``METRIC_COLUMNS`` and each non-blank line's number, hash and word count."""
    lines_by_text = pc.split_pattern(texts, "\n")
    all_lines = lines_by_text.flatten()
    line_rows = pc.list_parent_indices(lines_by_text).to_numpy()
    words, word_lines = split_words(all_lines)
    word_rows = line_rows[word_lines]
    words_per_line = np.bincount(word_lines, minlength=len(all_lines))
    nonblank_indices = np.flatnonzero(words_per_line)
    lines = all_lines.take(nonblank_indices)
    rows = line_rows[nonblank_indices]

    def sum_per_text(row_indices: np.ndarray, weights=None) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    lowered = pc.utf8_lower(lines).cast(pa.binary()).to_pylist()
    normalised = map(_normalise, lowered)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, normalised), np.uint64).view(
        np.int64
    )
    line_numbers = (nonblank_indices - lines_by_text.offsets.to_numpy()[rows]).astype(
        np.int32
    )
    line_profiles = pa.StructArray.from_arrays(
        [line_numbers, hashes, words_per_line[nonblank_indices]],
        ["number", "hash", "words"],
    )
    distinct_line_keys = np.unique(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    return [
        sum_per_text(word_rows),
        sum_per_text(word_rows, pc.utf8_length(words).to_numpy()),
        sum_per_text(
            rows, [len(line) - len(line.translate(None, SYMBOLS)) for line in lowered]
        ),
        sum_per_text(rows) - sum_per_text(distinct_line_keys >> 32),
        sum_per_text(word_rows[_in_repeated_window(words, word_rows)]),
        group_by_row(line_profiles, rows, len(texts)),
    ]


def _normalise(lowered: bytes) -> bytes:
    stripped = lowered.translate(_DIGITS_TO_ZERO, _IGNORED_IN_LINES)
    return (
        _ZERO_RUN_PATTERN.sub(b"0", stripped) if stripped else b"".join(lowered.split())
    )


def _in_repeated_window(words: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in the same text.

    Hashing narrows the search to a few candidate windows, which are then compared word by word.
    """
    word_ids = words.dictionary_encode().indices.to_numpy()
    offsets = np.arange(REPEAT_WINDOW)
    starts = np.flatnonzero(rows[: 1 - REPEAT_WINDOW] == rows[REPEAT_WINDOW - 1 :])
    hashes = rows[starts].astype(np.uint64)
    for offset in offsets:
        hashes = hashes * _HASH_MULTIPLIER + word_ids[starts + offset].astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    windows = starts[is_candidate.to_numpy(zero_copy_only=False), None] + offsets

    window_keys = np.vstack([word_ids[windows].T, rows[windows[:, 0]]])
    order = np.lexsort(window_keys)
    equals_next = np.flatnonzero(~np.diff(window_keys[:, order]).any(axis=0))
    is_repeated = np.zeros(len(words), bool)
    is_repeated[windows[order[equals_next]]] = is_repeated[
        windows[order[equals_next + 1]]
    ] = True
    return is_repeated
