"""Secret detection using fixed rules and credential formats learned from examples.

A single pass over the texts collects rule matches and candidates: runs of token characters that are
long enough for at least one format. A candidate, or a substring starting at a format's stem, is
reported if it is much more likely under that format than under a baseline model of ordinary text.
The number of formats grows with the corpus, so they stay in a DataFrame, and blocks of formats are
joined to blocks of candidates on a logarithmic length bucket.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    greatest,
    ifnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from signalyard.functions.text import case_when
from signalyard.llm.batches import (
    SLICE_BYTES,
    apply_arrow_kernel,
    slices,
    sanitize_text,
)
from signalyard.llm.grammars import ASCII_SIZE, FormatAutomaton
from signalyard.llm.spans import SPAN_FIELDS, SPANS_TYPE
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import top_rows
from signalyard.scratch import materialize, materialize_with_metrics

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "learned")

_SCAN_SCHEMA = f"ruled {SPANS_TYPE}, secrets array<string>, candidates array<struct<start int, value string>>"
_FITTED_FORMAT_SCHEMA = "stem binary, automaton binary"
_CANDIDATE_BLOCK_SCHEMA = (
    "length bigint, rows array<bigint>, starts array<int>, characters binary"
)
_HITS_SCHEMA = "row bigint, start int, end int, format string, bits double"
_FORMATS_PER_BLOCK = 64

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?({_TOKEN_CHAR_PATTERN}+)""",
    re.I | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_STANDALONE_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
# A token may be a whole run, the value in "name=value", or a segment of a path or dotted name.
_SUBTOKEN_PATTERNS = tuple(
    map(re.compile, (r"[^.].*[^.]", r"[^=.](?:[^=]*[^=.])?", r"[^=/.]+"))
)
# Separators that can end a token embedded in a longer identifier.
_SEPARATOR_PATTERN = re.compile(b"[_-]")

# Prior for ordinary words and identifiers: transition probabilities between character classes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_.=-",
)
_CLASS_TRANSITION_PROBS = (
    (0.85, 0.06, 0.03, 0.06),
    (0.45, 0.45, 0.04, 0.06),
    (0.06, 0.04, 0.75, 0.15),
    (0.50, 0.25, 0.20, 0.05),
)
_PRIOR_OBSERVATIONS = 10_000


@dataclass(frozen=True)
class SecretSettings:
    """Settings for learning and matching credential formats.

    Every format with at least ``min_examples`` distinct credentials is learned from a deterministic
    sample of at most ``max_examples``. To be reported, a candidate must be at least ``2 ** min_bits``
    times as likely under a format as under the baseline models.
    """

    min_bits: float = 16.0
    min_examples: int = 20
    max_examples: int = 200


def find_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    settings: SecretSettings = SecretSettings(),
) -> DataFrame:
    """Return ``(doc_id, spans, learned)`` for every row of ``docs`` (``doc_id``, ``text``).

    The rules match assignments of twelve or more characters to a name such as ``password`` (the span
    covers name and value), access key ids and long hexadecimal runs. Formats are learned from the
    labelled ``credentials`` (``format``, ``value``) and from the rule matches in ``docs``, so tokens
    seen in assignments help detect similar tokens that appear without a keyword. For each learned
    span, ``learned`` gives the log-likelihood ratio in bits and the highest-scoring format, with ties
    broken by format name. ``spans`` is sorted by start offset and then in ``KINDS`` order; use
    ``redact_documents`` to redact them.

    Null and empty texts have no spans, and texts are never truncated. Credentials with a null field
    or non-token characters are ignored, and duplicate credentials count once. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input produces empty output.
    """
    scan = partial(_scan_texts, _get_min_format_length(credentials, settings))
    scanned = apply_arrow_kernel(
        docs.select("doc_id", sanitize_text()), "text", scan, _SCAN_SCHEMA
    )
    scanned, metrics = materialize_with_metrics(
        scanned.withColumn("row", monotonically_increasing_id()),
        longest=F.max(
            array_max(transform("candidates.value", lambda value: F.length(value)))
        ),
    )
    labelled = _assign_formats(scanned.select(explode("secrets").alias("value")))
    if credentials is not None:
        labelled = labelled.unionByName(credentials.select("format", "value"))

    formats = _build_format_blocks(
        learn_formats(labelled, settings), metrics["longest"] or 1
    )
    learned_spans = _find_learned_spans(scanned, formats, settings.min_bits).hint(
        "merge"
    )
    scored = scanned.join(learned_spans, "row", "left").withColumn(
        "learned", ifnull("learned", array())
    )
    return scored.select("doc_id", _combine_spans().alias("spans"), "learned")


def learn_formats(credentials: DataFrame, settings: SecretSettings) -> DataFrame:
    """Fit each format on a bounded sample and return ``(format, shortest, longest, stem, automaton)``."""
    sampled = _sample_formats(credentials, settings)
    sample_struct = struct("examples", "shortest", "longest")
    return apply_arrow_kernel(
        sampled.withColumn("examples", sample_struct),
        "examples",
        _fit_automata,
        _FITTED_FORMAT_SCHEMA,
    )


def _sample_formats(credentials: DataFrame, settings: SecretSettings) -> DataFrame:
    """Sample ``examples`` for each format that has enough, with the min and max length of all its values."""
    is_valid = col("value").rlike(rf"\A{_TOKEN_CHAR_PATTERN}+\z")
    length = F.length("value")
    distinct_credentials = (
        credentials.select("format", "value").dropna().filter(is_valid).distinct()
    )
    length_bounds = distinct_credentials.groupBy("format").agg(
        F.min(length).alias("shortest"), F.max(length).alias("longest")
    )
    return (
        top_rows(
            distinct_credentials, [xxhash64("value")], settings.max_examples, ["format"]
        )
        .groupBy("format")
        .agg(collect_list("value").alias("examples"))
        .filter(F.size("examples") >= settings.min_examples)
        .join(length_bounds, "format")
    )


def _get_min_format_length(
    credentials: DataFrame | None, settings: SecretSettings
) -> int:
    """Return the minimum possible length of a format learned from rule matches or ``credentials``."""
    if credentials is None:
        return _MIN_ASSIGNED_LENGTH
    min_length = least(F.min("shortest"), lit(_MIN_ASSIGNED_LENGTH))
    return _sample_formats(credentials, settings).agg(min_length).first()[0]


def _fit_automata(samples: pa.Array) -> Iterator[tuple]:
    automata = (
        FormatAutomaton(
            sample["examples"], range(sample["shortest"], sample["longest"] + 1)
        )
        for sample in samples.to_pylist()
    )
    return zip(
        *((automaton.stem.encode(), automaton.to_bytes()) for automaton in automata),
        strict=True,
    )


def _assign_formats(secrets: DataFrame) -> DataFrame:
    """Return ``(format, value)`` for the credentials matched by the rules.

    A format is defined by a vendor prefix, an alphabet and a length. If lengths vary for a prefix and
    alphabet, the values are also pooled into one extra format so that rare lengths are not dropped.
    """
    value, length = col("value"), F.length("value")
    prefix = regexp_extract(value, r"\A(AKIA|(?:[A-Za-z]{2,6}[_-]){1,2})", 1)
    alphabets = {"hex": "0-9a-f", "HEX": "0-9A-F", "upper": "0-9A-Z", "lower": "0-9a-z"}
    cases = (
        (value.rlike(rf"\A[{char_class}]+\z"), name)
        for name, char_class in alphabets.items()
    )
    classified = secrets.withColumn(
        "kind", format_string("%s<%s", prefix, case_when(cases, "mixed"))
    )
    length_variation = classified.groupBy("kind").agg(
        (F.min(length) < F.max(length)).alias("varies")
    )
    pooled_name = when(col("varies"), format_string("%s>", "kind"))
    format_names = explode(array(format_string("%s:%d>", "kind", length), pooled_name))
    return materialize(
        skew_join(classified, length_variation, ["kind"]).select(
            format_names.alias("format"), "value"
        )
    )


def _ordinary_text(scanned: DataFrame) -> np.ndarray:
    """Build two baseline character bigram models of non-secret text, as log2 transition probabilities.

    The first is the fixed prior for words and identifiers. The second updates it with bigram counts
    from all candidates in the corpus that the rules did not match.
    """
    prior = np.full((ASCII_SIZE, ASCII_SIZE), 2.0**-30)
    for char_class, probs in zip(
        _CHARACTER_CLASSES, _CLASS_TRANSITION_PROBS, strict=True
    ):
        for next_class, prob in zip(_CHARACTER_CLASSES, probs, strict=True):
            prior[np.ix_(list(char_class.encode()), list(next_class.encode()))] = (
                prob / len(next_class)
            )
    bigram_counts = (
        scanned.select(
            explode(array_except("candidates.value", "secrets")).alias("value")
        )
        .select(explode(regexp_extract_all("value", lit("(?=(..))"))).alias("pair"))
        .groupBy("pair")
        .count()
    )
    counts = prior * _PRIOR_OBSERVATIONS
    for (first, second), count in bigram_counts.collect():
        counts[ord(first), ord(second)] += count
    return np.log2([prior, counts / counts.sum(axis=1, keepdims=True)])


def _combine_spans() -> Column:
    def to_sortable_span(span: Column, kind: Column) -> Column:
        rank = array_position(lit(list(KINDS)), kind).alias("rank")
        start, end = (span[name].alias(name) for name in ("start", "end"))
        return struct(start, rank, end, kind.alias("kind"))

    all_spans = concat(
        transform("ruled", lambda span: to_sortable_span(span, span["kind"])),
        transform("learned", lambda span: to_sortable_span(span, lit("learned"))),
    )
    return arrays_zip(
        *(sort_array(all_spans)[name].alias(name) for name in SPAN_FIELDS)
    )


def _scan_texts(shortest: int, texts: pa.Array) -> Iterator[tuple]:
    run_pattern = re.compile(f"{_TOKEN_CHAR_PATTERN}{{{shortest},}}")
    return zip(
        *(_scan_text(text, run_pattern, shortest) for text in texts.to_pylist()),
        strict=True,
    )


def _scan_text(
    text: str, run_pattern: re.Pattern, shortest: int
) -> tuple[list, list, list]:
    """Return the rule match spans, their secret values, and the candidates with their offsets."""
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(text) if "=" in text or ":" in text else ()
    )
    rule_matches = [
        ("assign", match, match[1])
        for match in assignments
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    ]
    candidates = set()
    for run in run_pattern.finditer(text):
        for kind, rule in _STANDALONE_SECRET_PATTERNS.items():
            rule_matches += (
                (kind, match, match[0]) for match in rule.finditer(text, *run.span())
            )
        subtokens = (
            match
            for pattern in _SUBTOKEN_PATTERNS
            for match in pattern.finditer(text, *run.span())
        )
        candidates.update(
            (match.start(), match[0])
            for match in subtokens
            if len(match[0]) >= shortest
        )
    spans = [(kind, *match.span()) for kind, match, _ in rule_matches]
    return spans, [secret for *_, secret in rule_matches], sorted(candidates)


def _find_learned_spans(
    scanned: DataFrame, formats: DataFrame, min_bits: float
) -> DataFrame:
    """Return ``(row, learned)`` with the highest-scoring format for each span, breaking ties by name."""
    candidates = scanned.select("row", "candidates").mapInArrow(
        _build_candidate_blocks, _CANDIDATE_BLOCK_SCHEMA
    )
    score = partial(_score_candidates, _ordinary_text(scanned), min_bits)
    bucketed = candidates.withColumn("magnitude", _length_bucket(col("length")))
    hits = skew_join(bucketed, formats, ["magnitude"]).mapInArrow(score, _HITS_SCHEMA)
    best_hits = hits.groupBy("row", "start", "end").agg(
        min_by("format", struct(-col("bits"), "format")).alias("format"),
        F.max("bits").alias("bits"),
    )
    spans = sort_array(collect_list(struct("start", "end", "format", "bits")))
    return best_hits.groupBy("row").agg(spans.alias("learned"))


def _length_bucket(length: Column) -> Column:
    return F.length(F.bin(length))


def _build_format_blocks(formats: DataFrame, max_candidate_length: int) -> DataFrame:
    """Return ``(magnitude, formats)``: the formats that can match each length bucket, split into blocks."""
    formats, metrics = materialize_with_metrics(formats, formats=F.count("*"))
    # A format with a stem can also match inside any longer candidate.
    max_length = greatest("longest", when(F.length("stem") > 0, max_candidate_length))
    length_buckets = explode(
        sequence(_length_bucket(col("shortest")), _length_bucket(max_length))
    )
    block_id = pmod(xxhash64("format"), metrics["formats"] // _FORMATS_PER_BLOCK + 1)
    return materialize(
        formats.select(
            length_buckets.alias("magnitude"),
            block_id.alias("block"),
            struct("*").alias("fitted"),
        )
        .groupBy("magnitude", "block")
        .agg(collect_list("fitted").alias("formats"))
        .drop("block")
    )


def _build_candidate_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group the candidates in each batch slice by length, yielding one row per length."""
    for batch in slices(batches, SLICE_BYTES):
        starts, values = batch["candidates"].flatten().flatten()
        row_ids = batch["row"].take(pc.list_parent_indices(batch["candidates"]))
        lengths = pc.binary_length(values).to_numpy()
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            yield pa.record_batch(
                {
                    "length": [length],
                    "rows": [row_ids.take(indices).to_numpy()],
                    "starts": [starts.take(indices).to_numpy()],
                    "characters": ["".join(values.take(indices).to_pylist()).encode()],
                }
            )


def _score_candidates(
    ordinary: np.ndarray, min_bits: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every span and format pair that scores at least ``min_bits`` above both baseline models."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        length = block["length"].as_py()
        characters = block["characters"].as_py()
        row_ids, starts = (block[name].values.to_numpy() for name in ("rows", "starts"))
        char_codes = np.frombuffer(characters, np.uint8)
        for fitted_format in block["formats"].as_py():
            for size, block_offsets in _find_candidate_offsets(
                fitted_format, characters, length
            ).items():
                tokens = np.lib.stride_tricks.sliding_window_view(char_codes, size)[
                    block_offsets
                ]
                log_likelihoods = FormatAutomaton.from_bytes(
                    fitted_format["automaton"]
                ).log_likelihood(tokens)
                valid_indices = np.flatnonzero(np.isfinite(log_likelihoods))
                bits = log_likelihoods[valid_indices] - _compute_baseline_bits(
                    ordinary, tokens[valid_indices]
                )
                candidate_indices, offsets = np.divmod(
                    block_offsets[valid_indices][bits >= min_bits], length
                )
                if len(candidate_indices):
                    span_starts = (starts[candidate_indices] + offsets).astype(np.int32)
                    format_names = pa.repeat(fitted_format["format"], len(span_starts))
                    yield pa.record_batch(
                        [
                            row_ids[candidate_indices],
                            span_starts,
                            span_starts + size,
                            format_names,
                            bits[bits >= min_bits],
                        ],
                        ["row", "start", "end", "format", "bits"],
                    )


def _find_candidate_offsets(
    fitted_format: dict, characters: bytes, length: int
) -> dict[int, np.ndarray]:
    """Map each token size to the offsets where a format may start in a block of candidates of ``length``.

    Each occurrence of the format's stem yields the shortest and longest tokens within its length bounds.
    """
    min_length = fitted_format["shortest"]
    max_length = fitted_format["longest"]
    offsets_by_size = defaultdict(list)
    if not fitted_format["stem"]:
        in_range = min_length <= length <= max_length
        return {length: np.arange(0, len(characters), length)} if in_range else {}
    offset = -1
    while (
        length >= min_length
        and (offset := characters.find(fitted_format["stem"], offset + 1)) >= 0
    ):
        remaining = length - offset % length
        separators = _SEPARATOR_PATTERN.finditer(
            characters, offset + min_length, offset + min(remaining, max_length + 1)
        )
        sizes = [match.start() - offset for match in separators] + [remaining] * (
            min_length <= remaining <= max_length
        )
        for size in {*sizes[:1], *sizes[-1:]}:
            offsets_by_size[size].append(offset)
    return {size: np.array(offsets) for size, offsets in offsets_by_size.items()}


def _compute_baseline_bits(ordinary: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return each token's log2-likelihood under the baseline model that scores it highest."""
    bits = ordinary[:, tokens[:, :-1], tokens[:, 1:]].sum(axis=2).max(axis=0)
    # Include the cost of the first character and the end of the token, as the automata do.
    return bits - np.log2(len("".join(_CHARACTER_CLASSES)) * tokens.shape[1] * np.e)
