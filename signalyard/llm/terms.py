"""Extract terms from texts and map them to vocabulary indices and counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signalyard.llm.batches import group_by_row, split_words
from signalyard.llm.block_max import Vectors

STEM_MARK = "*"
# Match the seed of Spark's xxhash64 so that a term hashes identically in Spark SQL and Python.
_HASH_SEED = 42
_NO_TERM = -1


@dataclass(frozen=True)
class Vocabulary:
    """A set of terms stored as sorted 64-bit ``hashes``, including those of the selected ``stems``."""

    hashes: np.ndarray
    stems: pa.Array
    stem_lengths: Sequence[int]

    def count(self, texts: pa.Array) -> tuple[Vectors, Vectors]:
        """Return per-text counts of known terms (by index) and out-of-vocabulary words (by hash)."""
        terms, rows, codes, counts = _count_terms(texts, self.stem_lengths, self.stems)
        term_bytes = terms.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, term_bytes, repeat(_HASH_SEED)), np.uint64
        )
        hashes = hashes.view(np.int64)
        order = np.argsort(hashes)
        vocab_indices = np.zeros(len(hashes), np.int64)
        vocab_indices[order] = np.searchsorted(self.hashes, hashes[order])
        is_known = vocab_indices < len(self.hashes)
        is_known[is_known] = self.hashes[vocab_indices[is_known]] == hashes[is_known]

        def build_vectors(mask: np.ndarray, term_ids: np.ndarray) -> Vectors:
            offsets = np.searchsorted(rows[mask], np.arange(len(texts) + 1))
            return Vectors(offsets, term_ids[codes[mask]], counts[mask])

        return build_vectors(is_known[codes], vocab_indices), build_vectors(
            ~is_known[codes], hashes
        )


def distinct_terms(stem_lengths: Sequence[int], texts: pa.Array) -> list[pa.Array]:
    """Return the distinct lower-cased words and stems of each text."""
    terms, rows, codes, _ = _count_terms(texts, stem_lengths)
    return [group_by_row(terms.take(codes), rows, len(texts))]


def _count_terms(
    texts: pa.Array, stem_lengths: Sequence[int], allowed_stems: pa.Array | None = None
) -> tuple:
    """Return the distinct terms, plus row indices, term codes and counts sorted by row and code."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    words, word_rows = split_words(normalized)
    encoded = words.dictionary_encode()
    word_codes = encoded.indices.to_numpy().astype(np.int64)
    stems = [
        _extract_stems(encoded.dictionary, length, allowed_stems)
        for length in stem_lengths
    ]
    stems = pa.concat_arrays([encoded.dictionary[:0], *stems]).dictionary_encode()
    stem_codes = stems.indices.fill_null(_NO_TERM).to_numpy()
    occurrences = [word_rows << 32 | word_codes]
    for codes in stem_codes.reshape(len(stem_lengths), len(encoded.dictionary)):
        stemmed = np.flatnonzero((codes != _NO_TERM).take(word_codes))
        occurrences.append(
            word_rows[stemmed] << 32
            | len(encoded.dictionary) + codes[word_codes[stemmed]]
        )
    pairs, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    terms = pa.concat_arrays([encoded.dictionary, stems.dictionary])
    return terms, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_stems(
    words: pa.Array, length: int, allowed_stems: pa.Array | None
) -> pa.Array:
    """Return each word's ``length``-letter prefix plus ``STEM_MARK``, or null if too short or not allowed."""
    prefixes = pc.utf8_slice_codeunits(words, 0, length)
    is_valid = pc.equal(pc.utf8_length(prefixes), length)
    if allowed_stems is not None:
        is_valid = pc.and_(
            is_valid, pc.is_in(prefixes, pc.utf8_rtrim(allowed_stems, STEM_MARK))
        )
    return pc.utf8_rpad(pc.if_else(is_valid, prefixes, None), length + 1, STEM_MARK)
