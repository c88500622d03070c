"""Convert texts to sets of word shingles, stored as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signalyard.llm.batches import group_by_row, concat_ranges, split_words


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers that mixes all bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text without words produces none.
    """
    words, word_rows = split_words(pc.ascii_lower(texts))
    encoded_words = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded_words.dictionary.to_pylist()), np.uint64
    )
    # Zero-pad the end of each text so that a short text still fills one shingle.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * word_rows] = word_hashes[
        encoded_words.indices.to_numpy()
    ]

    word_counts = np.bincount(word_rows, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(
        np.cumsum(word_counts + width) - word_counts - width, shingle_counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes ^ padded[starts + offset])

    hashes = hashes.view(np.int64)
    shingle_rows = np.repeat(np.arange(len(texts)), shingle_counts)
    for text_hashes in np.split(hashes, np.cumsum(shingle_counts)[:-1]):
        text_hashes.sort()
    distinct_mask = np.ones(len(hashes), bool)
    distinct_mask[1:] = (hashes[1:] != hashes[:-1]) | (
        shingle_rows[1:] != shingle_rows[:-1]
    )
    return group_by_row(
        pa.array(hashes[distinct_mask]), shingle_rows[distinct_mask], len(texts)
    )
