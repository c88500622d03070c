"""Text encoding with the ``tokenizers`` library, caching the token ids of each distinct word."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_PROBE_TEXT = "It's 12.5 Degrees,  isn't it...\n\tCafé déjà-vu, e.g. ÉTÉ. (x,y)  "


class TextEncoder:
    """Encodes whole texts without adding special tokens. Works with any tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` much faster by caching up to ``max_words`` words.

    The tokenizer must lowercase, drop whitespace, and split periods and commas from letters.
    It is checked against a probe text and rejected if the ids differ.
    """

    def __init__(self, definition: str, max_words: int = 1_000_000):
        super().__init__(definition)
        self._ids_of = _WordIdCache(self._tokenizer, max_words)
        if self.encode(pa.array([_PROBE_TEXT])) != super().encode(
            pa.array([_PROBE_TEXT])
        ):
            raise ValueError("this tokenizer does not encode word by word")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        packed = list(
            map(
                self._ids_of.__getitem__,
                words.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        offsets = (
            np.append(0, np.fromiter(map(len, packed), np.int64).cumsum())
            // _WordIdCache.ID_BYTES
        )
        dictionary_ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        token_ids = dictionary_ids.take(words.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_lists.offsets), token_ids.values
        )


class _WordIdCache(dict):
    """Caches packed token ids by word. Frequent words appear early, so inserts stop once it is full."""

    ID_BYTES = array("i").itemsize

    def __init__(self, tokenizer: Tokenizer, max_words: int):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._max_words = max_words

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if stem != word and stem[-1:].isascii() and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        if not (word.isascii() and word.isalpha()):
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        elif word.islower():
            # Lowercase ASCII words can skip normalization and pre-tokenization, which dominate the cost.
            ids = [token.id for token in self._model.tokenize(word)]
        else:
            return self[word.lower()]
        packed = array("i", ids).tobytes()
        if len(self) < self._max_words:
            self[word] = packed
        return packed
