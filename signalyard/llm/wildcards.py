"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern is assigned a range of bits: one for its start state and one per character to match.
The bits are packed into 64-bit words, so a few operations per word advance all patterns by one byte
(Navarro and Raffinot, "Flexible pattern matching in strings", 2002).
"""

import re
from collections.abc import Sequence

import numpy as np

_GLOB_TOKEN = re.compile(rb"\\.|\*+|\[[^\]]+\]|.", re.DOTALL)
_BYTES = np.arange(256)
_EMPTY_BYTE_MASK = np.zeros(256, bool)
_UTF8_CONTINUATION_MASK = (_BYTES & 0xC0) == 0x80
_WORD_BITS = 64
_STATE_WORDS_PER_BATCH = 1 << 18


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[\\*?\[]", r"\\\g<0>", text)


class WildcardAutomaton:
    """Matches a list of glob patterns against entire texts.

    ``*`` matches any sequence of characters except ``/``, ``**`` any sequence, ``?`` any single
    character, and ``[a-z_]`` one of the listed ASCII characters. A backslash escapes the next
    character.
    """

    def __init__(self, globs: Sequence[str]):
        states = [_compile_states(glob) for glob in globs]
        offsets = np.cumsum([0, *map(len, states)])
        num_bits = (offsets[-1] // _WORD_BITS + 1) * _WORD_BITS
        enter, stay = np.zeros((2, 256, num_bits), bool)
        for bit, state in enumerate(
            state for glob_states in states for state in glob_states
        ):
            enter[:, bit], stay[:, bit] = state
        self._enter = _pack_bits(enter)
        self._stay = _pack_bits(stay)
        self._initial = _pack_bits(np.isin(np.arange(num_bits), offsets[:-1]))
        self._final = _pack_bits(np.isin(np.arange(num_bits), offsets[1:] - 1))
        self._ends = offsets[1:]

    def first_match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching glob for each UTF-8 text, or -1 if none matches."""
        lengths = np.array([len(text) for text in texts], np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths)
        matches = np.full(len(texts), -1)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._initial))
        for batch in np.split(longest_first, range(batch_size, len(texts), batch_size)):
            matches[batch] = self._lowest_glob(
                self._run(data, starts[batch], lengths[batch])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the accepting state bits for each text. ``lengths`` must be sorted descending."""
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, count in enumerate(active_counts):
            current = states[:count]
            byte = data[starts[:count] + step]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> _WORD_BITS - 1
            current[:] = shifted & self._enter[byte] | current & self._stay[byte]
        return states & self._final

    def _lowest_glob(self, accepted: np.ndarray) -> np.ndarray:
        word_indices = (accepted != 0).argmax(axis=1)
        words = accepted[np.arange(len(accepted)), word_indices]
        bit_indices = word_indices * _WORD_BITS + np.bitwise_count(~words & words - 1)
        return np.where(
            words != 0, np.searchsorted(self._ends, bit_indices, "right"), -1
        )


def _compile_states(glob: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the byte masks of the incoming transition and the self-loop of each glob state."""
    states = [(_EMPTY_BYTE_MASK, _EMPTY_BYTE_MASK)]
    for token in _GLOB_TOKEN.findall(glob.encode()):
        if token.startswith(b"*"):
            states[-1] = states[-1][0], (_BYTES != ord("/")) | (token != b"*")
        elif token == b"?":
            states.append((~_UTF8_CONTINUATION_MASK, _UTF8_CONTINUATION_MASK))
        elif len(token) > 2:
            class_mask = _EMPTY_BYTE_MASK.copy()
            for char_range in re.findall(rb".-.|.", token[1:-1], re.DOTALL):
                class_mask[char_range[0] : char_range[-1] + 1] = True
            states.append((class_mask, _EMPTY_BYTE_MASK))
        else:
            states.append((_BYTES == token[-1], _EMPTY_BYTE_MASK))
    return states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")
