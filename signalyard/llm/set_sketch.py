"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Every element has an exponentially distributed value for each register. A register stores the
truncated negative logarithm of the minimum value in 16 bits. The sketch of a union is therefore the
register-wise maximum, and the fraction of equal registers approximates the Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from signalyard.llm.batches import list_lengths
from signalyard.llm.shingles import mix64

REGISTER_DTYPE = np.dtype("<u2")
# With this base and rate, 16 bits cover cardinalities from 1 to 10 ** 18.
BASE, RATE = 1.001, 20.0
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_MAX_DRAWS_PER_BATCH = 64
_BISECTION_STEPS = 16
_EPSILON = 1e-12


@dataclass(frozen=True)
class SetSketch:
    """A sketch with ``bands`` LSH bands of ``band_registers`` registers each.

    With the defaults, the probability that two sets share no band is one in eight million at
    similarity 0.8, and one in 3 * 10 ** 15 at similarity 0.9.
    """

    bands: int = 40
    band_registers: int = 5

    @property
    def size(self) -> int:
        return self.bands * self.band_registers

    def registers(self, sets: pa.ListArray) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes; an empty set gives all zeros.

        Each element's values are drawn in ascending order using exponential spacings and assigned to
        random registers. An element stops drawing once its values reach the largest register minimum
        of its set, which takes about one draw in a large set.
        """
        seeds = sets.flatten().to_numpy().view(np.uint64)
        set_indices = np.repeat(np.arange(len(sets)), list_lengths(sets))
        minima = np.full((len(sets), self.size), np.inf)
        last_values = np.zeros(len(seeds))
        num_drawn = 0
        while len(seeds):
            batch_size = min(max(num_drawn // 2, 1), _MAX_DRAWS_PER_BATCH)
            steps = np.arange(
                num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64
            )
            draws = mix64(seeds + (steps * _STREAM_STEP)[:, None])
            uniform = ((draws >> 32).view(np.int64) + 0.5) / 2**32
            register_indices = (draws & 0xFFFFFFFF).view(np.int64) * self.size >> 32
            values = last_values - np.cumsum(np.log(uniform), axis=0)
            np.minimum.at(
                minima.ravel(),
                (set_indices * self.size + register_indices).ravel(),
                values.ravel(),
            )
            active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
            seeds = seeds[active]
            set_indices = set_indices[active]
            last_values = values[-1, active]
            num_drawn = num_drawn + batch_size
        levels = np.floor(1 - np.log(minima / (self.size * RATE)) / math.log(BASE))
        return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    def band_hashes(self, registers: Column) -> Column:
        """Return an array with one hash per band, given a binary column of sketch registers."""
        band_bytes = self.band_registers * REGISTER_DTYPE.itemsize
        bands = (
            substring(registers, 1 + index * band_bytes, band_bytes)
            for index in range(self.bands)
        )
        return array(*(xxhash64(lit(index), band) for index, band in enumerate(bands)))


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches with known set cardinalities.

    The probability that a register is greater than, less than or equal to its counterpart depends on
    the similarity and the cardinalities. This is more informative than counting equal registers alone.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray):
        """``left`` and ``right`` have one row of registers per pair; ``sizes`` has one column per pair."""
        self._leads = np.array([(left > right).sum(axis=1), (left < right).sum(axis=1)])
        self._equal = left.shape[1] - self._leads.sum(axis=0)
        self._shares = sizes / sizes.sum(axis=0)
        self._ceiling = sizes.min(axis=0) / sizes.max(axis=0)

    def similarity(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection, as the log-likelihood is concave."""
        low = np.zeros(len(self._equal))
        width = self._ceiling
        for _ in range(_BISECTION_STEPS):
            width = width / 2
            is_increasing = self.log_likelihood(
                low + 1.001 * width
            ) > self.log_likelihood(low + width)
            low = low + is_increasing * width
        return low + width / 2

    def may_reach(self, threshold: float, alpha: float) -> np.ndarray:
        """Test whether each pair's similarity may reach ``threshold``, with a false negative rate below ``alpha``."""
        estimate = self.similarity()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        is_plausible = (estimate >= threshold) | (
            log_likelihood_ratio <= -math.log(alpha)
        )
        return is_plausible & (self._ceiling >= threshold - _EPSILON)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = (self._shares - self._shares[::-1] * similarity).clip(
            _EPSILON
        )
        prob_greater = -np.log1p(-exclusive_fractions * (BASE - 1) / BASE) / math.log(
            BASE
        )
        prob_equal = (1 - prob_greater.sum(axis=0)).clip(_EPSILON)
        return (self._leads * np.log(prob_greater)).sum(axis=0) + self._equal * np.log(
            prob_equal
        )
