"""Hamming-distance similarity join on fingerprints, using the anchor points of a covering code.

Every fingerprint lies within the covering radius of one anchor, its home anchor. Any fingerprint at
most ``d`` bits from it therefore lies within the radius plus ``d`` of that anchor, so the anchor can
serve as the join key (Afrati et al., "Fuzzy joins using MapReduce", 2012).
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add, xor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from signalyard.operators.joins import skew_join

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
# Bounds the broadcast table of bit-flip masks: 41,728 rows at distance 2, and 637,393 at 3.
MAX_DISTANCE = 3


@dataclass(frozen=True)
class HammingCode:
    """A perfect code of radius 1 with ``2 ** check_bits - 1`` bits; its codewords are the anchors."""

    check_bits: int

    @classmethod
    def for_count(cls, num_fingerprints: int) -> "HammingCode":
        """Return the 31-bit code, or the 63-bit code if fingerprints outnumber the 31-bit anchors.

        Both find the same pairs. The longer code has four times the replication factor, but keeps
        the number of comparisons per fingerprint constant as the input grows.
        """
        short_code = cls(5)
        return (
            short_code
            if num_fingerprints <= 2 ** (short_code.length - short_code.check_bits)
            else cls(6)
        )

    @property
    def length(self) -> int:
        return 2**self.check_bits - 1

    def fold(self, fingerprint: Column) -> Column:
        """XOR-fold a fingerprint to the code's length. This never increases Hamming distance."""
        offsets = range(0, FINGERPRINT_BITS, self.length)
        chunks = (shiftrightunsigned(fingerprint, offset) for offset in offsets)
        return reduce(lambda acc, x: acc.bitwiseXOR(x), chunks).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, word: Column) -> Column:
        """Return the XOR of the 1-based positions of a word's set bits, which is 0 for an anchor."""

        def compute_parity(check_bit: int) -> Column:
            mask = sum(
                1 << bit for bit in range(self.length) if (bit + 1) >> check_bit & 1
            )
            return shiftleft(bit_count(word.bitwiseAND(mask)) % 2, check_bit)

        return reduce(add, map(compute_parity, range(self.check_bits)))

    def home(self, word: Column, syndrome: Column) -> Column:
        """Return a word's nearest anchor. A nonzero syndrome is the position of the bit to flip."""
        flip_mask = call_function("shiftleft", lit(1).cast("bigint"), syndrome - 1)
        return when(syndrome == 0, word).otherwise(word.bitwiseXOR(flip_mask))

    def moves(self, max_flips: int) -> list[tuple[int, int]]:
        """List ``(syndrome, flips)`` for every word-to-anchor mask with up to ``max_flips`` set bits."""
        return [
            (
                reduce(xor, positions, 0),
                sum(1 << position - 1 for position in positions),
            )
            for num_flips in range(max_flips + 1)
            for positions in combinations(range(1, self.length + 1), num_flips)
        ]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Return each pair ``(a, b)`` of ``fingerprint`` values within ``max_distance`` bits exactly once.

    The values must be distinct, so that duplicate texts do not skew any anchor and the matches per
    fingerprint are bounded by the number of ways to flip that many bits.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
    word, syndrome = col("word"), col("syndrome")
    with_anchors = (
        fingerprints.select("fingerprint", code.fold(col("fingerprint")).alias("word"))
        .withColumn("syndrome", code.syndrome(word))
        .withColumn("home", code.home(word, syndrome))
    )
    flip_masks = fingerprints.sparkSession.createDataFrame(
        code.moves(COVERING_RADIUS + max_distance), "syndrome int, flips bigint"
    )
    probe_side = with_anchors.join(broadcast(flip_masks), "syndrome").selectExpr(
        "word ^ flips AS anchor", "home", "fingerprint AS a"
    )
    # A pair would match at both home anchors; keep only the higher one to avoid duplicates.
    probe_side = probe_side.filter("anchor >= home").selectExpr(
        "anchor", "a", "anchor = home AS at_home"
    )
    build_side = with_anchors.selectExpr("home AS anchor", "fingerprint AS b").hint(
        "shuffle_hash"
    )
    return (
        skew_join(probe_side, build_side, ["anchor"])
        .filter(f"bit_count(a ^ b) <= {max_distance} AND (a < b OR NOT at_home)")
        .select("a", "b")
    )
