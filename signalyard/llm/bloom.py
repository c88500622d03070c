"""A Bloom filter stored as a broadcast table, to pre-filter the large side of a join before the shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter has at most 2 ** 21 64-bit words, and each key sets four bits in one word. The false
# positive rate is 1 in 30,000 with a million keys, and 1 in 120 with ten million.
_WORD_INDEX_BITS = 21
_BITS_PER_KEY = 4


def apply_bloom_filter(df: DataFrame, wanted: DataFrame, hash_column: str) -> DataFrame:
    """Keep the rows whose 64-bit hash in ``hash_column`` is in ``wanted``, plus a few false positives.

    The broadcast size is bounded regardless of the size of ``wanted``.
    """
    key = col(hash_column)

    def bit_mask(hash_index: int) -> Column:
        bit_position = shiftright(key, 6 * hash_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    word_index = shiftrightunsigned(key, 64 - _WORD_INDEX_BITS)
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), map(bit_mask, range(_BITS_PER_KEY)))
    filter_words = wanted.groupBy(word_index.alias("_number")).agg(
        bit_or(key_mask).alias("_word")
    )
    might_contain = (word_index == col("_number")) & (
        col("_word").bitwiseAND(key_mask) == key_mask
    )
    return df.join(broadcast(filter_words), might_contain, "left_semi")
