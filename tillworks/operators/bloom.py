"""Pre-filter one side of a join before the shuffle, using a Bloom filter of the other side's join keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillworks.operators.sizing import broadcast_limit

BITS_PER_KEY = 3
# One 64-bit filter word plus its index.
BYTES_PER_WORD = 16


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of `df` whose `key` is in `keys_df`, plus some false positives.

    The filter is a table of 64-bit words, capped at the broadcast limit regardless of key count. At one key per
    byte of that limit the false positive rate is about 1/6; with many more keys it approaches 1.
    """
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % max(
        1, broadcast_limit(df.sparkSession) // BYTES_PER_WORD
    )
    bit_positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    single_bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
    filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(filter_df), might_contain, "left_semi")
