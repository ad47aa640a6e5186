"""A Bloom filter over digests, used to prefilter a large table before a shuffle join.

All bits for a key are stored in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). The filter is therefore a plain table of words, built with an aggregation
and probed with a broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.operators.joins import BROADCAST_BYTES

# Each filter row takes 16 bytes: a 64-bit word and its index.
MAX_WORDS = BROADCAST_BYTES // 16
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame,
    keys: DataFrame,
    column: str,
    max_words: int = MAX_WORDS,
    key_count: int | None = None,
) -> DataFrame:
    """Keep rows of `df` whose `column` occurs in `keys`, with a false positive rate of about 0.5%.

    The filter size is capped at `max_words`. Exceeding its capacity raises the false positive rate
    but never causes false negatives. Pass `key_count`, if known, to avoid an extra scan of `keys`.
    """
    key_count = keys.count() if key_count is None else key_count
    num_words = min(max_words, key_count // _KEYS_PER_WORD + 1)
    word_index = F.pmod(F.xxhash64(column), F.lit(num_words)).alias("_word")
    mask = _bit_mask(column)
    bloom = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom), "_word")
    return probed.filter(F.col("_bits").bitwiseAND(mask) == mask).select(df.columns)


def _bit_mask(column: str) -> Column:
    key_hash = F.xxhash64(F.lit("bits"), column)
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
