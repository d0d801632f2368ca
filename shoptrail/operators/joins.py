"""Join a large table to a materialised table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import fits_broadcast, measure_skew, salted_join
from shoptrail.sources.scratch import scratch_table

# Bloom filter sizing. Each key sets three bits of one 64-bit word, and the word count is capped
# because the filter is broadcast. The false positive rate is 1% at KEYS_PER_WORD and nearly 50% at
# MAX_KEYS_PER_WORD.
SIEVE_WORDS = 1 << 21
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32


def join_stored(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    how: str,
    max_bloom_words: int = SIEVE_WORDS,
) -> DataFrame:
    """Perform an exact inner, left, left_semi or left_anti join with minimal shuffling of `rows`.

    `stored` is broadcast if its measured size is within the limit. Otherwise a Bloom filter of its
    keys is broadcast, and only the rows that pass it are shuffled, with hot keys salted. If there
    are too many keys for a Bloom filter, all rows are shuffled.

    Both sides are read more than once, so `stored` should be a scratch table. Unlike a checkpoint,
    its read parallelism depends on its size in bytes, not on the number of tasks that wrote it.
    """
    if fits_broadcast(stored):
        return rows.join(broadcast(stored), list(keys), how)
    count = stored.count()
    if count > max_bloom_words * MAX_KEYS_PER_WORD:
        return salted_join(rows, stored, measure_skew(rows, keys), how)
    candidates, unmatched = _sifted(
        rows, stored, keys, min(count // KEYS_PER_WORD + 1, max_bloom_words)
    )
    joined = salted_join(candidates, stored, measure_skew(candidates, keys), how)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def _sifted(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches by a Bloom filter of `stored`."""
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(dtypes[key]) for key in keys])
    word_index = pmod(key_hash, lit(words))
    mask = _bloom_mask(key_hash)
    bloom_filter = scratch_table(
        stored.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        ~may_match
    ).select(*rows.columns)


def _bloom_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask from three bit positions taken from the high bits of the hash.

    `shiftleft` uses only the low six bits of its shift distance.
    """
    first, second, third = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, offset).cast("int")
        )
        for offset in (46, 52, 58)
    )
    return first.bitwiseOR(second).bitwiseOR(third)
