"""Filter out non-matching rows before a shuffle when there are too many join keys to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, expr, get

from smeltery.operators.ranges import key_range_predicate
from smeltery.operators.sizing import fits_broadcast
from smeltery.storage.scratch import materialize

# 8 MB. Beyond about ten million keys the false positive rate rises, but there are never false negatives.
MAX_WORDS = 2**20

_MIN_WORDS = 2**10
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def bloom_filter_predicate(batch: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate that matches every row whose `key` is in `batch`, with few false positives.

    The key must have the same type on both sides. The predicate is never null and gives the same result for equal
    keys. Each key sets a few bits in a single 64-bit word.
    """
    n_words = min(max(batch.count() // _KEYS_PER_WORD, _MIN_WORDS), MAX_WORDS)
    key_hash = f"xxhash64({key})"
    word_index = expr(
        f"int(pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {n_words}))"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    zero_words = batch.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(batch.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = materialize(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS words")
    )
    return bitwise_not(get(bitset.scalar(), word_index)).bitwiseAND(mask).eqNullSafe(0)


def join_prefilter(stored: DataFrame, batch: DataFrame, key: str) -> Column:
    """Combine `key_range_predicate` and `bloom_filter_predicate` to filter `stored` before joining it to `batch`.

    The Bloom filter is skipped when a broadcast join would avoid the shuffle anyway.
    """
    in_range = key_range_predicate(stored, batch, key)
    return (
        in_range
        if fits_broadcast(stored) or fits_broadcast(batch.select(key))
        else in_range & bloom_filter_predicate(batch, key)
    )
