"""Prefilter a large table by a set of keys without shuffling it."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cuadre.operators.joins import fits_broadcast

# Maximum number of keys to push down as a predicate, letting Parquet skip row groups and pages.
MAX_PUSHED_KEYS = 64
# Maximum Bloom filter size in 64-bit words, so it can always be broadcast.
MAX_FILTER_WORDS = 1 << 22

# Four keys per word and six bits per key give a false positive rate of about 1 in 250.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def prefilter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``filter_keys``, possibly with false positives.

    An exact join must follow. ``filter_keys`` is read more than once, so it should be materialized.
    The false positive rate increases beyond about 17 million keys.
    """
    keys = filter_keys.select(*key)
    key_rows = keys.take(MAX_PUSHED_KEYS + 1)
    if len(key_rows) <= MAX_PUSHED_KEYS:
        return rows.filter(
            reduce(operator.or_, map(_key_predicate, key_rows), F.lit(False))
        )
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), list(key), "semi").select(rows.columns)
    return _apply_bloom_filter(rows, keys)


def _key_predicate(key: Row) -> Column:
    return reduce(
        operator.and_, (F.col(name) == value for name, value in key.asDict().items())
    )


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a blocked Bloom filter. A key's bits share one word, so a probe is one table lookup."""
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(F.lit("word"), *keys.columns), F.lit(num_words))
    bit_hash = F.xxhash64(F.lit("bits"), *keys.columns)
    one = F.lit(1).cast("bigint")
    positions = (
        F.pmod(F.shiftright(bit_hash, 6 * n), 64).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, pos) for pos in positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    conditions = [word_index == F.col("_word"), F.col("_bits").bitwiseAND(mask) == mask]
    return rows.join(F.broadcast(bloom_filter), conditions, "semi")
