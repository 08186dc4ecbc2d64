"""Bloom filters that prune a large table before a shuffle join with a smaller one of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    pmod,
    xxhash64,
)

from cartwake.plans.lineage import fits_broadcast, materialize

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_WORDS = 2**20
_BITS_PER_KEY = 3
# Beyond this many keys, the false positive rate reaches about 50%.
_USEFUL_KEYS = 32 * _WORDS


def bloom_prefilter(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return all rows whose ``column`` value appears in ``keys``, plus some false positives.

    Uses a blocked Bloom filter. The false positive rate is under 1% for up to four million keys
    and rises beyond that. ``df`` is not shuffled.
    """
    return _apply_bloom_filter(
        df, df[column], _build_bloom_filter(keys, column), "left_semi"
    )


def selective_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join a large table with one that matches only some of its rows.

    ``lookup_df`` is broadcast if its measured size allows. Otherwise only the rows that pass a
    Bloom filter of its keys are shuffled.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key)
    return bloom_prefilter(df, lookup_df, join_key).join(lookup_df, join_key)


def anti_join_keys(df: DataFrame, join_key: Column, keys: DataFrame) -> DataFrame:
    """Return exactly the rows whose ``join_key`` is not in ``keys``, one column of the same type.

    The keys are broadcast if their measured size allows. Otherwise ``df`` is scanned twice and only
    Bloom filter hits are shuffled. With too many keys for the filter, all rows are shuffled.
    """
    keys = materialize(keys)
    (column,) = keys.columns
    condition = join_key == keys[column]
    if fits_broadcast(keys):
        return df.join(broadcast(keys), condition, "left_anti")
    if keys.count() > _USEFUL_KEYS:
        return df.join(keys, condition, "left_anti")
    bloom_filter = materialize(_build_bloom_filter(keys, column))
    unmatched, candidates = (
        _apply_bloom_filter(df, join_key, bloom_filter, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.union(candidates.join(keys, condition, "left_anti"))


def _build_bloom_filter(keys: DataFrame, column: str) -> DataFrame:
    words = keys.groupBy(_word_index(keys[column]).alias("word"))
    return words.agg(bit_or(_bits(keys[column])).alias("bits"))


def _apply_bloom_filter(
    df: DataFrame, key: Column, bloom_filter: DataFrame, how: str
) -> DataFrame:
    missing_bits = _bits(key).bitwiseAND(bitwise_not(bloom_filter["bits"]))
    return df.join(
        broadcast(bloom_filter),
        (_word_index(key) == bloom_filter["word"]) & (missing_bits == 0),
        how,
    )


def _word_index(key: Column) -> Column:
    return pmod(xxhash64(key), lit(_WORDS))


def _bits(key: Column) -> Column:
    mask = lit(0).cast("long")
    one = lit(1).cast("long")
    for seed in range(_BITS_PER_KEY):
        mask = mask.bitwiseOR(call_function("shiftleft", one, F.hash(key, lit(seed))))
    return mask
