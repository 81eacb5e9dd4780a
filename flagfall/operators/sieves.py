"""Bloom filters that prune non-matching rows before a shuffle, for any number of keys.

The filter is stored as a table of bounded size, so it can always be broadcast. It has no false negatives.
Beyond roughly ten million keys the false positive rate climbs, which affects performance but not correctness.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

WORDS = 2**20


def build_membership_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the 64-bit key hashes of ``df``."""
    return df.groupBy(_word(key_hash).alias("_word")).agg(
        bit_or(_bits(key_hash)).alias("_bits")
    )


def split_by_membership(
    df: DataFrame,
    key_hash: Column,
    bloom_filter: DataFrame,
    flag_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash may be in the Bloom filter and rows whose hash definitely is not.

    To get both in one scan, pass ``flag_column``: the first result then has all rows, with possible matches flagged.
    """
    probed = df.join(broadcast(bloom_filter), _word(key_hash) == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(_bits(key_hash)).eqNullSafe(_bits(key_hash))
    candidates = (
        probed.withColumn(flag_column, may_match)
        if flag_column
        else probed.filter(may_match)
    )
    return candidates.drop(*bloom_filter.columns), probed.filter(~may_match).drop(
        *bloom_filter.columns
    )


def _word(key_hash: Column) -> Column:
    return pmod(key_hash, lit(WORDS))


def _bits(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
