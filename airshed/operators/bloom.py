"""A Bloom filter stored as a table, so that no task has to load the whole filter.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key sets one bit in each of
the eight words of one block, and each block is a row. The filter is built with an aggregation and
probed with an equi-join on the block index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import all_of
from airshed.workspace import written

# Twelve bits per key give a false positive rate of about 0.5%.
BITS_PER_KEY = 12

_WORDS_PER_BLOCK = 8
_WORD_BITS = 64

BLOOM_FILTER_SCHEMA = "blocks BIGINT, block BIGINT, words ARRAY<BIGINT>"


def _get_bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = F.shiftrightunsigned(F.xxhash64(key_hash), 6 * word_index).bitwiseAND(
        _WORD_BITS - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter sized to the approximate distinct key count, omitting empty blocks."""
    hashes = written(df.select(F.xxhash64(*keys).alias("hash")))
    n_distinct = hashes.agg(F.approx_count_distinct("hash")).first()[0]
    n_blocks = n_distinct * BITS_PER_KEY // (_WORDS_PER_BLOCK * _WORD_BITS) + 1
    words = F.array(
        *(F.bit_or(_get_bit_mask(F.col("hash"), i)) for i in range(_WORDS_PER_BLOCK))
    )
    return (
        hashes.groupBy(F.pmod("hash", F.lit(n_blocks)).alias("block"))
        .agg(words.alias("words"))
        .select(F.lit(n_blocks).cast("long").alias("blocks"), "block", "words")
    )


def with_membership(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean membership column, with rare false positives and no false negatives.

    Keys should be distinct so that they are evenly distributed across blocks.
    """
    first_block = bloom_filter.select("blocks").first()
    key_hash = F.xxhash64(*keys)
    bit_checks = (
        F.col("words")[i].bitwiseAND(_get_bit_mask(key_hash, i)) != 0
        for i in range(_WORDS_PER_BLOCK)
    )
    return (
        df.withColumn(
            "block", F.pmod(key_hash, F.lit(first_block.blocks if first_block else 1))
        )
        .join(bloom_filter, "block", "left")
        .select(
            *df.columns, F.coalesce(all_of(bit_checks), F.lit(False)).alias(output_col)
        )
    )
