"""A Bloom filter stored as a table, so that it can scale beyond the memory of a single machine.

This is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one block of eight words
and sets one bit in each. Each block is a row; the filter is built with an aggregation and probed with a join.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.operators.joins import lookup

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# About 2.3 bytes per row, with a false positive rate of about 0.1%.
_ROWS_PER_BLOCK = 32

# Large enough to make Parquet footer overhead negligible.
_BLOCKS_PER_FILE = 10_000


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over all keys in ``df``, coalesced for writing."""
    num_blocks = max(1, math.ceil(df.count() / _ROWS_PER_BLOCK))
    word_aggs = [
        F.bit_or(_bit_mask(index)).alias(word)
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    bloom_df = (
        _with_key_hashes(df, keys, num_blocks)
        .groupBy("block")
        .agg(*word_aggs, F.lit(num_blocks).cast("bigint").alias("blocks"))
    )
    return bloom_df.coalesce(math.ceil(num_blocks / _BLOCKS_PER_FILE))


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_df: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is false only for keys that are definitely not in the filter."""
    first_row = bloom_df.select("blocks").first()
    if first_row is None:
        return df.withColumn(output_column, F.lit(False))
    all_bits_set = reduce(
        and_,
        [
            F.col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(_WORD_COLUMNS)
        ],
    )
    probed = lookup(_with_key_hashes(df, keys, first_row.blocks), bloom_df, ["block"])
    return probed.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_column)
    )


def _with_key_hashes(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    hash_inputs = [*keys, *[F.col(key).isNull() for key in keys]]
    return df.withColumns(
        {
            "block": F.pmod(F.xxhash64(*hash_inputs), F.lit(num_blocks)),
            "_bits": F.xxhash64(F.lit(1), *hash_inputs),
        }
    )


def _bit_mask(word_index: int) -> Column:
    bit_position = (
        F.shiftrightunsigned("_bits", 6 * word_index).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
