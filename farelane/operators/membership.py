"""Semi-join or anti-join a wide table against a set of keys without shuffling the whole table.

A key set too large to broadcast is summarized in a Bloom filter, which takes about two bytes per key.
The filter resolves most rows map-side, and exact joins resolve the rest.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.values import all_of, as_column
from farelane.operators.joins import fits_broadcast
from farelane.workspace import stage

# Keeps the filter small enough to broadcast. Exceeding its key capacity raises the false positive rate.
MAX_FILTER_BLOCKS = 750_000

# Each key sets one bit in each 64-bit word of its block. At this load, the false positive rate is about 0.3%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40


@dataclass(frozen=True)
class BloomSplit:
    """Rows whose key may be in the key set (``candidates``), and rows whose key is null or definitely absent (``others``)."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> BloomSplit:
    """Split ``df`` using a Bloom filter built from the ``key`` column of ``keys_df``, which should be materialized."""
    # Equal values produce the same hash only if they have the same type.
    common_type = (
        df.select(as_column(key))
        .union(keys_df.select(as_column(key)))
        .schema[0]
        .dataType
    )
    key_value = as_column(key).cast(common_type)
    num_blocks = min(
        MAX_FILTER_BLOCKS, max(1, math.ceil(keys_df.count() / _KEYS_PER_BLOCK))
    )
    block_index = F.pmod(F.xxhash64(key_value), F.lit(num_blocks))
    masks = {
        f"_word_{word_index}": _bit_mask(key_value, word_index)
        for word_index in range(_WORDS_PER_BLOCK)
    }

    # Shuffle the raw keys before aggregating, since each task's partial blocks would be larger than its keys.
    grouped = (
        keys_df.select(as_column(key), block_index.alias("_block"))
        .repartition("_block")
        .groupBy("_block")
    )
    bloom_filter = F.broadcast(
        stage(
            grouped.agg(*(F.bit_or(mask).alias(name) for name, mask in masks.items()))
        )
    )
    all_bits_set = all_of(
        F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items()
    )
    might_contain = (
        key_value.isNotNull() & (block_index == F.col("_block")) & all_bits_set
    )
    return BloomSplit(
        df.join(bloom_filter, might_contain, "left_semi"),
        df.join(bloom_filter, might_contain, "left_anti"),
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join with a materialized ``keys_df``, shuffling at most the matches and false positives in ``df``."""
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return split_by_bloom_filter(df, keys_df, key).candidates.join(
        keys_df.hint("merge"), key, "left_semi"
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti-join with a materialized ``keys_df``, shuffling very few full rows. ``df`` may be scanned several times.

    Candidates are checked using only their keys, then the full rows are re-read for the few false positives.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_anti")
    split = split_by_bloom_filter(df, keys_df, key)
    false_positives = stage(
        split.candidates.select(as_column(key)).join(
            keys_df.hint("merge"), key, "left_anti"
        )
    )
    return bloom_semi_join(df, false_positives, key).unionByName(split.others)


def _bit_mask(key_value: Column, word_index: int) -> Column:
    bit_position = F.pmod(F.xxhash64(key_value, F.lit(word_index)), F.lit(64)).cast(
        "int"
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
