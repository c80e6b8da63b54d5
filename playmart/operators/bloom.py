"""A Bloom filter on join keys that drops non-matching rows before a shuffle.

Spark only injects a runtime Bloom filter when the other side has a selective predicate, which a
full catalog scan does not. This is a split-block filter (Putze et al., 2007): each key hashes to
one block and sets one bit in each of its eight words. Each block is a row, so the filter is built
by an aggregation and probed by a broadcast join, both in generated code.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from playmart.functions.predicates import all_not_null

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 12
# Each block is an 80-byte row, so this caps the broadcast at 80 MB.
MAX_BLOCKS = 1 << 20
# Below this, the false positive rate would exceed one third, so the filter is skipped.
MIN_BITS_PER_KEY = 4

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def _block_index(key_cols: Sequence[Column], num_blocks: int) -> Column:
    return pmod(F.hash(*key_cols), lit(num_blocks))


def _bit_masks(key_cols: Sequence[Column]) -> list[Column]:
    """Return a single-bit mask per word, each derived from a different six bits of the key hash."""
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [call_function("shiftleft", one, position) for position in bit_positions]


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return the ``probe_df`` rows whose ``keys`` occur in ``build_df``, plus some false positives.

    ``build_df`` is counted eagerly to size the filter. If ``max_blocks`` is too small for it,
    ``probe_df`` is returned unfiltered. The keys must have the same types on both sides.
    """
    keys_df = build_df.select(*keys).filter(all_not_null(*keys))
    num_keys = keys_df.count()
    num_blocks = min(
        max_blocks, max(1, math.ceil(num_keys * BITS_PER_KEY / _BLOCK_BITS))
    )
    if num_blocks * _BLOCK_BITS < num_keys * MIN_BITS_PER_KEY:
        return probe_df

    build_keys = [col(name) for name in keys]
    word_aggs = [
        bit_or(mask).alias(f"word{i}") for i, mask in enumerate(_bit_masks(build_keys))
    ]
    bloom_df = keys_df.groupBy(_block_index(build_keys, num_blocks).alias("block")).agg(
        *word_aggs
    )

    probe_keys = [col(f"probed.{name}") for name in keys]
    bit_checks = [
        col(f"bloom.word{i}").bitwiseAND(mask) != 0
        for i, mask in enumerate(_bit_masks(probe_keys))
    ]
    might_contain = reduce(
        Column.__and__,
        bit_checks,
        col("bloom.block") == _block_index(probe_keys, num_blocks),
    )
    return probe_df.alias("probed").join(
        broadcast(bloom_df).alias("bloom"), might_contain, "left_semi"
    )
