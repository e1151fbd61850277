"""Prefilter a large table before a shuffle join with a much smaller one.

A few million ratings, or a daily delivery, are too large to broadcast but match only a small fraction of the archive.
A Bloom filter of their keys is small enough to broadcast. It uses a single hash function and is stored as a table of
64-bit words. It has no false negatives, and the join itself removes the few false positives.
Join keys must have the same types in both tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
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

from phrasemill.operators.partitioning import estimated_bytes, fits_broadcast

# Maximum number of rows in the broadcast filter, regardless of input size.
FILTER_WORDS = 2**22

# A key set larger than this would set most of the filter's bits.
MAX_KEY_BYTES = 2**30

# Below this ratio of table size to key size, shuffling the table costs little more than filtering it.
MIN_SIZE_RATIO = 10


def prefilter_by_keys(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Keep ``rows`` whose keys may be in ``other``, with false positives. Skip filtering if it isn't worth the cost."""
    return (
        _probe_key_filter(rows, other, keys, "left_semi")
        if _should_prefilter(rows, other, keys)
        else rows
    )


def anti_join_with_prefilter(
    rows: DataFrame, other: DataFrame, *keys: str
) -> DataFrame:
    """Return the exact anti join of ``rows`` with ``other``. Rows that miss the Bloom filter skip the shuffle."""
    if not _should_prefilter(rows, other, keys):
        return rows.join(other, list(keys), "left_anti")
    false_positives = _probe_key_filter(rows, other, keys, "left_semi").join(
        other, list(keys), "left_anti"
    )
    return false_positives.unionByName(
        _probe_key_filter(rows, other, keys, "left_anti")
    )


def _should_prefilter(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> bool:
    if fits_broadcast(other):
        return False
    key_bytes = estimated_bytes(other.select(*keys))
    return (
        key_bytes <= MAX_KEY_BYTES
        and estimated_bytes(rows) >= key_bytes * MIN_SIZE_RATIO
    )


def _probe_key_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), FILTER_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bloom_filter = other.groupBy(word_index.alias("filter_word_no")).agg(
        bit_or(bit_mask).alias("filter_bits")
    )
    bit_is_set = (word_index == col("filter_word_no")) & (
        bit_mask.bitwiseAND(col("filter_bits")) != 0
    )
    return rows.join(broadcast(bloom_filter), bit_is_set, how)
