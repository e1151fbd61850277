"""Count near-duplicate fingerprints that collide in hash tables, without materializing their pairs.

The number of pairs in a near-duplicate cluster is quadratic in its size. A semi join therefore selects only the
fingerprints with a match in their bucket. These are collected into an array, so each can aggregate its matches within
one row. Skewed buckets are salted into slices, and each pair of slices forms a *tile* that is compared independently.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from phrasemill.operators.partitioning import shuffle_partitions
from phrasemill.operators.skew import find_hot_keys


def count_near_matches(
    fingerprint_groups: DataFrame,
    masks: Sequence[Sequence[int]],
    first_table: int,
    radius: int,
    tile: int,
) -> DataFrame:
    """Return partial aggregates (sum of ``rows``, minimum ``first_id``) over each ``fingerprint``'s near matches.

    ``fingerprint_groups`` is a materialized table of these three columns, whose fingerprints are distinct arrays of
    longs. Each mask selects the key bits of one hash table, with one entry per long. A match is counted only if its
    first collision is in table ``first_table`` or later.
    """
    parts = [f"part_{i}" for i in range(len(masks[0]))]
    fingerprints = fingerprint_groups.filter("fingerprint IS NOT NULL").select(
        *(col("fingerprint")[i].alias(part) for i, part in enumerate(parts)),
        "rows",
        "first_id",
    )

    # Prefilter with a join: it uses codegen, which is much faster than a higher-order function, and leaves few rows.
    tiled = _assign_tiles(fingerprints, parts, masks, first_table, tile)
    left, right = (
        struct(*(f"{side}.{name}" for name in tiled.columns))
        for side in ("own", "other")
    )
    join_condition = (col("own.tile") == col("other.tile")) & _is_near_match(
        left, right, parts, radius
    )
    matched = tiled.alias("own").join(
        tiled.alias("other").hint("merge"), join_condition, "left_semi"
    )

    # Tiles are CPU-heavy for their size in bytes, so their partitions must not be coalesced by size.
    members = matched.join(fingerprints, parts).repartition(
        shuffle_partitions(fingerprint_groups.sparkSession), "tile"
    )
    tiles = members.groupBy("tile").agg(
        collect_list(struct(*members.drop("tile").columns)).alias("members")
    )
    return _count_in_tiles(tiles, parts, masks, radius)


def _assign_tiles(
    fingerprints: DataFrame,
    parts: list[str],
    masks: Sequence[Sequence[int]],
    first_table: int,
    tile: int,
) -> DataFrame:
    """Replicate each fingerprint to every ``tile`` that pairs its ``slice`` of a bucket with an ``other_slice``."""
    members = fingerprints.select(
        *parts, posexplode(_masks_literal(masks[first_table:])).alias("table", "mask")
    )
    bucket_key = (col(part).bitwiseAND(col("mask")[i]) for i, part in enumerate(parts))
    members = members.withColumn("bucket", xxhash64("table", *bucket_key))
    hot_buckets = broadcast(find_hot_keys("bucket", members, rows_per_slice=tile))
    num_slices = coalesce("left_slices", lit(1))
    tiled = (
        members.join(hot_buckets, col("bucket") == col("hot_key"), "left")
        .withColumn("slice", pmod(xxhash64(*parts), num_slices))
        .withColumn("other_slice", explode(sequence(lit(0), num_slices - 1)))
    )
    tile_hash = xxhash64(
        "bucket", least("slice", "other_slice"), greatest("slice", "other_slice")
    )
    # Small ids reduce shuffle size, and collisions are harmless. The id modulo the number of masks is the table index.
    tile_id = (
        pmod(tile_hash, fingerprints.count() + 1) * len(masks)
        + first_table
        + col("table")
    )
    return tiled.select(tile_id.alias("tile"), "slice", "other_slice", *parts)


def _count_in_tiles(
    tiles: DataFrame, parts: list[str], masks: Sequence[Sequence[int]], radius: int
) -> DataFrame:
    """Return a partial aggregate for each of a tile's ``members`` that has matches not found in an earlier table."""
    member = col("own")
    table_index = (col("tile") % len(masks)).cast("int")

    def is_new_match(candidate: Column) -> Column:
        def collides(mask: Column) -> Column:
            differing_bits = (
                member[part].bitwiseXOR(candidate[part]) for part in parts
            )
            return reduce(
                and_,
                (
                    bits.bitwiseAND(mask[i]) == 0
                    for i, bits in enumerate(differing_bits)
                ),
            )

        return (
            _is_near_match(member, candidate, parts, radius)
            & ~exists("earlier_masks", collides)
            & collides(col("mask"))
        )

    matches = (
        tiles.withColumns(
            {
                "mask": _masks_literal(masks)[table_index],
                "earlier_masks": F.slice(_masks_literal(masks), 1, table_index),
            }
        )
        .withColumn("own", explode("members"))
        .select("own", F.filter("members", is_new_match).alias("partners"))
    )
    partial_aggregate = struct(
        array(*(member[part] for part in parts)).alias("fingerprint"),
        aggregate(
            "partners.rows",
            lit(0).cast("bigint"),
            lambda acc, row_count: acc + row_count,
        ).alias("rows"),
        array_min("partners.first_id").alias("first_id"),
    )
    # Filtering on "partners" would make Spark evaluate the match search twice.
    return matches.select(inline(when(size("partners") > 0, array(partial_aggregate))))


def _is_near_match(
    left: Column, right: Column, parts: list[str], radius: int
) -> Column:
    """Check whether two tile members are distinct fingerprints in paired slices, within Hamming distance ``radius``."""
    distance = reduce(
        add, (bit_count(left[part].bitwiseXOR(right[part])) for part in parts)
    )
    # Plain equalities would become join keys in a different order on each side, which prevents shuffle reuse.
    slices_paired = (left["other_slice"] - right["slice"] == 0) & (
        left["slice"] - right["other_slice"] == 0
    )
    return slices_paired & (distance <= radius) & (distance > 0)


def _masks_literal(masks: Sequence[Sequence[int]]) -> Column:
    arrays = (f"array({', '.join(f'{bits}L' for bits in mask)})" for mask in masks)
    return expr(f"array({', '.join(arrays)})")
