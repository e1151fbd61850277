"""Skew-aware equi-joins for data in which one thread, author or word accounts for a large fraction of the rows.

If Spark will broadcast the right side, skew is harmless and a plain join is used. Otherwise, hot keys are detected
first, using only the key column. Rows with a hot key are salted into slices and their matching rows are replicated to
each slice, while all other keys join as usual. The result always equals that of the plain join.

Adaptive query execution can't handle this: it only splits a skewed partition when both sides come directly from a
shuffle, and here one side is usually an aggregate, such as the latest title per submission.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from phrasemill.operators.key_filter import prefilter_by_keys
from phrasemill.operators.partitioning import fits_broadcast, shuffle_partitions

ROWS_PER_SLICE = 20_000

# Hot key detection samples about this many rows per slice. The join itself uses all rows.
SIGHTINGS_PER_SLICE = 100

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

_SIDES = ("left", "right")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Inner or left join ``rows``, whose keys may be skewed, to a ``lookup`` table with one row per key."""
    if how not in ("inner", "left"):
        raise ValueError(f"expected an inner or left join, got {how!r}")
    if fits_broadcast(lookup):
        return rows.join(lookup, key, how)
    return _shuffled_join(
        rows, lookup, key, how, find_hot_keys(key, rows, rows_per_slice=rows_per_slice)
    )


def join_pairs(
    left: DataFrame, right: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Run a many-to-many inner join in which either side may be skewed. Pass the larger table as ``left``."""
    if fits_broadcast(right):
        return left.join(right, key)
    return _shuffled_join(
        left, right, key, "inner", find_hot_keys(key, left, right, rows_per_slice)
    )


def find_hot_keys(
    key: str,
    left: DataFrame,
    right: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return each ``hot_key`` that needs multiple slices on either side, with its ``left_slices`` and ``right_slices``.

    The result is computed eagerly so that both sides of a join are guaranteed to see the same keys.
    """
    spark = left.sparkSession
    fraction = min(1.0, SIGHTINGS_PER_SLICE / rows_per_slice)
    keys = left.select(col(key).alias("hot_key"), lit("left").alias("side"))
    if right is not None:
        keys = keys.union(right.select(key, lit("right")))
    slices = (
        ceil(count_if(col("side") == side) / (fraction * rows_per_slice)).alias(side)
        for side in _SIDES
    )
    capped_slices = (
        least(side, lit(shuffle_partitions(spark))).alias(f"{side}_slices")
        for side in _SIDES
    )
    hot_keys = (
        keys.sample(fraction, seed=0)
        .groupBy("hot_key")
        .agg(*slices)
        .filter(greatest(*_SIDES) > 1)
        .orderBy(greatest(*_SIDES).desc())
        .limit(MAX_HOT_KEYS)
        .select("hot_key", *capped_slices)
    )
    return spark.createDataFrame(hot_keys.toArrow())


def join_in_slices(
    left: DataFrame, right: DataFrame, key: str, hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run a salted join, assigning each row to one slice of its side and replicating it to all slices of the other."""
    slices = {side: greatest(f"{side}_slices", lit(1)) for side in _SIDES}

    def add_salt(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        # The partition ID separates duplicate rows. Unlike a random salt, it is stable across task retries.
        salt = xxhash64(spark_partition_id(), *rows.columns)
        return rows.join(
            broadcast(hot_keys), col(key).eqNullSafe(col("hot_key")), "left"
        ).select(
            *rows.columns,
            when(slices[this_side] > 1, pmod(salt, slices[this_side]))
            .otherwise(0)
            .alias(f"{this_side}_slice"),
            explode(sequence(lit(0), slices[other_side] - 1)).alias(
                f"{other_side}_slice"
            ),
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), [key, "left_slice", "right_slice"], how
    )
    return joined.drop("left_slice", "right_slice")


def _shuffled_join(
    left: DataFrame, right: DataFrame, key: str, how: str, hot_keys: DataFrame
) -> DataFrame:
    if how == "inner":
        left = prefilter_by_keys(left, right, key)
    return (
        left.join(right, key, how)
        if hot_keys.isEmpty()
        else join_in_slices(left, right, key, hot_keys, how)
    )
