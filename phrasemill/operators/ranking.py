"""Select the top rows per group. Each step reduces a group before merging it, so groups can be arbitrarily large."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from phrasemill.operators.skew import ROWS_PER_SLICE, find_hot_keys


def latest_rows(
    df: DataFrame, keys: Sequence[str] = ("id",), by: str | Column = "retrieved_on"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire row with the highest ``by``. Select the needed columns first."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), by).alias("latest"))
        .select(*keys, "latest.*")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    top_k: int,
) -> DataFrame:
    """Return each group's ``top_k`` rows by ``score_col``, ranked from 1 as ``place``. Lower ``tiebreak_col`` wins ties.

    If ``top_k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit in each
    task before the shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc(score_col), tiebreak_col)
    return df.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_k
    )


def partition_groups(
    df: DataFrame,
    group_col: str,
    num_partitions: int,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Partition a materialized table by group. Large groups get a ``slice`` salt from ``id``; it is null otherwise."""
    hot_keys = find_hot_keys(group_col, df, rows_per_slice=rows_per_slice)
    if hot_keys.isEmpty():
        sliced = df.withColumn("slice", lit(None).cast("bigint"))
        return sliced.repartition(num_partitions, group_col, "slice")
    with_slice_counts = df.join(
        broadcast(hot_keys), col(group_col).eqNullSafe(col("hot_key")), "left"
    )
    sliced = with_slice_counts.select(
        *df.columns, pmod(xxhash64("id"), "left_slices").alias("slice")
    )
    return sliced.repartition(num_partitions, group_col, "slice")


def count_top_items(
    partitioned: DataFrame, group_col: str, items_col: str, top_k: int
) -> DataFrame:
    """Return each ``item`` of an array column that may be in its group's ``top_k``, with its row count as ``rows``.

    ``partitioned`` comes from :func:`partition_groups`. Unsplit groups are counted and ranked locally, so only their
    top items are shuffled. For split groups, all counts are summed across slices.
    """
    exploded = partitioned.select(
        group_col, "slice", explode(array_distinct(items_col)).alias("item")
    )
    rank = row_number().over(
        Window.partitionBy(group_col, "slice").orderBy(desc("count"), "item")
    )
    ranked = (
        exploded.groupBy(group_col, "slice", "item").count().withColumn("place", rank)
    )
    candidates = ranked.filter(col("slice").isNotNull() | (col("place") <= top_k))
    return candidates.groupBy(group_col, "item").agg(F.sum("count").alias("rows"))
