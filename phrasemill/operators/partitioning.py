"""Helpers for estimating DataFrame sizes and choosing partition counts."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Below this input size per core, a scan may not split into enough tasks, and the cost of a shuffle is negligible.
SMALL_BYTES_PER_CORE = 32 * 2**20

# Measured on stored, compressed data.
BYTES_PER_TASK = 128 * 2**20
MIN_BYTES_PER_TASK = 4 * 2**20

# Measured on stored, compressed text. Its n-gram counts need about 40 times as much memory.
TEXT_BYTES_PER_TASK = 4 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a file scan, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Sum the sizes of the source tables of ``df``, ignoring projections and joins. Unknown sizes are excluded."""
    tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(tables.apply(i).stats().sizeInBytes()) for i in range(tables.size()))
    return sum(
        size for size in sizes if size < df.sparkSession._jconf.defaultSizeInBytes()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is under ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it in a join."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count for a materialized table, for shuffles that adaptive query execution can't size."""
    return max(cores(df.sparkSession), estimated_bytes(df) // BYTES_PER_TASK)


def estimate_counting_partitions(df: DataFrame) -> int:
    """Estimate how many partitions a materialized text table needs to count its n-grams without spilling."""
    return max(cores(df.sparkSession), estimated_bytes(df) // TEXT_BYTES_PER_TASK)


def repartition_if_small(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before CPU-heavy work. Large inputs are returned without a shuffle.

    Join size estimates are unreliable, so if ``df`` is a join, pass the table its rows come from as ``source``.
    """
    num_partitions = cores(df.sparkSession)
    if (
        estimated_bytes(df if source is None else source)
        > num_partitions * SMALL_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_partitions)


def repartition_for_counting(texts: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition using :func:`estimate_counting_partitions` if ``source`` is large, else :func:`repartition_if_small`."""
    num_partitions = estimate_counting_partitions(source)
    return (
        texts.repartition(num_partitions)
        if num_partitions > cores(texts.sparkSession)
        else repartition_if_small(texts)
    )


def repartition_if_large(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition texts or term counts, by ``keys`` if given, so each task's terms fit in memory. No-op if small."""
    num_partitions = scanned_bytes(rows) // TEXT_BYTES_PER_TASK
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > cores(rows.sparkSession)
        else rows
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a materialized table to fewer partitions than cores if task startup overhead would dominate."""
    num_partitions = estimated_bytes(df) // MIN_BYTES_PER_TASK + 1
    return (
        df.coalesce(num_partitions) if num_partitions < cores(df.sparkSession) else df
    )


def limit_partitions_for_training(df: DataFrame) -> DataFrame:
    """Coalesce a materialized table to at most two partitions per core for iterative training.

    In every iteration, each task returns a vocabulary-sized result regardless of its row count.
    """
    return coalesce_if_tiny(df.coalesce(2 * cores(df.sparkSession)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
