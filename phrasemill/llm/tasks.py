"""Run NumPy and Arrow functions in Spark tasks on chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from phrasemill.llm.arrays import lengths_to_offsets, run_start_mask, run_lengths
from phrasemill.operators.partitioning import shuffle_partitions
from phrasemill.shipping import ship_package

# Processing a chunk takes a few dozen bytes of memory per byte of text.
CHUNK_BYTES = 2 * 2**20

# The intermediate arrays for this much text fit in the CPU cache.
CACHE_BLOCK_BYTES = 2**18


def iter_chunk_ranges(
    column: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the start row and row count of each chunk of about ``size`` bytes or list items. Values aren't split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    is_chunk_start = run_start_mask(
        lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1] // size
    )
    return zip(
        np.flatnonzero(is_chunk_start).tolist(), run_lengths(is_chunk_start).tolist()
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes in its ``text`` column."""
    for batch in batches:
        for start, count in iter_chunk_ranges(batch["text"], size):
            yield batch.slice(start, count)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def make_arrow_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF. ``func_factory`` runs once per task and returns a function from Arrow arrays to one array.

    That function is called on chunks whose first column holds about ``size`` bytes or list items.
    """
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func, columns = func or func_factory(), batch.flatten()
            for start, count in iter_chunk_ranges(columns[0], size):
                yield func(*(column.slice(start, count) for column in columns))

    # Mark the UDF nondeterministic, or the optimizer may inline it into a filter on its result and evaluate it twice.
    udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *columns: udf(
        struct(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
    )


def bucket_count(spark: SparkSession, num_items: int, items_per_bucket: int) -> int:
    """Return the number of hash buckets needed to stay within ``items_per_bucket`` and use every shuffle partition."""
    return max(2 * shuffle_partitions(spark), num_items // items_per_bucket + 1)
