"""Read Spark ML sparse vectors without converting them to dense. ``vector_col`` is a column name."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    concat,
    from_json,
    lit,
    size,
    unwrap_udt,
    zip_with,
)
from pyspark.sql.types import ArrayType


def empty_vector() -> Column:
    """Return a zero-length sparse vector, for use with an empty vocabulary."""
    return from_json(
        lit('[{"type": 0, "size": 0, "indices": [], "values": []}]'),
        ArrayType(VectorUDT()),
    )[0]


def indices(vector_col: str) -> Column:
    """Return the indices of the non-zero entries in ascending order."""
    return unwrap_udt(vector_col)["indices"]


def counts(vector_col: str) -> Column:
    """Return the non-zero values of a count vector, aligned with :func:`indices`."""
    return unwrap_udt(vector_col)["values"].cast("array<bigint>")


def nonzeros(vector_col: str) -> Column:
    """Count the non-zero entries."""
    return size(indices(vector_col)).alias("nonzeros")


def entry_sum(vector_col: str) -> Column:
    """Return the sum of all entries."""
    return aggregate(unwrap_udt(vector_col)["values"], lit(0.0), lambda acc, x: acc + x)


def total_count(vector_col: str) -> Column:
    """Return the sum of a count vector as a bigint."""
    return entry_sum(vector_col).cast("bigint")


def entries(vector_col: str) -> Column:
    """Return an array of ``(term_index, occurrences)`` structs."""
    return arrays_zip(
        indices(vector_col).alias("term_index"), counts(vector_col).alias("occurrences")
    )


def format_index_counts(vector_col: str) -> Column:
    """Format a count vector as space-separated ``index:count`` pairs, such as ``0:2 17:1``."""
    pairs = zip_with(
        indices(vector_col),
        counts(vector_col),
        lambda index, count: concat(index, lit(":"), count),
    )
    return array_join(pairs, " ")
