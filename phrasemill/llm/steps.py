"""Scratch storage for operators that materialize intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from phrasemill.storage.scratch import ScratchTables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession, purpose: str) -> Iterator[ScratchTables]:
    """Yield scratch tables, with Spark set to delete each step's shuffle files as soon as the step is materialized.

    Otherwise, the files would remain until garbage collection, and the disks would have to hold all steps at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchTables(spark, purpose) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
