"""Streaming sources for files that land in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from phrasemill.operators.partitioning import cores, estimate_partitions
from phrasemill.sources.archive import Archive
from phrasemill.storage.scratch import new_folder

MIN_REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream rows from the Parquet files that land in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(archive: Archive, table: str, *columns: str) -> DataFrame:
    """Replay an archive table as a stream, in micro-batches of one file per core and in no particular order.

    This lets a new streaming job backfill from the archive using the same code that handles live data. A table with
    too few files for several batches is first repartitioned into a scratch copy.
    """
    df = archive.table(table).select(*columns)
    source_path = archive.path(table)
    files_per_batch = cores(archive.spark)
    min_files = MIN_REPLAY_BATCHES * files_per_batch
    if len(df.inputFiles()) < min_files:
        source_path = new_folder(archive.spark, "inbox")
        df.repartition(max(min_files, estimate_partitions(df))).write.parquet(
            source_path
        )
    return read_parquet_stream(archive.spark, source_path, df.schema, files_per_batch)
