"""Read text files as numbered lines.

The readers return ``line_id`` (the 1-based line number within the file), ``file_name`` and ``line`` (the raw text,
without its line ending). Keeping the raw text lets a load quarantine rejected lines unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    struct,
    when,
    xxhash64,
)


def read_lines(spark: SparkSession, folder: str, count_lines: bool = True) -> DataFrame:
    """Read the lines of all UTF-8 files under a path, splitting large plain and bz2 files across tasks with no shuffle.

    If ``count_lines`` is false, the files are scanned only once and ``line_id`` is only monotonic within each file.
    """
    lines = with_file_split(scan_lines(spark, folder))
    return drop_carriage_return(
        with_line_numbers(lines)
        if count_lines
        else _with_monotonic_id(lines).drop("split")
    )


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines from files arriving in a folder, with the columns of :func:`with_file_split`.

    :func:`with_line_numbers` can only be applied to individual micro-batches, not to the stream itself.
    """
    text_stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, lineSep="\n"
    )
    return drop_carriage_return(with_file_split(text_stream))


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Scan text files recursively, using line feed as the only line separator."""
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)


def with_file_split(scan: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with its source ``file_name`` and input ``split``."""
    split = struct("_metadata.file_block_start", "_metadata.file_block_length").alias(
        "split"
    )
    return scan.select(
        col("_metadata.file_path").alias("file_name"), split, col("value").alias("line")
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of :func:`with_file_split`.

    A first pass counts the lines in each split, so no text is shuffled. The counts are safe to broadcast: there is one
    per split, and Spark already has to hold a list of all splits to plan the scan.
    """
    indexed = _with_monotonic_id(lines).withColumn(
        "split_key", xxhash64("file_name", "split")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    splits = (
        indexed.groupBy("file_name", "split", "split_key")
        .agg(F.min("line_id").alias("first_id"), count("*").alias("lines"))
        .select(
            "split_key",
            "first_id",
            "lines",
            (running_count - col("lines")).alias("lines_before"),
        )
    )
    position_in_split = col("line_id") - col("first_id") + 1
    line_no = when(
        position_in_split.between(1, col("lines")),
        col("lines_before") + position_in_split,
    ).otherwise(
        raise_error(
            concat(
                "file_name",
                lit(" changed, or was split differently, while it was read"),
            )
        )
    )
    return indexed.join(broadcast(splits), "split_key", "left").select(
        line_no.alias("line_id"), "file_name", "line"
    )


def drop_carriage_return(lines: DataFrame) -> DataFrame:
    """Strip one trailing carriage return to handle CRLF line endings, preserving any others in the text."""
    return lines.withColumn(
        "line", expr("if(endswith(line, chr(13)), left(line, length(line) - 1), line)")
    )


def count_line_feeds(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def _with_monotonic_id(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that is consecutive within a split and increasing within a file.

    This relies on Spark assigning a file's splits in order.
    """
    return lines.select(monotonically_increasing_id().alias("line_id"), "*")
