"""Deliveries stored in the archive as tables with one row per line.

They are exported to files and read back, so reprocessing uses the same readers as a live delivery.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract, when, xxhash64

from phrasemill.operators.key_filter import prefilter_by_keys
from phrasemill.operators.partitioning import cores, estimated_bytes
from phrasemill.sources.archive import Archive
from phrasemill.sources.delivery import FileKind
from phrasemill.sources.lines import count_line_feeds
from phrasemill.storage.scratch import ScratchTables, new_folder

log = logging.getLogger(__name__)

# Sizes refer to the compressed table data; the uncompressed text of an exported file is a few times larger.
BYTES_PER_FILE = 64 * 2**20
MIN_BYTES_PER_FILE = 64 * 2**10


@dataclass(frozen=True)
class ArchivedDelivery:
    """A delivery stored in an archive. If ``compressed``, dumps are exported as bz2, their original delivery format."""

    archive: Archive
    compressed: bool = True

    def stored_lines(self, kind: FileKind) -> DataFrame:
        """Read ``line_id``, ``file_name`` and ``line`` directly from the archive table."""
        return self.archive.table(kind.archive_table).toDF(
            "line_id", "file_name", "line"
        )

    def lines(self, kind: FileKind) -> DataFrame:
        """Export the lines to files and read them back, preserving their archived ``line_id`` and ``file_name``.

        Every line is exported, even if malformed. Not all survive the round trip: readers treat a trailing carriage
        return as a line ending and split a malformed multiline record into separate lines. Only those lines fall back
        to the table, and their count is logged.
        """
        stored = self.stored_lines(kind)
        num_files = self._file_count(kind)
        # Distribute lines evenly by hash so that no single task has to write all of a huge source file.
        bucketed = stored.withColumn("file_no", pmod(F.hash("line_id"), num_files))
        if kind.header:
            headers = self.archive.spark.range(num_files, numPartitions=1).select(
                col("id").cast("int").alias("file_no")
            )
            bucketed = bucketed.unionByName(
                headers.withColumn("line", lit(kind.header)), allowMissingColumns=True
            )

        output_path = new_folder(self.archive.spark, f"{kind.name}-lines")
        with ScratchTables(self.archive.spark, f"{kind.name}-files") as scratch:
            export_path = scratch.new_path()
            writer = (
                bucketed.repartitionById(num_files, "file_no")
                .sortWithinPartitions("line_id")
                .select("line")
                .write
            )
            writer.option("maxRecordsPerFile", 0).text(
                export_path, kind.compression if self.compressed else "none"
            )
            reloaded = kind.read(self.archive.spark, export_path, count_lines=False)
            lines_with_ids = _attach_line_ids(reloaded, bucketed, num_files)
            lines_with_ids.write.parquet(output_path)

        reader = self.archive.spark.read.schema(lines_with_ids.schema)
        altered_ids = reader.parquet(output_path).filter("NOT intact").select("line_id")
        if count := altered_ids.count():
            log.info(
                "%d lines of %s can't be kept in a file and are read from the table",
                count,
                kind.archive_table,
            )
            originals = prefilter_by_keys(stored, altered_ids, "line_id").join(
                altered_ids, "line_id", "left_semi"
            )
            # Append to the same table; with a union, downstream steps would be planned and compiled for each branch.
            originals.withColumn("intact", lit(True)).write.parquet(
                output_path, mode="append"
            )
        return reader.parquet(output_path).filter("intact").drop("intact")

    def _file_count(self, kind: FileKind) -> int:
        size_bytes = estimated_bytes(self.stored_lines(kind))
        return max(
            size_bytes // BYTES_PER_FILE,
            min(size_bytes // MIN_BYTES_PER_FILE + 1, cores(self.archive.spark)),
        )


def _attach_line_ids(
    reloaded: DataFrame, bucketed: DataFrame, num_files: int
) -> DataFrame:
    """Match reloaded lines to their archived ids and file names by position, flagging unchanged lines as ``intact``."""
    line_count = (count_line_feeds(col("line")) + 1).alias("height")
    metadata = bucketed.select(
        "file_no", "line_id", "file_name", line_count, xxhash64("line").alias("digest")
    )
    file_no = (
        regexp_extract("file_name", r"/part-(\d+)-[^/]*\z", 1)
        .cast("int")
        .alias("file_no")
    )
    is_stored = col("digest").isNotNull()
    line_offset = F.sum("height").over(
        Window.partitionBy("file_no", is_stored).orderBy("line_id")
    ) - col("height")
    return (
        metadata.unionByName(
            reloaded.select(file_no, "line_id", line_count, "line"),
            allowMissingColumns=True,
        )
        .repartitionById(num_files, "file_no")
        .withColumns({"place": line_offset, "line_id": when(is_stored, col("line_id"))})
        .groupBy("file_no", "place")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("line_id", "file_name", "line", "digest")
            )
        )
        .filter("line_id IS NOT NULL")
        .selectExpr("line_id", "file_name", "line", "xxhash64(line) = digest AS intact")
    )
