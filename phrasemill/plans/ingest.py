"""Ingest rating files and post dumps into the joined CSV that the feature job reads."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phrasemill.concurrency import map_concurrently
from phrasemill.operators.joins import join_by_link, join_by_same_id
from phrasemill.operators.partitioning import repartition_if_small
from phrasemill.sources.archive import Archive
from phrasemill.sources.csv_files import export_csv, read_csv_export
from phrasemill.sources.delivery import (
    COMMENTS,
    JOINED,
    RATINGS,
    SUBMISSIONS,
    FileKind,
    LineSource,
    LoadResult,
)
from phrasemill.sources.line_tables import ArchivedDelivery
from phrasemill.storage.scratch import output_folder
from phrasemill.storage.stages import Stages

log = logging.getLogger(__name__)

Join = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def delivery_line_source(spark: SparkSession, source: str) -> LineSource:
    """Return a line source for the ``ratings``, ``comments`` and ``submissions`` subdirectories of ``source``."""
    return lambda file_kind: file_kind.read(spark, f"{source}/{file_kind.name}")


def load_delivery(line_source: LineSource, stages: Stages) -> list[DataFrame]:
    """Load ratings, comments and submissions, each in a stage of the same name, and return their accepted rows.

    Logs each schema and warns about columns that are null in every accepted row.
    """

    def load(file_kind: FileKind) -> DataFrame:
        if stages.due(file_kind.name):
            LoadResult.write(
                file_kind.check(line_source(file_kind)), stages.path(file_kind.name)
            )
        accepted = LoadResult.read(stages.spark, stages.path(file_kind.name)).accepted()
        log.info("%s were read as\n%s", file_kind.name, accepted.schema.treeString())
        for column in _find_all_null_columns(accepted):
            log.warning(
                "no accepted line of the %s has a value for %s; was it renamed or retyped?",
                file_kind.name,
                column,
            )
        return accepted

    return map_concurrently(stages.spark, load, (RATINGS, COMMENTS, SUBMISSIONS))


def ingest(
    line_source: LineSource, stages: Stages, join_fn: Join = join_by_link
) -> DataFrame:
    """Load and join a delivery into the ``rated`` table, then export it to ``rated_csv`` as one file with a header."""
    rated = stages.table("rated").write(join_fn(*load_delivery(line_source, stages)))
    export_csv(rated, stages.path("rated_csv"), single_file=True)
    return rated


def run_ingest(
    spark: SparkSession, source: str, output: str, same_id: bool = False
) -> DataFrame:
    """Join the delivered ``ratings``, ``comments`` and ``submissions`` under ``source`` into one CSV file.

    Writes each input's typed and quarantined rows, the ``rated`` table and the ``rated_csv`` export to ``output``.
    Submissions are joined on the comment's ``link_id``, or on the rated id itself if ``same_id`` is set.
    """
    return ingest(
        delivery_line_source(spark, source),
        Stages(spark, output),
        join_by_same_id if same_id else join_by_link,
    )


def run_export(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export the rated comments in the ``source`` archive as CSV, overwriting ``output``, and read them back."""
    archive = Archive(spark, source)
    rated = join_by_link(archive.ratings(), archive.comments(), archive.submissions())
    export_csv(repartition_if_small(rated, source=archive.comments()), output)
    return read_csv_export(spark, output, JOINED.schema)


def ingest_labeled_comments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivery and return its rated comments with their submission titles."""
    return ingest(
        ArchivedDelivery(Archive(spark, tables)).lines,
        Stages(spark, output_folder(spark, output)),
    )


def ingest_same_id_join(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivery and return the ambiguous ratings, whose id matches both a comment and a submission."""
    stages = Stages(spark, output_folder(spark, output))
    return ingest(
        ArchivedDelivery(Archive(spark, tables)).lines, stages, join_by_same_id
    )


def archive_joined_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the archive's rated comments with their titles after a lossless multi-file CSV round trip."""
    return run_export(spark, tables, output_folder(spark, output, "rated_csv"))


def _find_all_null_columns(rows: DataFrame) -> list[str]:
    """Return the names of all-null columns, or an empty list if there are no rows.

    Checking the first rows usually rules out every column without a full scan.
    """
    sample_rows = rows.head(100)
    candidates = [
        column
        for column in rows.columns
        if sample_rows and all(row[column] is None for row in sample_rows)
    ]
    return [
        column
        for column in candidates
        if rows.filter(col(column).isNotNull()).isEmpty()
    ]
