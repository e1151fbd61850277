"""Load and inspect delivered files.

The ``read_*`` queries extract the archived delivery to files, load them into a typed table, quarantine rejected
lines, and return every line's status along with the parsed fields of accepted lines.
"""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from phrasemill.concurrency import map_concurrently
from phrasemill.operators.partitioning import repartition_if_small
from phrasemill.plans.ingest import delivery_line_source
from phrasemill.sources.archive import Archive
from phrasemill.sources.delivery import (
    COMMENTS,
    JOINED,
    KINDS,
    RATINGS,
    SUBMISSIONS,
    FileKind,
    LineSource,
    LoadResult,
)
from phrasemill.sources.json_fields import check_fields, count_field_types
from phrasemill.sources.line_tables import ArchivedDelivery
from phrasemill.storage.scratch import new_folder, output_folder
from phrasemill.storage.tables import Table

log = logging.getLogger(__name__)

DUMPS = (COMMENTS, SUBMISSIONS)


def load_accepted_rows(archive: Archive, kind: FileKind) -> DataFrame:
    """Load the archived lines into scratch space, quarantine rejected lines, and return the accepted typed rows."""
    lines = repartition_if_small(ArchivedDelivery(archive).stored_lines(kind))
    return LoadResult.write(
        kind.check(lines), new_folder(archive.spark, kind.name)
    ).accepted()


def run_load(spark: SparkSession, source: str, output: str, kind: str) -> DataFrame:
    """Load the ``kind`` files under ``source`` into a typed table, quarantine invalid lines, and count each status."""
    load_result = LoadResult.write(
        KINDS[kind].check(KINDS[kind].read(spark, source)), output
    )
    return count_statuses(load_result.stored)


def run_field_check(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Check the fields of the dumps in ``source/comments`` and ``source/submissions`` before they are ingested.

    A renamed or retyped key would become a column of nulls. The findings are stored as the table ``output``.
    """
    return check_dumps(spark, delivery_line_source(spark, source), output)


def check_dumps(spark: SparkSession, lines_of: LineSource, output: str) -> DataFrame:
    """Write the schema findings for both dumps and warn about missing, all-null or mistyped expected fields."""
    findings = Table(spark, output).write(
        _union_dump_reports(
            spark, lambda kind: check_fields(lines_of(kind), kind.schema)
        )
    )
    violations = findings.filter("finding NOT IN ('ok', 'extra')").groupBy(
        "dump_name", "field_name", "finding"
    )
    for violation in sorted(violations.agg(count("*"), F.min("file_name")).collect()):
        log.warning("%s: the field %s is %s in %d file(s), such as %s", *violation)
    return findings


def count_statuses(validated: DataFrame, *by: str) -> DataFrame:
    """Return the line count, first line ID and fraction of the file's lines for each file and status."""
    file_line_count = F.sum("line_count").over(Window.partitionBy(*by, "file_name"))
    return (
        validated.groupBy(*by, "file_name", "status")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_id"))
        .withColumn("file_share", col("line_count") / file_line_count)
    )


def read_comment_dump(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate the bz2-compressed JSON Lines comment dump."""
    return _load_outcomes(Archive(spark, tables), COMMENTS, output)


def read_submission_dump(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate the bz2-compressed JSON Lines submission dump, using only the ID and text fields."""
    return _load_outcomes(Archive(spark, tables), SUBMISSIONS, output)


def read_label_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate the rating CSV files. Out-of-domain integers are accepted with ``in_domain`` set to false."""
    return _load_outcomes(Archive(spark, tables), RATINGS, output)


def read_joined_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate the ten-column joined CSV files, whose bodies contain line breaks, commas and quotes."""
    return _load_outcomes(Archive(spark, tables), JOINED, output).withColumnRenamed(
        "line_id", "record_id"
    )


def dump_schema_listing(spark: SparkSession, tables: str) -> DataFrame:
    """List every field in both JSON dumps, including nested fields, with a line count for each observed type."""
    delivery = ArchivedDelivery(Archive(spark, tables))
    counts = _union_dump_reports(
        spark,
        lambda kind: count_field_types(
            repartition_if_small(delivery.stored_lines(kind))
        ),
    )
    is_root = col("field_path").isNull()
    dump_totals = counts.filter(is_root).select(
        "dump_name", col("line_count").alias("object_lines")
    )
    return counts.filter(~is_root).join(broadcast(dump_totals), "dump_name")


def dump_field_check(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Check each field of each delivered dump file against the expected ingestion schema."""
    return check_dumps(
        spark,
        ArchivedDelivery(Archive(spark, tables)).lines,
        output_folder(spark, output, "findings"),
    )


def load_reject_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Summarize all delivered lines by file and status: line count, first line ID and fraction of the file."""
    delivery = ArchivedDelivery(Archive(spark, tables))
    statuses = (
        kind.check(delivery.stored_lines(kind)).select(
            lit(kind.archive_table).alias("table_name"),
            "file_name",
            "status",
            "line_id",
        )
        for kind in KINDS.values()
    )
    report = count_statuses(reduce(DataFrame.unionByName, statuses), "table_name")
    return Table(spark, output_folder(spark, output, "report")).write(report)


def _load_outcomes(archive: Archive, kind: FileKind, output: str | None) -> DataFrame:
    validated = kind.check(ArchivedDelivery(archive).lines(kind))
    return LoadResult.write(
        validated, output_folder(archive.spark, output, kind.name)
    ).outcomes()


def _union_dump_reports(
    spark: SparkSession, report: Callable[[FileKind], DataFrame]
) -> DataFrame:
    reports = map_concurrently(
        spark,
        lambda kind: report(kind).select(lit(kind.name).alias("dump_name"), "*"),
        DUMPS,
    )
    return reduce(DataFrame.unionByName, reports)
