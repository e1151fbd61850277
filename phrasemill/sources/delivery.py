"""Define the four kinds of delivered files and load them into a typed table with a quarantine for rejected lines."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from phrasemill.functions.labels import TARGETS, in_domain
from phrasemill.sources.csv_files import check_csv_records, header_line
from phrasemill.sources.csv_records import read_csv_records
from phrasemill.sources.json_lines import check_json_lines
from phrasemill.sources.lines import read_lines
from phrasemill.storage.tables import Table
from phrasemill.storage.versions import VersionedFolder

TEXT = StringType()
LABEL = IntegerType()
SECONDS = LongType()


@dataclass(frozen=True)
class FileKind:
    """The file format, schema, validator and archive table for one kind of delivered file."""

    name: str
    archive_table: str
    schema: StructType
    validate: Callable[[DataFrame, StructType], DataFrame]
    compression: str = "none"
    has_header: bool = False
    multi_line: bool = False
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def header(self) -> str | None:
        return header_line(self.schema) if self.has_header else None

    def read(
        self, spark: SparkSession, folder: str, count_lines: bool = True
    ) -> DataFrame:
        """Read all files under a path, compressed or not, as ``line_id``, ``file_name`` and ``line``.

        If the path is another job's output folder, only the current version is read. ``line_id`` is the line number
        within the file. Disabling ``count_lines`` can save a scan, but ``line_id`` is then only guaranteed to increase.
        """
        versions = VersionedFolder(spark, folder)
        path = versions.current().path if versions.exists() else folder
        if self.multi_line:
            return read_csv_records(spark, path, len(self.schema))
        return read_lines(spark, path, count_lines)

    def check(self, lines: DataFrame) -> DataFrame:
        """Validate each line, adding its ``status`` and, for ``accepted`` lines, the typed fields."""
        return self.validate(lines, self.schema).withColumnsRenamed(dict(self.renames))


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _validate_ratings(lines: DataFrame, schema: StructType) -> DataFrame:
    all_in_domain = reduce(and_, map(in_domain, TARGETS))
    return check_csv_records(lines, schema).withColumn(
        "in_domain", when(col("status") == "accepted", all_in_domain)
    )


COMMENTS = FileKind(
    "comments",
    "comment_lines",
    _schema(
        id=TEXT,
        body=TEXT,
        created_utc=SECONDS,
        link_id=TEXT,
        author_flair_text=TEXT,
        retrieved_on=SECONDS,
    ),
    check_json_lines,
    compression="bzip2",
)
SUBMISSIONS = FileKind(
    "submissions",
    "submission_lines",
    _schema(id=TEXT, title=TEXT, selftext=TEXT),
    check_json_lines,
    compression="bzip2",
    renames={"id": "submission_id"},
)
RATINGS = FileKind(
    "ratings",
    "label_lines",
    _schema(input_id=TEXT, labeldem=LABEL, labelgop=LABEL, labeldjt=LABEL),
    _validate_ratings,
    has_header=True,
)
JOINED = FileKind(
    "joined",
    "joined_records",
    _schema(
        input_id=TEXT,
        body=TEXT,
        labeldem=LABEL,
        labelgop=LABEL,
        labeldjt=LABEL,
        created_utc=TEXT,
        link_id=TEXT,
        author_flair_text=TEXT,
        id=TEXT,
        title=TEXT,
    ),
    check_csv_records,
    has_header=True,
    multi_line=True,
)
KINDS = {kind.name: kind for kind in (COMMENTS, SUBMISSIONS, RATINGS, JOINED)}

# Returns a job's raw input lines for the given file kind.
LineSource = Callable[[FileKind], DataFrame]


def with_storage_area(validated_df: DataFrame) -> DataFrame:
    """Add the ``area`` partition column to validated lines. Only quarantined rows keep the raw line text."""
    is_accepted = col("status") == "accepted"
    return validated_df.withColumns(
        {
            "line": when(~is_accepted, col("line")),
            "area": when(is_accepted, "accepted").otherwise("quarantine"),
        }
    )


@dataclass(frozen=True)
class LoadResult:
    """The stored result of validating a delivery.

    A single pass writes both the typed rows (``area=accepted``) and all other lines, unchanged and with their status
    (``area=quarantine``). Both partitions are committed atomically.
    """

    stored: DataFrame

    @classmethod
    def write(cls, validated_df: DataFrame, folder: str) -> Self:
        """Write the result of :meth:`FileKind.check`, including any derived columns added by the caller."""
        return cls(
            Table(validated_df.sparkSession, folder).write(
                with_storage_area(validated_df), partition_by=["area"]
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(Table(spark, folder).read())

    def accepted(self) -> DataFrame:
        """Return ``line_id``, ``file_name`` and the parsed fields of the accepted lines."""
        return self.stored.filter(col("area") == "accepted").drop(
            "area", "status", "line"
        )

    def quarantine(self) -> DataFrame:
        return self.stored.filter(col("area") == "quarantine").select(
            "line_id", "file_name", "status", "line"
        )

    def outcomes(self) -> DataFrame:
        """Return ``line_id``, ``status`` and the parsed fields of every line."""
        return self.stored.drop("area", "file_name", "line")
