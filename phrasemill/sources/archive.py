"""Read the archive, a folder of named Parquet tables with fixed schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.partitioning import (
    repartition_if_small,
    repartition_for_counting,
)
from phrasemill.operators.ranking import latest_rows

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

# The columns that the jobs use. Explicit schemas avoid a schema inference job that reads Parquet footers on each query.
SCHEMAS = {
    "forum_comments": """
        id string, body string, created_utc bigint, link_id string, author_flair_text string, author string,
        community string, parent_id string, score bigint, retrieved_on bigint""",
    "forum_submissions": "id string, title string, selftext string, score bigint, retrieved_on bigint",
    "comment_labels": "input_id string, labeldem int, labelgop int, labeldjt int",
    "comment_lines": _LINES_SCHEMA,
    "submission_lines": _LINES_SCHEMA,
    "label_lines": _LINES_SCHEMA,
    "joined_records": "record_id bigint, file_name string, record_text string",
    "contractions": "bare string, restored string",
    "documents": "doc_id bigint, text string",
}


@dataclass(frozen=True)
class Archive:
    """Reader for the archive tables.

    Comments and submissions have one row per fetch, so their ids are not unique. Ratings have one row per rater.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def comments(self) -> DataFrame:
        return self.table("forum_comments")

    def ratings(self) -> DataFrame:
        return self.table("comment_labels")

    def submissions(self) -> DataFrame:
        return self.table("forum_submissions").withColumnRenamed("id", "submission_id")

    def bodies(self, *columns: str) -> DataFrame:
        """Return ``body`` and the given columns for every comment fetch, partitioned for text cleaning."""
        return repartition_if_small(self.comments().select(*columns, "body"))

    def bodies_to_count(self, *columns: str) -> DataFrame:
        """Return the same rows as :meth:`bodies`, partitioned so that each task's n-gram counts fit in memory."""
        comments = self.comments()
        return repartition_for_counting(comments.select(*columns, "body"), comments)

    def latest_comments(self, *columns: str) -> DataFrame:
        """Return ``id`` and the given columns from the latest fetch of each comment."""
        required_columns = dict.fromkeys(["id", "retrieved_on", *columns])
        return latest_rows(self.comments().select(*required_columns)).select(
            "id", *columns
        )

    def latest_titles(self) -> DataFrame:
        """Return ``submission_id`` and ``title`` from the latest fetch of each submission."""
        fetches = self.submissions().select("submission_id", "title", "retrieved_on")
        return latest_rows(fetches, ["submission_id"]).drop("retrieved_on")
