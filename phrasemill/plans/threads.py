"""Join the archive's ratings, comments and submissions, audit their join keys, and trace reply chains."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from phrasemill.functions.labels import TARGETS
from phrasemill.functions.posts import submission_id
from phrasemill.operators.joins import COMMENT_COLUMNS, join_ratings, join_submissions
from phrasemill.operators.reply_chains import trace_roots
from phrasemill.sources.archive import Archive


def labeled_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Join every fetch of a comment to each of its ratings."""
    archive = Archive(spark, tables)
    return join_ratings(
        archive.comments().select(*COMMENT_COLUMNS),
        archive.ratings().select("input_id", *TARGETS),
    )


def comments_with_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Join every fetch of a comment to the title from every fetch of its submission."""
    archive = Archive(spark, tables)
    joined = join_submissions(
        archive.comments().select(*COMMENT_COLUMNS),
        archive.submissions().select("submission_id", "title"),
    )
    return joined.select(
        "id", "body", "created_utc", "author_flair_text", "submission_id", "title"
    )


def join_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows that each of four candidate joins would drop or duplicate.

    Only per-key row counts are joined, so the audit stays cheap even when the full join has a large fan-out.
    """
    archive = Archive(spark, tables)
    comments = archive.comments()
    rating_counts = _count_by_key(archive.ratings(), col("input_id"))
    submission_counts = _count_by_key(archive.submissions(), col("submission_id"))
    joins = {
        "rating_comment": (rating_counts, _count_by_key(comments, col("id"))),
        "rating_submission": (rating_counts, submission_counts),
        "comment_submission_raw": (
            _count_by_key(comments, col("link_id")),
            submission_counts,
        ),
        "comment_submission": (
            _count_by_key(comments, submission_id()),
            submission_counts,
        ),
    }
    return reduce(
        DataFrame.unionByName,
        (_audit_join(name, left, right) for name, (left, right) in joins.items()),
    )


def reply_roots(spark: SparkSession, tables: str) -> DataFrame:
    """Return each comment's root comment, its reply depth, and whether its reply chain is broken."""
    return trace_roots(Archive(spark, tables).latest_comments("parent_id"))


def _count_by_key(rows: DataFrame, key: Column) -> DataFrame:
    return rows.groupBy(key.alias("key")).count()


def _audit_join(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    left_count = col("count")
    right_count = col("partners")
    metrics = {
        "left_rows": F.sum(left_count),
        "unmatched_rows": F.sum(when(right_count.isNull(), left_count)),
        "multiplied_rows": F.sum(when(right_count > 1, left_count)),
        "joined_rows": F.sum(left_count * right_count),
        "largest_key_rows": F.max(left_count * right_count),
    }
    return left.join(
        right.withColumnRenamed("count", "partners"), "key", "left"
    ).select(
        lit(name).alias("join_name"),
        *(zeroifnull(metric).alias(column) for column, metric in metrics.items())
    )
