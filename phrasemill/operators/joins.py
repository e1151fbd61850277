"""Join ratings, comments and submissions. IDs must match exactly, and duplicate IDs yield one row per matching pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from phrasemill.functions.labels import TARGETS
from phrasemill.functions.posts import submission_id
from phrasemill.operators.partitioning import fits_broadcast
from phrasemill.operators.skew import join_lookup, join_pairs
from phrasemill.storage.scratch import materialize

COMMENT_COLUMNS = ("id", "body", "created_utc", "link_id", "author_flair_text")


def join_ratings(comments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join comments to ratings on ``id = input_id``, adding the three label columns."""
    return join_pairs(
        comments, ratings.select(col("input_id").alias("id"), *TARGETS), "id"
    )


def join_submissions(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Inner join comments to every row of their linked submission, adding ``submission_id`` and ``title``."""
    keyed_comments = comments.withColumn("submission_id", submission_id())
    return join_pairs(
        keyed_comments, submissions.select("submission_id", "title"), "submission_id"
    )


def join_titles(
    comments: DataFrame, titles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join comments to all columns of ``titles``, which must have one row per ``submission_id``."""
    return join_lookup(
        comments.withColumn("submission_id", submission_id()),
        titles,
        "submission_id",
        how,
    )


def join_by_link(
    ratings: DataFrame, comments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return rated comments with their submission title, in the ten-column schema of the joined CSV."""
    rated_comments = join_ratings(comments.select(*COMMENT_COLUMNS), ratings)
    if not fits_broadcast(submissions.select("submission_id", "title")):
        # Without a broadcast, the second join reads its input twice, first to detect hot keys.
        rated_comments = materialize(rated_comments, "rated")
    return join_submissions(rated_comments, submissions).select(
        col("id").alias("input_id"),
        "body",
        *TARGETS,
        col("created_utc").cast("string"),
        "link_id",
        "author_flair_text",
        "id",
        "title",
    )


def join_by_same_id(
    ratings: DataFrame, comments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Inner join each rating to both the submission and the comment that share its ID.

    Few IDs match a submission, so that join runs first to shrink the input of the join with comments.
    """
    rated_titles = join_ratings(
        submissions.select(col("submission_id").alias("id"), "title"), ratings
    )
    return join_pairs(comments.select(*COMMENT_COLUMNS), rated_titles, "id").select(
        col("id").alias("input_id"),
        *TARGETS,
        col("id").alias("submission_id"),
        "title",
        *COMMENT_COLUMNS,
    )
