"""Run the streaming jobs. Each query replays the archive through a job and returns its final stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phrasemill.functions import vectors
from phrasemill.functions.labels import MAIN_TARGET
from phrasemill.models.logistic import TextModels
from phrasemill.operators.partitioning import cores
from phrasemill.plans.classifiers import fit_sentiment_models
from phrasemill.plans.documents import rated_vocabulary
from phrasemill.sources.archive import SCHEMAS, Archive
from phrasemill.sources.delivery import COMMENTS
from phrasemill.sources.lines import stream_lines
from phrasemill.storage import files
from phrasemill.storage.scratch import output_folder
from phrasemill.streaming.arrivals import read_parquet_stream, replay
from phrasemill.streaming.enrichment import (
    AttachTitles,
    Featurize,
    SanitizeDumps,
    ScoreComments,
)
from phrasemill.streaming.stateful import (
    DailyTopBigrams,
    LatestComments,
    JoinRatings,
    RunningVocabulary,
)


def run_stream_sanitize(
    spark: SparkSession, source: str, output: str, follow: bool = False
) -> DataFrame:
    """Clean the comment dumps that have landed in ``source`` since the last run; ``follow`` keeps waiting for more."""
    return SanitizeDumps(spark, output).run(
        stream_lines(spark, source, cores(spark)), follow=follow
    )


def run_stream_scoring(
    spark: SparkSession, source: str, output: str, models: str, follow: bool = False
) -> DataFrame:
    """Score new Parquet comment files in ``source`` with saved models; ``follow`` keeps waiting for more."""
    comments = read_parquet_stream(
        spark, source, SCHEMAS["forum_comments"], cores(spark)
    )
    return ScoreComments(spark, output, TextModels.load(spark, models)).run(
        comments, follow=follow
    )


def stream_sanitize_dump(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the parsed text and n-grams for each accepted line of the streamed comment dump."""
    lines = replay(
        Archive(spark, tables), COMMENTS.archive_table, "line_id", "file_name", "line"
    )
    return (
        SanitizeDumps(spark, _new_job_folder(spark, output))
        .run(lines)
        .drop("file_name")
    )


def stream_comment_titles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join each streamed comment to its submission's latest title, dropping unmatched comments."""
    job = AttachTitles(
        spark, _new_job_folder(spark, output), Archive(spark, tables).latest_titles()
    )
    return job.run(_replay_comments(spark, tables, "id", "retrieved_on", "link_id"))


def stream_ratings_meet_comments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join each streamed rating to every streamed fetch of its comment, and add both training labels."""
    archive = Archive(spark, tables)
    ratings = replay(archive, "comment_labels", "input_id", MAIN_TARGET)
    comments = _replay_comments(spark, tables, "id", "retrieved_on", "body")
    return JoinRatings(spark, _new_job_folder(spark, output)).run(ratings, comments)


def stream_latest_comments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate out-of-order fetches to the latest cleaned row per comment."""
    comments = _replay_comments(spark, tables, "id", "retrieved_on", "score", "body")
    return LatestComments(spark, _new_job_folder(spark, output)).run(comments)


def stream_vocabulary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the vocabulary from running term counts. The final result matches a batch fit on the whole corpus."""
    job = RunningVocabulary(spark, _new_job_folder(spark, output))
    job.run(_replay_comments(spark, tables, "body"))
    return job.vocabulary().entries.drop("term_index")


def stream_featurize(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Encode streamed comments as ``term:count`` pairs with the rated vocabulary, and count out-of-vocabulary terms."""
    job = Featurize(
        spark, _new_job_folder(spark, output), rated_vocabulary(Archive(spark, tables))
    )
    featurized = job.run(_replay_comments(spark, tables, "id", "retrieved_on", "body"))
    return job.vocabulary.spell_out(featurized).select(
        "id",
        "retrieved_on",
        "features",
        (col("term_count") - vectors.total_count("vector")).alias("unknown_count"),
    )


def stream_daily_top_bigrams(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the ten most frequent bigrams per day, updated as late comments arrive."""
    comments = _replay_comments(spark, tables, "created_utc", "body")
    return DailyTopBigrams(spark, _new_job_folder(spark, output)).run(comments)


def stream_score_comments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict each streamed comment's probabilities of positive and negative sentiment with pretrained models."""
    job = ScoreComments(
        spark,
        _new_job_folder(spark, output),
        fit_sentiment_models(Archive(spark, tables)),
    )
    return job.run(_replay_comments(spark, tables, "id", "retrieved_on", "body"))


def _replay_comments(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return replay(Archive(spark, tables), "forum_comments", *columns)


def _new_job_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, raising if it already exists.

    A replay starts from the archive's first row, so resuming an earlier job would process rows twice.
    """
    folder = output_folder(spark, output, "stream")
    if files.exists(spark, folder):
        raise FileExistsError(
            f"{folder} holds an earlier replay; use another output folder"
        )
    return folder
