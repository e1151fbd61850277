"""Predict sentiment for the whole corpus from the rated subset. Comments are deduplicated to their latest fetch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    stack,
    when,
)

from phrasemill.functions.labels import MAIN_TARGET, NEGATIVE, POSITIVE, TASKS
from phrasemill.functions.posts import submission_id, utc_day
from phrasemill.models.logistic import TextModels
from phrasemill.models.naive_bayes import (
    explain_naive_bayes,
    fit_naive_bayes,
    explode_reasons,
    score_naive_bayes,
)
from phrasemill.operators.frequent_terms import count_frequent_terms
from phrasemill.operators.polarity import propagate_polarity
from phrasemill.operators.ranking import latest_rows
from phrasemill.operators.tokenize import with_terms, with_word_array
from phrasemill.operators.vocabulary import Vocabulary
from phrasemill.plans.classifiers import fit_sentiment_models
from phrasemill.plans.documents import fit_vocabulary, rated_examples
from phrasemill.sources.archive import Archive
from phrasemill.storage.scratch import output_folder
from phrasemill.storage.tables import Table

REASONS_PER_DIRECTION = 3

# Inclusive lower bound of each vote score band, in descending order.
SCORE_BANDS = {
    "1000+": 1000,
    "100-999": 100,
    "10-99": 10,
    "1-9": 1,
    "0": 0,
    "negative": -(2**63),
}


def score_latest_comments(
    archive: Archive, models: TextModels, *columns: str
) -> DataFrame:
    """Return ``id``, the given columns and the predicted probabilities for each comment's latest fetch.

    Few comments are fetched twice, so scoring every fetch is cheaper than shuffling all bodies to deduplicate first.
    """
    scored = models.with_scores(archive.bodies("id", "retrieved_on", *columns))
    return latest_rows(scored.drop("body")).drop("retrieved_on")


def run_scoring(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit models on the archive ``source``, save them to ``output/models``, and write scores to ``output/scores``.

    Scoring uses the reloaded models, so the results match what downstream users of the saved models will get.
    """
    archive = Archive(spark, source)
    fit_sentiment_models(archive).save(f"{output}/models")
    scores = score_latest_comments(archive, TextModels.load(spark, f"{output}/models"))
    return Table(spark, f"{output}/scores").write(scores)


def score_comments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict each comment's probabilities of positive and negative sentiment toward the main target."""
    return run_scoring(spark, tables, output_folder(spark, output))


def predicted_sentiment_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Average the predicted probabilities by the UTC day the comment was posted."""
    return _mean_scores(Archive(spark, tables), "created_utc", utc_day())


def predicted_sentiment_by_flair(spark: SparkSession, tables: str) -> DataFrame:
    """Average the predicted probabilities by author flair, without normalizing the flair text."""
    return _mean_scores(
        Archive(spark, tables), "author_flair_text", col("author_flair_text")
    )


def predicted_sentiment_by_submission(spark: SparkSession, tables: str) -> DataFrame:
    """Average the predicted probabilities by submission, and join its latest title."""
    archive = Archive(spark, tables)
    return archive.latest_titles().join(
        _mean_scores(archive, "link_id", submission_id()), "submission_id"
    )


def predicted_sentiment_by_score(spark: SparkSession, tables: str) -> DataFrame:
    """Average the predicted probabilities by the comment's vote score band, and separately by its submission's."""
    archive = Archive(spark, tables)
    scored = score_latest_comments(
        archive, fit_sentiment_models(archive), "score", "link_id"
    )
    # Pre-aggregate to avoid skew: even a huge thread contributes only a few rows to the submission join.
    thread_totals = scored.groupBy(
        submission_id(), _score_band().alias("own_band")
    ).agg(
        count("*").alias("comments"),
        *(F.sum(f"p_{task}").alias(task) for task in TASKS),
    )
    submission_scores = latest_rows(
        archive.submissions().select("submission_id", "score", "retrieved_on"),
        ["submission_id"],
    )
    bands = stack(lit(2), lit("comment"), "own_band", lit("submission"), _score_band())
    means = ((F.sum(task) / F.sum("comments")).alias(f"mean_{task}") for task in TASKS)
    return (
        thread_totals.join(submission_scores, "submission_id", "left")
        .select(bands.alias("score_kind", "score_band"), "comments", *TASKS)
        .groupBy("score_kind", "score_band")
        .agg(F.sum("comments").alias("comment_count"), *means)
    )


def naive_bayes_sentiment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save a reproducible naive Bayes baseline, and return each comment's log odds for both labels."""
    archive = Archive(spark, tables)
    model, vocabulary = _fit_baseline(archive, output)
    scored = score_naive_bayes(
        _count_vectors(archive, vocabulary), model, vocabulary, TASKS
    )
    latest_log_odds = (
        max_by(f"{task}_log_odds", "retrieved_on").alias(f"{task}_log_odds")
        for task in TASKS
    )
    return scored.groupBy("id").agg(*latest_log_odds)


def sentiment_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three terms raising and the top three lowering the baseline log odds, per comment and label."""
    archive = Archive(spark, tables)
    model, vocabulary = _fit_baseline(archive)
    count_vectors = _count_vectors(archive, vocabulary)
    explained = explain_naive_bayes(
        count_vectors, model, vocabulary, TASKS, REASONS_PER_DIRECTION
    )
    reasons = explode_reasons(
        latest_rows(explained.drop("vector")),
        model,
        vocabulary,
        TASKS,
        REASONS_PER_DIRECTION,
    )
    reasons_with_terms = reasons.join(
        broadcast(vocabulary.entries.select("term_index", "term")), "term_index"
    )
    return reasons_with_terms.select(
        "id", "task", "direction", "place", "term", "occurrences", "contribution"
    )


def word_polarity_propagation(spark: SparkSession, tables: str) -> DataFrame:
    """Propagate polarity by co-occurrence to every frequent word, including those absent from rated comments."""
    archive = Archive(spark, tables)
    seed_labels = (
        archive.ratings()
        .filter(col(MAIN_TARGET).between(NEGATIVE, POSITIVE))
        .groupBy(col("input_id").alias("id"))
        .agg(avg(MAIN_TARGET).alias("anchor"))
    )
    comments = with_word_array(
        archive.latest_comments("body").join(seed_labels, "id", "left")
    )
    return propagate_polarity(
        comments.select("anchor", array_distinct("words").alias("words"))
    )


def _mean_scores(archive: Archive, column: str, group_key: Column) -> DataFrame:
    scored = score_latest_comments(archive, fit_sentiment_models(archive), column)
    means = (avg(f"p_{task}").alias(f"mean_{task}") for task in TASKS)
    return scored.groupBy(group_key).agg(count("*").alias("comment_count"), *means)


def _score_band() -> Column:
    bands = (
        when(col("score") >= min_score, name) for name, min_score in SCORE_BANDS.items()
    )
    return coalesce(*bands, lit("unknown"))


def _fit_baseline(
    archive: Archive, output: str | None = None
) -> tuple[DataFrame, Vocabulary]:
    with rated_examples(archive) as examples:
        vocabulary = fit_vocabulary(count_frequent_terms(examples), output)
        model_table = Table(
            archive.spark, output_folder(archive.spark, output, "likelihoods")
        )
        return (
            model_table.write(fit_naive_bayes(examples, vocabulary, TASKS)),
            vocabulary,
        )


def _count_vectors(archive: Archive, vocabulary: Vocabulary) -> DataFrame:
    return vocabulary.vectorize(with_terms(archive.bodies("id", "retrieved_on"))).drop(
        "body", "terms"
    )
