"""Reports on the human ratings. All ratings are counted, including duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from phrasemill.functions.labels import (
    MAIN_TARGET,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    TARGETS,
    flags,
    in_domain,
)
from phrasemill.functions.posts import submission_id, utc_day
from phrasemill.operators.ranking import latest_rows
from phrasemill.operators.reply_chains import trace_roots
from phrasemill.operators.skew import join_lookup
from phrasemill.sources.archive import Archive

_VERDICTS = {"positives": POSITIVE, "neutrals": NEUTRAL, "negatives": NEGATIVE}
_LEANINGS = ("positives", "negatives")


def label_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot each rating's three labels into rows and add the positive and negative training labels."""
    return _unpivot_labels(Archive(spark, tables).ratings()).withColumns(
        flags("label_value")
    )


def label_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the frequency of each label value per target, including null and out-of-domain values."""
    ratings = Archive(spark, tables).ratings()
    return (
        _unpivot_labels(ratings)
        .groupBy("label_name", "label_value")
        .agg(count("*").alias("ratings"), count_distinct("input_id").alias("rated_ids"))
        .withColumn(
            "rating_share", col("ratings") / ratings.select(count("*")).scalar()
        )
        .withColumn("in_domain", in_domain("label_value"))
    )


def label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return label counts and a conflict flag per target for each comment rated more than once."""
    multi_rated = _count_labels_per_comment(
        Archive(spark, tables).ratings(), *_VERDICTS
    ).filter(col("ratings") > 1)
    return multi_rated.select("input_id", _explode_targets(*_VERDICTS)).withColumns(
        {
            "unusable": col("ratings") - sum(map(col, _VERDICTS)),
            "conflicting": sum(
                (col(sentiment) > 0).cast("int") for sentiment in _VERDICTS
            )
            > 1,
        }
    )


def rater_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Return inter-rater agreement per target, an upper bound on classifier performance.

    Only comments with at least two positive, neutral or negative labels are included. ``agreement`` is the probability
    that two labels on the same comment match, and ``alpha`` is Krippendorff's alpha, which corrects it for chance.
    Both are computed from counts, without generating pairs.
    """
    rating_count = col("ratings").cast("double")
    matching_pairs = sum(F.pow(sentiment, 2) for sentiment in _VERDICTS) - rating_count
    totals = (
        _count_labels_per_comment(Archive(spark, tables).ratings(), *_VERDICTS)
        .select(_explode_targets(*_VERDICTS))
        .withColumn("ratings", sum(map(col, _VERDICTS)))
        .filter(rating_count > 1)
        .groupBy("label_name")
        .agg(
            count("*").alias("comment_count"),
            (F.sum(matching_pairs / (rating_count - 1)) / F.sum("ratings")).alias(
                "agreement"
            ),
            *(F.sum(column).alias(column) for column in ("ratings", *_VERDICTS)),
        )
    )
    chance_agreement = matching_pairs / (rating_count * (rating_count - 1))
    alpha = try_divide(col("agreement") - chance_agreement, 1 - chance_agreement).alias(
        "alpha"
    )
    return totals.select("label_name", "comment_count", "ratings", "agreement", alpha)


def rated_comment_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Return rated comments whose body changed between fetches, causing joins to pair labels with unrated text."""
    archive = Archive(spark, tables)
    rating_counts = _count_labels_per_comment(archive.ratings()).withColumnRenamed(
        "input_id", "id"
    )
    versions = (
        join_lookup(
            archive.comments().select("id", "retrieved_on", "body"), rating_counts, "id"
        )
        .groupBy("id", "ratings", "body")
        .agg(
            count("*").alias("fetches"),
            F.min("retrieved_on").alias("first"),
            F.max("retrieved_on").alias("last"),
        )
    )
    edit_histories = versions.groupBy("id", "ratings").agg(
        F.sum("fetches").alias("fetches"),
        count("*").alias("versions"),
        min_by("body", "first").alias("first_body"),
        max_by("body", "last").alias("latest_body"),
    )
    return edit_histories.filter(col("versions") > 1)


def rated_sentiment_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return net rated sentiment per target, grouped by the UTC day the comment was posted."""
    return _sentiment_by(Archive(spark, tables), "utc_day", utc_day())


def rated_sentiment_by_flair(spark: SparkSession, tables: str) -> DataFrame:
    """Return net rated sentiment per target, grouped by the author's raw flair text."""
    return _sentiment_by(
        Archive(spark, tables), "author_flair_text", col("author_flair_text")
    )


def rated_sentiment_by_submission(spark: SparkSession, tables: str) -> DataFrame:
    """Return net rated sentiment toward the main target for each submission, with its latest title."""
    archive = Archive(spark, tables)
    sentiment = _sentiment_by(archive, "submission_id", submission_id()).filter(
        col("label_name") == MAIN_TARGET
    )
    return archive.latest_titles().join(sentiment.drop("label_name"), "submission_id")


def rated_sentiment_by_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Return net rated sentiment per target, grouped by reply depth. The depth is null for broken reply chains."""
    archive = Archive(spark, tables)
    depths = trace_roots(archive.latest_comments("parent_id")).select(
        col("id").alias("input_id"),
        when(~col("broken_chain"), col("reply_depth")).alias("reply_depth"),
    )
    return _net_sentiment(
        depths.join(
            _count_labels_per_comment(archive.ratings(), *_LEANINGS), "input_id"
        ),
        "reply_depth",
    )


def _unpivot_labels(ratings: DataFrame) -> DataFrame:
    return ratings.unpivot("input_id", list(TARGETS), "label_name", "label_value")


def _count_labels_per_comment(ratings: DataFrame, *sentiments: str) -> DataFrame:
    """Count ``ratings`` per ``input_id``, with one more count per target and sentiment, e.g. ``labeldem_positives``."""
    count_exprs = (
        count_if(col(target) == _VERDICTS[sentiment]).alias(f"{target}_{sentiment}")
        for target in TARGETS
        for sentiment in sentiments
    )
    return ratings.groupBy("input_id").agg(count("*").alias("ratings"), *count_exprs)


def _explode_targets(*sentiments: str) -> Column:
    def build_target_struct(target: str) -> Column:
        count_exprs = (
            col(f"{target}_{sentiment}").alias(sentiment) for sentiment in sentiments
        )
        return struct(lit(target).alias("label_name"), "ratings", *count_exprs)

    return inline(array(*map(build_target_struct, TARGETS)))


def _sentiment_by(archive: Archive, name: str, group_key: Column) -> DataFrame:
    """Aggregate ratings by the ``group_key`` of each comment's latest fetch, deduplicating only rated comments."""
    label_counts = _count_labels_per_comment(archive.ratings(), *_LEANINGS)
    fetches = archive.comments().select(
        col("id").alias("input_id"), "retrieved_on", group_key.alias(name)
    )
    return _net_sentiment(
        latest_rows(join_lookup(fetches, label_counts, "input_id"), ["input_id"]), name
    )


def _net_sentiment(label_counts: DataFrame, by: str) -> DataFrame:
    count_columns = [
        "ratings",
        *(f"{target}_{sentiment}" for target in TARGETS for sentiment in _LEANINGS),
    ]
    return (
        label_counts.groupBy(by)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .select(by, _explode_targets(*_LEANINGS))
        .withColumn(
            "net_sentiment", (col("positives") - col("negatives")) / col("ratings")
        )
    )
