"""Per-comment feature arrays: n-grams, optionally enriched with author communities or submission title terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from phrasemill.functions.posts import author_or_null
from phrasemill.operators.joins import join_titles
from phrasemill.operators.skew import join_lookup
from phrasemill.operators.tokenize import (
    explode_ngrams,
    coalesce_to_empty_array,
    with_terms,
    with_tokens,
)
from phrasemill.sources.archive import Archive
from phrasemill.storage.scratch import output_folder
from phrasemill.storage.tables import Table


def with_community_features(comments: DataFrame, activity: DataFrame) -> DataFrame:
    """Add a ``features`` array: the body's ``terms``, then ``community:<name>`` for the author's ``communities``.

    ``communities`` lists every community the author posted in according to ``activity``. It is empty for unknown and
    deleted accounts.
    """
    author_communities = (
        activity.select(author_or_null(), "community")
        .dropna()
        .groupBy("author")
        .agg(sort_array(collect_set("community")).alias("communities"))
    )
    joined = join_lookup(comments, author_communities, "author", "left").withColumn(
        "communities", coalesce_to_empty_array("communities")
    )
    return with_terms(joined).withColumn(
        "features", concat("terms", _add_prefix("communities", "community:"))
    )


def with_title_features(comments: DataFrame, titles: DataFrame) -> DataFrame:
    """Add a ``features`` array: the body's ``terms``, then ``title:<term>`` for each of the ``title_terms``.

    Comments with no matching submission in ``titles`` are dropped. Titles are tokenized once, before the join. Bodies
    are tokenized after it, so that raw text is shuffled instead of n-grams.
    """
    joined = join_titles(
        comments, with_terms(titles, "title", "title_terms").drop("title")
    )
    return with_terms(joined).withColumn(
        "features", concat("terms", _add_prefix("title_terms", "title:"))
    )


def token_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each comment's legacy tokens into rows with their position. Use ``with_tokens`` to get an array."""
    comments = with_tokens(
        Archive(spark, tables).bodies("id", "retrieved_on").dropna(subset="body")
    )
    return comments.select(
        "id", "retrieved_on", posexplode_outer("tokens").alias("token_no", "token")
    )


def term_arrays(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each comment's terms as an array, and return them as a space-separated string with a term count."""
    comments = with_terms(Archive(spark, tables).bodies("id"))
    comment_terms = comments.select(
        "id", when(col("body").isNotNull(), col("terms")).alias("terms")
    )
    stored = Table(spark, output_folder(spark, output, "terms")).write(comment_terms)
    term_count = coalesce(array_size("terms"), lit(0)).alias("term_count")
    return stored.select("id", array_join("terms", " ").alias("terms"), term_count)


def ngram_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    """Return every n-gram with its sentence index and first word's position, to trace features back to the text."""
    return explode_ngrams(Archive(spark, tables).bodies("id", "retrieved_on"))


def community_term_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """Return each comment's terms followed by the communities its author has posted in."""
    archive = Archive(spark, tables)
    return with_community_features(
        archive.bodies("id", "author"), archive.comments()
    ).select(
        "id",
        array_join("features", " ").alias("features"),
        size("terms").alias("term_count"),
        size("communities").alias("community_count"),
    )


def title_context_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each comment's terms followed by its submission's latest title terms, with a count of shared terms."""
    archive = Archive(spark, tables)
    return with_title_features(
        archive.bodies("id", "link_id"), archive.latest_titles()
    ).select(
        "id",
        "submission_id",
        array_join("features", " ").alias("features"),
        size(array_intersect("terms", "title_terms")).alias("shared_terms"),
    )


def _add_prefix(items: str, prefix: str) -> Column:
    return transform(items, lambda item: concat(lit(prefix), item))
