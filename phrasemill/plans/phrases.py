"""Word and phrase statistics by community, thread, month, label and topic."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    inline,
    lit,
    product,
    signum,
    split,
    struct,
    trunc,
    try_divide,
    when,
)

from phrasemill.functions import ngrams
from phrasemill.functions.labels import TASKS
from phrasemill.functions.posts import format_year_month, submission_id, utc_day
from phrasemill.models.topics import write_topics
from phrasemill.operators.counting import count_parsed_phrases, count_parsed_terms
from phrasemill.operators.frequent_terms import count_frequent_terms
from phrasemill.operators.leading_ngrams import count_top_ngrams
from phrasemill.operators.partitioning import estimate_counting_partitions
from phrasemill.operators.ranking import (
    count_top_items,
    partition_groups,
    latest_rows,
    top_per_group,
)
from phrasemill.operators.skew import join_lookup
from phrasemill.operators.tokenize import with_ngrams, with_parsed
from phrasemill.operators.vocabulary import MIN_DOCUMENTS
from phrasemill.plans.documents import fit_vocabulary, rated_examples, stored_corpus
from phrasemill.sources.archive import Archive
from phrasemill.storage.scratch import materialize, output_folder

TERMS_PER_COMMUNITY = 20
PHRASES_PER_SUBMISSION = 5
RISING_TERMS_PER_MONTH = 50


def top_terms_by_community(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent unigrams, bigrams and trigrams per community, counting every fetch."""
    bodies = Archive(spark, tables).bodies_to_count("community")
    counts = count_top_ngrams(bodies, "community", TERMS_PER_COMMUNITY)
    top_terms = top_per_group(
        counts, ["community", "n"], "occurrences", "term", TERMS_PER_COMMUNITY
    )
    return top_terms.select(
        "community",
        "n",
        "place",
        col("term").alias("ngram"),
        "occurrences",
        "documents",
    )


def top_phrases_by_submission(spark: SparkSession, tables: str) -> DataFrame:
    """Return each thread's title and top 5 phrases (bigrams and trigrams) by document frequency.

    Only the latest fetch of each comment is counted.
    """
    archive = Archive(spark, tables)
    latest = materialize(
        archive.latest_comments("link_id", "body").select(
            "id", submission_id(), "body"
        ),
        "latest",
    )
    comment_ngrams = with_ngrams(
        partition_groups(latest, "submission_id", estimate_counting_partitions(latest)),
        2,
        3,
    )
    candidates = count_top_items(
        comment_ngrams, "submission_id", "ngrams", PHRASES_PER_SUBMISSION
    )
    counts = candidates.withColumnsRenamed({"item": "phrase", "rows": "documents"})
    top_phrases = top_per_group(
        counts, ["submission_id"], "documents", "phrase", PHRASES_PER_SUBMISSION
    )
    joined = top_phrases.join(archive.latest_titles(), "submission_id")
    return joined.select("submission_id", "place", "title", "phrase", "documents")


def rising_terms_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Return each month's top 50 terms by month-over-month growth in document frequency, with add-one smoothing.

    A month is included only if the previous month has documents.
    """
    archive = Archive(spark, tables)
    month = trunc(utc_day(), "month").alias("month")
    # A non-nullable month stops Spark from adding a null filter to one side of the join below, so both sides reuse
    # the same shuffle.
    bodies = archive.bodies_to_count("created_utc").select(
        coalesce(month, lit(date.max)).alias("month"), "body"
    )
    counts = count_parsed_terms(with_parsed(bodies), by=["month"]).drop("occurrences")

    # Only frequent terms are reshuffled; the previous month's counts are already partitioned by the join key.
    frequent = counts.filter(col("documents") >= MIN_DOCUMENTS).withColumn(
        "previous_month", add_months("month", -1)
    )
    previous_counts = counts.toDF("previous_month", "term", "previous_documents")
    term_growth = (
        frequent.hint("shuffle_hash")
        .join(previous_counts, ["previous_month", "term"], "left")
        .fillna({"previous_documents": 0})
        .withColumn("growth", (col("documents") + 1) / (col("previous_documents") + 1))
    )
    following_months = (
        archive.comments().select(add_months(month, 1).alias("month")).distinct()
    )
    top_terms = top_per_group(
        term_growth, ["month"], "growth", "term", RISING_TERMS_PER_MONTH
    ).join(following_months, "month")
    return top_terms.select(
        format_year_month(col("month")),
        "place",
        "term",
        "documents",
        "previous_documents",
        "growth",
    )


def term_label_association(spark: SparkSession, tables: str) -> DataFrame:
    """Return the chi-square statistic and direction of association for each rated vocabulary term and each label."""
    label_counts = count("*").alias("examples"), *(
        count_if(col(task) == 1).alias(task) for task in TASKS
    )
    with rated_examples(Archive(spark, tables)) as examples:
        vocabulary = fit_vocabulary(count_frequent_terms(examples)).entries.select(
            "term"
        )
        totals = examples.select(*label_counts).first()
        doc_terms = examples.select(
            explode(array_distinct("terms")).alias("term"), *TASKS
        )
        term_counts = materialize(
            doc_terms.join(broadcast(vocabulary), "term")
            .groupBy("term")
            .agg(*label_counts),
            "terms",
        )
    term_stats = term_counts.select(
        "term", inline(array(*(_chi_square_test(task, totals) for task in TASKS)))
    )
    return term_stats.select(
        "task", "term", "with_label", "without_label", "chi_square", "direction"
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lift of each bigram and trigram that appears in at least 5 documents.

    Lift is the ratio of observed occurrences to those expected from the relative frequencies of the phrase's words.
    """
    counts = count_parsed_phrases(with_parsed(Archive(spark, tables).bodies_to_count()))
    # Rare phrases are only needed for the totals, so collapse them into one null-keyed row per n-gram size.
    phrase = when(col("documents") >= MIN_DOCUMENTS, col("term")).alias("phrase")
    sum_exprs = (F.sum(column).alias(column) for column in ("occurrences", "documents"))
    counts = materialize(
        counts.groupBy(phrase, ngrams.item_count("term").alias("n")).agg(*sum_exprs),
        "phrases",
    )
    totals = dict(counts.groupBy("n").sum("occurrences").collect())
    total_ngrams = element_at(
        array(*(lit(float(totals.get(n, 0))) for n in ngrams.NGRAM_SIZES)), col("n")
    )

    frequent = counts.filter("phrase IS NOT NULL")
    word_freqs = frequent.filter("n = 1").select(
        col("phrase").alias("word"), (col("occurrences") / total_ngrams).alias("share")
    )
    phrase_words = frequent.filter("n > 1").withColumn(
        "word", explode(split("phrase", " "))
    )
    expected = (
        join_lookup(phrase_words, word_freqs, "word", "left")
        .groupBy(counts.columns)
        .agg(product("share").alias("share"))
    )
    return expected.select(
        *counts.columns, (total_ngrams * col("share")).alias("expected_occurrences")
    ).withColumn("lift", col("occurrences") / col("expected_occurrences"))


def comment_topics(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each comment's dominant topic and its top terms, fitted on the count vectors of the latest fetches."""
    output = output_folder(spark, output)
    with stored_corpus(
        Archive(spark, tables), "id", "retrieved_on", "link_id"
    ) as documents:
        vocabulary = fit_vocabulary(count_frequent_terms(documents), output)
        # Deduplicate before vectorizing, because text is smaller to shuffle than vectors.
        texts = documents.select("id", "retrieved_on", submission_id(), "parsed")
        latest = latest_rows(
            texts.repartition(estimate_counting_partitions(texts), "id")
        ).withColumn("terms", ngrams.terms("parsed"))
        return write_topics(vocabulary.vectorize(latest), vocabulary, output)


def _chi_square_test(task: str, totals: Row) -> Column:
    """Compute Pearson's chi-square for the 2x2 term-by-label contingency table from its marginals and one cell."""
    n_total = totals["examples"]
    n_label = totals[task]
    n_term, n_joint = col("examples"), col(task)
    # Use decimals: products of counts can overflow 64 bits, and the sign of their difference must be exact.
    determinant = (
        n_joint.cast("decimal(19)") * n_total - n_term.cast("decimal(19)") * n_label
    )
    marginal_product = (
        n_term.cast("double") * (n_total - n_term) * n_label * (n_total - n_label)
    )
    return struct(
        lit(task).alias("task"),
        n_joint.alias("with_label"),
        (n_term - n_joint).alias("without_label"),
        try_divide(F.pow(determinant, 2) * n_total, marginal_product).alias(
            "chi_square"
        ),
        signum(determinant).cast("int").alias("direction"),
    )
