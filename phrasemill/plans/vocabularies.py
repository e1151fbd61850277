"""Term counts, vocabularies and count vectors for the archive. Each fetch of a comment is a separate document."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    try_divide,
    when,
)

from phrasemill.functions import ngrams, vectors
from phrasemill.functions.labels import TASKS
from phrasemill.functions.posts import utc_month
from phrasemill.operators.counting import count_parsed_terms, count_items
from phrasemill.operators.frequent_terms import count_frequent_terms
from phrasemill.operators.term_count_store import TermCountStore
from phrasemill.operators.tokenize import with_parsed, with_terms
from phrasemill.operators.vocabulary import MAX_SIZE, MIN_DOCUMENTS, Vocabulary
from phrasemill.plans.deliveries import load_accepted_rows
from phrasemill.plans.documents import (
    fit_vocabulary,
    rated_examples,
    rated_vocabulary,
    stored_corpus,
)
from phrasemill.sources.archive import Archive
from phrasemill.sources.delivery import COMMENTS
from phrasemill.storage.scratch import output_folder
from phrasemill.storage.tables import Table

FLOORS = (1, 2, 3, 5, 10, 20, 50, 100)


def write_vectors(
    documents: DataFrame, counts: DataFrame, output: str, binary: bool = False
) -> tuple[DataFrame, Vocabulary]:
    """Fit ``output/vocabulary`` from the term counts and write the vectorized documents to ``output/vectors``."""
    vocabulary = Vocabulary.fit(counts, f"{output}/vocabulary")
    vectorized = vocabulary.vectorize(documents, binary=binary).drop("terms")
    return (
        Table(documents.sparkSession, f"{output}/vectors").write(vectorized),
        vocabulary,
    )


def sweep_min_doc_frequencies(
    counts: DataFrame, thresholds: tuple[int, ...] = FLOORS, max_size: int = MAX_SIZE
) -> DataFrame:
    """Compute the vocabulary size and the share of occurrences covered for each minimum document frequency.

    No vocabulary is fitted. Terms with equal occurrence counts are interchangeable, so a histogram is sufficient, and
    its size grows only with the square root of the corpus size.
    """
    # Threshold 0 includes every term and provides the total. A zero-count row preserves thresholds that no term meets.
    all_thresholds = lit([0, *thresholds])
    buckets = counts.groupBy(
        "occurrences", least("documents", lit(max(thresholds))).alias("documents")
    ).count()
    placeholder_row = counts.sparkSession.range(1).select(
        lit(0), lit(max(thresholds)), lit(0)
    )
    histogram = (
        buckets.union(placeholder_row)
        .withColumn("min_documents", explode(all_thresholds))
        .filter(col("documents") >= col("min_documents"))
        .groupBy("min_documents", "occurrences")
        .agg(F.sum("count").alias("terms"))
    )
    running_total = F.sum("terms").over(
        Window.partitionBy("min_documents").orderBy(desc("occurrences"))
    )
    retained_count = least(running_total, lit(max_size)) - least(
        running_total - col("terms"), lit(max_size)
    )
    sizes = (
        histogram.withColumn("kept", retained_count)
        .groupBy("min_documents")
        .agg(
            F.sum("terms").alias("qualifying_terms"),
            F.sum("kept").alias("vocabulary_size"),
            F.sum(col("kept") * col("occurrences")).alias("covered_occurrences"),
            F.sum(col("terms") * col("occurrences")).alias("admitted"),
        )
    )
    coverage = try_divide(
        "covered_occurrences", F.max("admitted").over(Window.partitionBy())
    )
    return (
        sizes.withColumn("coverage", coverage)
        .filter(col("min_documents") > 0)
        .drop("admitted")
    )


def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Return the occurrence count and document frequency of every term in the corpus."""
    return count_parsed_terms(with_parsed(Archive(spark, tables).bodies_to_count()))


def corpus_vocabulary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the corpus vocabulary: the 262,144 most frequent terms that appear in at least 5 documents."""
    with stored_corpus(Archive(spark, tables)) as documents:
        return fit_vocabulary(count_frequent_terms(documents), output).entries


def count_vectors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a sparse count vector for each document and return it as ``index:count`` pairs."""
    with stored_corpus(Archive(spark, tables), "id") as documents:
        counts = count_frequent_terms(documents)
        vectors_df, vocabulary = write_vectors(
            documents.drop("parsed"), counts, output_folder(spark, output)
        )
    return vectors_df.select(
        "id",
        lit(len(vocabulary.terms)).alias("vector_size"),
        vectors.nonzeros("vector"),
        vectors.total_count("vector").alias("known_terms"),
        vectors.format_index_counts("vector").alias("features"),
    )


def document_term_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the document-term matrix in long format. Terms are counted within each row to avoid a shuffle."""
    with stored_corpus(Archive(spark, tables), "id", "retrieved_on") as documents:
        vocabulary = fit_vocabulary(count_frequent_terms(documents), output)
        entries = vocabulary.vectorize(documents).select(
            "id", "retrieved_on", inline(vectors.entries("vector"))
        )
        matrix = entries.select(
            "id",
            "retrieved_on",
            vocabulary.term_at("term_index").alias("term"),
            "occurrences",
        )
        return Table(spark, output_folder(spark, output, "matrix")).write(matrix)


def binary_training_set(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write binary vectors and 0/1 labels for the rated comments, and return each vector as its sorted terms."""
    with rated_examples(Archive(spark, tables)) as examples:
        labelled, output = examples.select("id", "terms", *TASKS), output_folder(
            spark, output
        )
        vectors_df, vocabulary = write_vectors(
            labelled, count_frequent_terms(examples), output, binary=True
        )
    return vocabulary.spell_out(vectors_df, counts=False).select(
        "id", "features", vectors.nonzeros("vector"), *TASKS
    )


def vocabulary_incremental_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the delivered dump into the archive's stored term counts and refit the vocabulary.

    The result includes each term's previous index. Both vocabularies are saved as successive versions in one folder.
    """
    archive = Archive(spark, tables)
    output = output_folder(spark, output)
    store = TermCountStore(spark, f"{output}/counts")
    store.merge(
        archive.bodies().withColumn("file_name", lit(archive.path("forum_comments")))
    )
    old_vocab = Vocabulary.fit(store.counts(), f"{output}/vocabulary").entries
    store.merge(load_accepted_rows(archive, COMMENTS))
    new_vocab = Vocabulary.fit(store.counts(), f"{output}/vocabulary").entries
    joined = new_vocab.join(
        broadcast(old_vocab.select("term", col("term_index").alias("old_index"))),
        "term",
        "left",
    )
    return joined.select("term", "term_index", "old_index", "occurrences", "documents")


def vocabulary_floor_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the size and coverage of the corpus vocabulary across eight minimum document frequencies."""
    return sweep_min_doc_frequencies(term_frequencies(spark, tables))


def vocabulary_coverage_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly corpus coverage for the vocabulary fitted on the rated comments."""
    archive = Archive(spark, tables)
    vocabulary = rated_vocabulary(archive)
    documents = vocabulary.vectorize(with_terms(archive.bodies("created_utc"))).select(
        utc_month(),
        size("terms").alias("terms"),
        vectors.total_count("vector").alias("known"),
    )
    monthly_totals = documents.groupBy("utc_month").agg(
        count("*").alias("documents"),
        F.sum("terms").alias("all_terms"),
        F.sum("known").alias("known_terms"),
        count_if(col("known") == 0).alias("empty_vectors"),
    )
    return monthly_totals.withColumn("coverage", try_divide("known_terms", "all_terms"))


def token_quirk_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Return the vocabulary entries that legacy tokenization adds, drops or miscounts compared with clean terms."""
    parsed = with_parsed(Archive(spark, tables).bodies_to_count())
    tokens = array_distinct(ngrams.tokens("parsed"))
    terms = array_distinct(ngrams.terms("parsed"))
    counts = count_items(
        parsed, "feature", token_documents=tokens, term_documents=terms
    )
    token_doc_freq = col("token_documents")
    term_doc_freq = col("term_documents")
    effect = (
        when(term_doc_freq < MIN_DOCUMENTS, "only_token")
        .when(token_doc_freq < MIN_DOCUMENTS, "only_term")
        .otherwise("miscounted")
    )
    mismatches = counts.filter(
        (token_doc_freq != term_doc_freq)
        & (greatest(token_doc_freq, term_doc_freq) >= MIN_DOCUMENTS)
    )
    return mismatches.withColumn("effect", effect)
