"""Estimate corpus statistics with mergeable sketches, where exact results would shuffle every distinct value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from phrasemill.functions.ngrams import term_count
from phrasemill.functions.posts import author_or_null, utc_month
from phrasemill.operators.frequent_terms import count_frequent_terms
from phrasemill.operators.tokenize import explode_ngrams, with_parsed
from phrasemill.plans.documents import fit_vocabulary, stored_corpus
from phrasemill.sources.archive import Archive
from phrasemill.storage.scratch import materialize

# Sketches are merged in two stages, so no single task receives a sketch from every task of a large scan.
MERGE_LANES = 256

# HyperLogLog has a standard error of 0.8% with 2**14 registers and 1.6% with 2**12.
DISTINCT_NGRAM_BITS = 14
DISTINCT_AUTHOR_BITS = 12

# The frequency threshold applies per n-gram order. A sketch of this size overcounts by at most 0.00006 of the total.
FREQUENT_ONE_IN = 5_000
FREQUENT_ITEMS_TRACKED = 49_000

PERCENT_LEVELS = (25, 50, 90, 99)


def approx_distinct_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    """Return total and approximate distinct counts of unigrams, bigrams and trigrams, per month and for ``all``."""
    sketches = (
        _ngram_rows(Archive(spark, tables).bodies("created_utc"), utc_month())
        .groupBy("utc_month", "n", "lane")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_agg("ngram", DISTINCT_NGRAM_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("utc_month", explode(array("utc_month", lit("all"))))
        .groupBy("utc_month", "n")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_frequent_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    """Return the unigrams, bigrams and trigrams that make up at least 0.02% of the total for their n-gram order.

    Counts are accurate to within 0.01% of that total and are never underestimated, so no frequent n-gram is missed
    and none below 0.01% is reported.
    """
    sketch = expr(f"approx_top_k_accumulate(ngram, {FREQUENT_ITEMS_TRACKED})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {FREQUENT_ITEMS_TRACKED})")
    merged = (
        _ngram_rows(Archive(spark, tables).bodies())
        .groupBy("n", "lane")
        .agg(count("*").alias("occurrences"), sketch.alias("sketch"))
        .groupBy("n")
        .agg(
            F.sum("occurrences").alias("all_occurrences"), merged_sketch.alias("sketch")
        )
    )
    # At most 2 * FREQUENT_ONE_IN n-grams can reach half the frequency threshold, so the top k includes them all.
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {2 * FREQUENT_ONE_IN})")).alias(
        "ngram", "count_estimate"
    )
    counts = merged.select("n", top_k, "all_occurrences")
    return counts.filter(
        col("count_estimate") * FREQUENT_ONE_IN >= col("all_occurrences")
    )


def approx_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 25th, 50th, 90th and 99th percentiles of terms per comment for each community.

    Lengths are small integers, so their histogram serves as an exact sketch.
    """
    parsed = with_parsed(Archive(spark, tables).bodies("community"))
    histogram = parsed.groupBy(
        "community", zeroifnull(term_count("parsed")).cast("bigint").alias("length")
    ).count()
    window = Window.partitionBy("community")
    totals = {
        "documents": F.sum("count").over(window),
        "so_far": F.sum("count").over(window.orderBy("length")),
    }
    return (
        histogram.withColumns(totals)
        .withColumn("percent_level", explode(lit(list(PERCENT_LEVELS))))
        .filter(col("so_far") * 100 >= col("documents") * col("percent_level"))
        .groupBy("community", "percent_level", "documents")
        .agg(F.min("length").alias("length_estimate"))
    )


def approx_term_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct authors per vocabulary term. Many documents from few authors suggest boilerplate."""
    author_count = hll_sketch_estimate(
        hll_sketch_agg("author", DISTINCT_AUTHOR_BITS)
    ).alias("authors")
    with stored_corpus(Archive(spark, tables), "author") as documents:
        vocabulary = fit_vocabulary(count_frequent_terms(documents)).entries
        author_terms = (
            documents.filter(author_or_null().isNotNull())
            .select(xxhash64("author").alias("author"), "terms")
            .select("author", explode(array_distinct("terms")).alias("term"))
            .join(broadcast(vocabulary.select("term", "term_index")), "term")
        )
        authors_per_term = materialize(
            author_terms.groupBy("term_index").agg(author_count), "term-reach"
        )
    estimate = zeroifnull("authors").alias("author_estimate")
    return vocabulary.join(authors_per_term, "term_index", "left").select(
        "term", "documents", estimate
    )


def _ngram_rows(bodies: DataFrame, *columns: Column) -> DataFrame:
    """Return one row per n-gram with ``columns``, ``n``, ``ngram`` and ``lane``, the bucket for merging sketches."""
    merge_bucket = (spark_partition_id() % MERGE_LANES).alias("lane")
    return explode_ngrams(bodies.select(*columns, merge_bucket, "body"))
