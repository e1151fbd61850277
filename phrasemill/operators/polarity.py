"""Propagate ratings through the bipartite graph of comments and words (label propagation).

Anchored comments make a constant contribution to each word, so they are aggregated once. The remaining comment-word
pairs, the *edges*, stay partitioned by comment. The values of common words are broadcast, so each iteration shuffles
only partial sums per word and the few edges of rare words.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    monotonically_increasing_id,
    zeroifnull,
)

from phrasemill.operators.partitioning import cached, estimate_partitions
from phrasemill.operators.skew import join_lookup
from phrasemill.operators.vocabulary import MIN_DOCUMENTS
from phrasemill.storage.scratch import ScratchTables, materialize

ITERATIONS = 10

# Each word needs an ID and a double, so this limits the broadcast to about 100 MB.
MAX_BROADCAST_WORDS = 2_000_000


def propagate_polarity(
    comments: DataFrame,
    iterations: int = ITERATIONS,
    min_documents: int = MIN_DOCUMENTS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Compute a ``polarity`` from 0 (negative) to 1 (positive) for each word in at least ``min_documents`` comments.

    ``comments`` holds each comment's distinct ``words`` and, if it is rated, an ``anchor`` between -1 and 1. Each
    iteration sets every word to the mean value of its comments, then every unanchored comment to the mean value of its
    words. Unanchored comments start at 0.
    """
    with ScratchTables(comments.sparkSession, "polarity") as scratch:
        indexed = scratch.materialize(
            comments.withColumn("comment_no", monotonically_increasing_id())
        )
        pairs = indexed.select("comment_no", "anchor", explode("words").alias("word"))
        words = scratch.materialize(_build_vocabulary(pairs, min_documents))
        rare_threshold = _rare_word_threshold(words, max_broadcast_words)
        unanchored = join_lookup(
            pairs.filter(col("anchor").isNull()),
            words.select("word", "word_no", "documents"),
            "word",
        )
        by_comment = unanchored.select(
            "comment_no", "word_no", "documents"
        ).repartition(estimate_partitions(indexed), "comment_no")

        anchored_contribs = words.select("word_no", "share", "documents")
        word_values = _average_by_word(anchored_contribs)
        with cached(by_comment.sortWithinPartitions("comment_no")) as edges:
            for _ in range(iterations - 1):
                unanchored_contribs = _comment_values(
                    edges, word_values, rare_threshold
                )
                contribs = anchored_contribs.unionByName(
                    unanchored_contribs, allowMissingColumns=True
                )
                word_values = scratch.materialize(_average_by_word(contribs))
        polarity = ((1 + col("value")) / 2).alias("polarity")
        lexicon = words.join(word_values.select("word_no", polarity), "word_no")
        return materialize(
            lexicon.select("word", "documents", "anchored_documents", "polarity"),
            "polarity",
        )


def _build_vocabulary(pairs: DataFrame, min_documents: int) -> DataFrame:
    """Return the vocabulary with word IDs and, as ``share``, the total contribution of anchored comments."""
    word_counts = pairs.groupBy("word").agg(
        count("*").alias("documents"),
        count("anchor").alias("anchored_documents"),
        zeroifnull(F.sum("anchor")).alias("share"),
    )
    return word_counts.filter(col("documents") >= min_documents).withColumn(
        "word_no", monotonically_increasing_id()
    )


def _rare_word_threshold(words: DataFrame, max_common_words: int) -> int:
    """Return a document frequency that at most ``max_common_words`` words exceed, or 0 if all words fit that limit."""
    num_words, num_pairs = words.select(count("*"), F.sum("documents")).first()
    return 0 if num_words <= max_common_words else num_pairs // max_common_words


def _average_by_word(contribs: DataFrame) -> DataFrame:
    doc_count = F.max("documents")
    return contribs.groupBy("word_no").agg(
        doc_count.alias("documents"), (F.sum("share") / doc_count).alias("value")
    )


def _comment_values(
    edges: DataFrame, word_values: DataFrame, rare_threshold: int
) -> DataFrame:
    """Return each edge's ``word_no`` and, as ``share``, the mean value of all words in its comment."""
    is_rare = col("documents") <= rare_threshold
    comment_window = Window.partitionBy("comment_no")
    edge_values = edges.join(
        broadcast(word_values.filter(~is_rare).select("word_no", "value")),
        "word_no",
        "left",
    )
    total = zeroifnull(F.sum("value").over(comment_window))
    if rare_threshold:
        rare_values = edges.filter(is_rare).join(
            word_values.select("word_no", "value"), "word_no"
        )
        rare_totals = rare_values.groupBy("comment_no").agg(
            F.sum("value").alias("rare_total")
        )
        edge_values = edge_values.join(rare_totals, "comment_no", "left")
        total += zeroifnull("rare_total")
    return edge_values.select(
        "word_no", (total / count("*").over(comment_window)).alias("share")
    )
