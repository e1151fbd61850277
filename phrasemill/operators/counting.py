"""Count terms and other array elements in one pass and one shuffle.

Counts are partially aggregated before the shuffle, so even a very common word shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    posexplode,
    sort_array,
    when,
)

from phrasemill.functions import ngrams

_TERMS_OF_A_WINDOW = """stack(3,
    a, last_a,
    if(b != '', concat(a, '{0}', b), NULL), last_a OR last_b,
    if(b != '' AND c != '', concat(a, '{0}', b, '{0}', c), NULL), last_a OR last_b OR last_c
) AS (term, once_per_document)"""


def count_items(
    rows: DataFrame, item: str, by: Sequence[str] = (), **arrays: Column
) -> DataFrame:
    """Return one row per group and distinct item, with its total count in each of the named ``arrays``."""
    stacked = rows.select(
        *by, posexplode(array(*arrays.values())).alias("array_no", "items")
    )
    items = stacked.select(*by, "array_no", explode("items").alias(item))
    counts = (
        count_if(col("array_no") == index).alias(name)
        for index, name in enumerate(arrays)
    )
    return items.groupBy(*by, item).agg(*counts)


def explode_term_occurrences(
    documents: DataFrame, column: str = "terms", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``term`` occurrence; ``once_per_document`` is true exactly once per term and document.

    The flag is derived by sorting each row's array, so document frequency needs no document id or distinct count.
    """
    sorted_terms = documents.select(*keep, sort_array(column).alias("items"))
    pairs = sorted_terms.select(
        *keep, inline(ngrams.sliding_windows("items", "term", "following"))
    )
    return pairs.select(
        *keep,
        "term",
        expr("term IS DISTINCT FROM following").alias("once_per_document"),
    )


def count_terms(
    documents: DataFrame, column: str = "terms", by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` in an array column and the ``documents`` (rows) that contain it."""
    return _totals(explode_term_occurrences(documents, column, by), by)


def count_parsed_terms(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`count_terms`, but count directly from ``parsed`` text. Skipping the term arrays cuts runtime by 20%.

    Each word forms a window with the next two. Once a text's windows are sorted, those that start with the same word,
    bigram or trigram are adjacent, so comparing each with the next determines all three ``once_per_document`` flags.
    """
    # If words contain "_", different windows can produce the same term. Rewrite such texts as one sentence per term.
    parsed = col("parsed")
    unambiguous = when(
        parsed.contains("_"), array_join(ngrams.terms("parsed"), ".")
    ).otherwise(parsed)
    return _count_windows(documents.select(*by, unambiguous.alias("parsed")), "_", by)


def count_parsed_phrases(documents: DataFrame) -> DataFrame:
    """Count all unigrams, bigrams and trigrams, with the words of each ``term`` separated by spaces."""
    return _count_windows(documents, " ", ())


def _count_windows(
    documents: DataFrame, separator: str, by: Sequence[str]
) -> DataFrame:
    # Referencing the text twice keeps the split in codegen, out of the interpreted projection that produces the text.
    words = when(col("parsed") != "", ngrams.words_with_sentence_breaks("parsed"))
    occurrences = (
        documents.select(*by, words.alias("words"))
        .select(
            *by,
            sort_array(ngrams.sliding_windows("words", "a", "b", "c")).alias("windows"),
        )
        .select(*by, inline(ngrams.sliding_windows("windows", "own", "following")))
        .select(
            *by,
            "own.*",
            *(
                expr(f"NOT own.{word} <=> following.{word} AS last_{word}")
                for word in "abc"
            ),
        )
        .filter(col("a") != "")
        .selectExpr(*by, _TERMS_OF_A_WINDOW.format(separator))
    )
    return _totals(occurrences.filter(col("term").isNotNull()), by)


def _totals(occurrences: DataFrame, by: Sequence[str]) -> DataFrame:
    doc_freq = count_if("once_per_document").alias("documents")
    return occurrences.groupBy(*by, "term").agg(
        count("*").alias("occurrences"), doc_freq
    )
