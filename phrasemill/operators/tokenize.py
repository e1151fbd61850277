"""Add the cleaned forms of a text column. These steps work row by row, on tables and on streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, posexplode, split

from phrasemill.functions import ngrams
from phrasemill.functions.text import Alphabet, parsed_text


def with_parsed(
    rows: DataFrame, text: str = "body", alphabet: Alphabet = Alphabet.ASCII
) -> DataFrame:
    """Add the cleaned text as ``parsed``; it is null for a null text."""
    return rows.withColumn("parsed", parsed_text(text, alphabet))


def with_record(
    rows: DataFrame,
    text: str = "body",
    alphabet: Alphabet = Alphabet.ASCII,
    legacy: bool = True,
) -> DataFrame:
    """Add the strings ``parsed``, ``unigrams``, ``bigrams`` and ``trigrams``; all are null for a null text."""
    cleaned = with_parsed(rows, text, alphabet)
    return cleaned.withColumn("parsed", ngrams.record("parsed", legacy)).select(
        *rows.columns, "parsed.*"
    )


def with_terms(rows: DataFrame, text: str = "body", name: str = "terms") -> DataFrame:
    """Add the array of words, bigrams and whole trigrams; it is empty for a null text."""
    return _with_parsed_array(rows, text, name, ngrams.terms(name))


def with_tokens(rows: DataFrame, text: str = "body", name: str = "tokens") -> DataFrame:
    """Add the array of legacy tokens; it is empty for a null text."""
    return _with_parsed_array(rows, text, name, ngrams.tokens(name))


def with_word_array(
    rows: DataFrame, text: str = "body", name: str = "words"
) -> DataFrame:
    """Add the array of words; it is empty for a null text."""
    return _with_parsed_array(rows, text, name, ngrams.words(name))


def with_ngrams(
    rows: DataFrame, *sizes: int, text: str = "body", name: str = "ngrams"
) -> DataFrame:
    """Add the array of whole n-grams of the given sizes; it is empty for a null text."""
    return _with_parsed_array(rows, text, name, ngrams.ngrams(name, *sizes))


def explode_sentences(rows: DataFrame, text: str = "body") -> DataFrame:
    """Replace the text by each of its cleaned sentences, as ``sentence_no`` (from 0) and ``sentence``."""
    cleaned = rows.withColumn(text, parsed_text(text))
    return cleaned.select(
        "*", posexplode(ngrams.sentences(text)).alias("sentence_no", "sentence")
    ).drop(text)


def explode_ngrams(
    rows: DataFrame, sizes: Sequence[int] = ngrams.NGRAM_SIZES, text: str = "body"
) -> DataFrame:
    """Replace the text by each of its whole n-grams, as ``sentence_no``, ``word_no``, ``n`` and ``ngram``.

    This runs as generated code, about twice as fast as building each text's list and exploding that.
    """
    kept = [*rows.drop(text).columns, "sentence_no"]
    words = explode_sentences(rows, text).select(
        *kept, split("sentence", " ").alias("words")
    )
    names = [f"word_{offset}" for offset in range(max(sizes))]
    windows = words.select(
        *kept,
        posexplode(ngrams.sliding_windows("words", *names)).alias("word_no", "ahead"),
    )
    runs = (
        f"{n}, " + " || '_' || ".join(f"ahead.{name}" for name in names[:n])
        for n in sizes
    )
    stacked = windows.selectExpr(
        *kept, "word_no", f"stack({len(sizes)}, {', '.join(runs)}) AS (n, ngram)"
    )
    return stacked.filter(col("ngram").isNotNull())


def explode_ngram_sizes(rows: DataFrame, text: str = "body") -> DataFrame:
    """Replace the text by three rows, each with a size ``n`` and the array of its ``ngrams``; null gives none."""
    cleaned = rows.withColumn(text, parsed_text(text))
    return cleaned.select("*", inline(ngrams.ngrams_by_size(text))).drop(text)


def coalesce_to_empty_array(items: Column | str) -> Column:
    """An array, or the empty one in place of null."""
    return coalesce(items, array())


def _with_parsed_array(
    rows: DataFrame, text: str, name: str, list_of_parsed: Column
) -> DataFrame:
    """Put the parsed text into the column ``name``, then replace it by the list made from that column."""
    return rows.withColumn(name, parsed_text(text)).withColumn(
        name, coalesce_to_empty_array(list_of_parsed)
    )
