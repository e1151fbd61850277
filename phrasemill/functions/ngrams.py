"""Extract sentences, n-grams and feature lists from parsed text (see ``functions.text``).

An n-gram is a sequence of consecutive words within one sentence, joined by ``_``. Feature lists have two formats:

* *terms* are the untruncated unigrams, bigrams and trigrams. New models should use these.
* *tokens* are the legacy format, kept for compatibility with existing vocabularies and models. The last trigram of
  each sentence drops the last character of its middle word, and each n-gram size with no occurrences in a text
  produces one empty token.

Each function takes a column name and propagates nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    expr,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
)

from phrasemill.functions.chaining import let
from phrasemill.functions.text import SENTENCE_DELIMITERS

NGRAM_SIZES = (1, 2, 3)
RECORD_FIELDS = ("parsed", "unigrams", "bigrams", "trigrams")

_WORD_PATTERN = f"[^ {SENTENCE_DELIMITERS}]+"

# SQL for each n-gram size over the ``words`` array, in which nulls mark sentence boundaries. An n-gram that crosses a
# boundary is therefore null too, and is dropped when the array is compacted or joined.
_NGRAM_SQL = {
    1: "words",
    2: "transform(words, (word, i) -> concat(word, '_', get(words, i + 1)))",
    3: "transform(words, (word, i) -> concat(word, '_', get(words, i + 1), '_', get(words, i + 2)))",
}
_LEGACY_NGRAM_SQL = _NGRAM_SQL | {3: """transform(words, (middle, i) -> concat(
        get(words, i - 1), '_',
        if(get(words, i + 2) IS NULL, left(middle, length(middle) - 1), middle), '_',
        get(words, i + 1)))"""}


def sentences(parsed_col: str) -> Column:
    """Split the text into sentences and phrases of at least one word, dropping the delimiters."""
    return regexp_extract_all(
        parsed_col, lit(f"{_WORD_PATTERN}(?: {_WORD_PATTERN})*+"), 0
    )


def words(parsed_col: str) -> Column:
    """Return all words in text order."""
    return regexp_extract_all(parsed_col, lit(_WORD_PATTERN), 0)


def words_with_sentence_breaks(parsed_col: str) -> Column:
    """Return all words in text order, with empty strings marking sentence boundaries."""
    return split(
        regexp_replace(
            parsed_col, f"[{SENTENCE_DELIMITERS}][ {SENTENCE_DELIMITERS}]*", "  "
        ),
        " ",
    )


def sliding_windows(array_col: str, *fields: str) -> Column:
    """Return the window starting at each array element as a struct of ``fields``, null-padded past the end."""
    return arrays_zip(
        *(
            F.slice(array_col, pos, size(array_col)).alias(name)
            for pos, name in enumerate(fields, 1)
        )
    )


def ngrams(parsed_col: str, *sizes: int) -> Column:
    """Return the untruncated n-grams of the given sizes as one array, grouped by size and then in text order."""
    return expr(
        _bind_words_sql(
            parsed_col,
            f"array_compact(concat({', '.join(_NGRAM_SQL[n] for n in sizes)}))",
        )
    )


def ngrams_by_size(parsed_col: str) -> Column:
    """Return an array with one struct per size, containing ``n`` and its untruncated ``ngrams``."""
    structs_sql = ", ".join(
        f"struct({n} AS n, array_compact({_NGRAM_SQL[n]}) AS ngrams)"
        for n in NGRAM_SIZES
    )
    return expr(
        _bind_words_sql(parsed_col, f"if(words IS NULL, NULL, array({structs_sql}))")
    )


def terms(parsed_col: str) -> Column:
    """Return all unigrams, bigrams and trigrams, in that order."""
    return ngrams(parsed_col, *NGRAM_SIZES)


def term_count(parsed_col: str) -> Column:
    """Count the :func:`terms` without building them. Up to three n-grams end at each word of a sentence."""
    lengths = transform(sentences(parsed_col), item_count)
    return aggregate(
        lengths, lit(0), lambda acc, length: acc + greatest(3 * (length - 1), lit(1))
    )


def item_count(listing: Column | str) -> Column:
    """Count the items in a string delimited by single spaces."""
    num_bytes = octet_length(listing)
    return (
        num_bytes
        - octet_length(replace(listing, lit(" ")))
        + (num_bytes > 0).cast("int")
    )


def tokens(parsed_col: str) -> Column:
    """Return the legacy feature list, with truncated final trigrams and an empty token for each missing n-gram size."""
    ngram_exprs = (
        let(
            "kind",
            f"array_compact({_LEGACY_NGRAM_SQL[n]})",
            "if(array_size(kind) = 0, array(''), kind)",
        )
        for n in NGRAM_SIZES
    )
    return expr(_bind_words_sql(parsed_col, f"concat({', '.join(ngram_exprs)})"))


def record(parsed_col: str, legacy: bool = True) -> Column:
    """Return a struct of the parsed text and its unigrams, bigrams and trigrams, each as a space-separated string.

    ``legacy`` truncates the last trigram of each sentence, as in :func:`tokens`. Null text produces four null fields.
    """
    return expr(record_sql(parsed_col, legacy))


def record_sql(parsed_expr: str, legacy: bool = True) -> str:
    """Return the SQL expression for :func:`record`."""
    ngram_sql = _LEGACY_NGRAM_SQL if legacy else _NGRAM_SQL
    fields_sql = ", ".join(
        f"array_join({ngram_sql[n]}, ' ') AS {RECORD_FIELDS[n]}" for n in NGRAM_SIZES
    )
    return let(
        "cleaned",
        parsed_expr,
        _bind_words_sql("cleaned", f"struct(cleaned AS parsed, {fields_sql})"),
    )


def _bind_words_sql(parsed_col: str, body: str) -> str:
    matches_sql = f"regexp_extract_all({parsed_col}, r'({_WORD_PATTERN})|[{SENTENCE_DELIMITERS}]', 1)"
    return let(
        "words", f"transform({matches_sql}, word -> if(word = '', NULL, word))", body
    )
