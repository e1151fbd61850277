"""Expose the library's column expressions as Spark SQL functions."""

from pyspark.sql import SparkSession

from phrasemill.functions.labels import NEGATIVE, POSITIVE
from phrasemill.functions.ngrams import RECORD_FIELDS, record_sql
from phrasemill.functions.text import Alphabet, parsed_text_sql

_RECORD_TYPE = f"STRUCT<{', '.join(f'{field}: STRING' for field in RECORD_FIELDS)}>"

# Function name -> (parameter, return type, body).
_FUNCTIONS = {
    "sanitize": ("body STRING", _RECORD_TYPE, record_sql(parsed_text_sql("body"))),
    "sanitize_unicode": (
        "body STRING",
        _RECORD_TYPE,
        record_sql(parsed_text_sql("body", Alphabet.UNICODE), legacy=False),
    ),
    "join_ngrams": (
        f"rec {_RECORD_TYPE}",
        "STRING",
        "concat(rec.unigrams, ' ', rec.bigrams, ' ', rec.trigrams)",
    ),
    "is_positive": ("label INT", "BOOLEAN", f"label <=> {POSITIVE}"),
    "is_negative": ("label INT", "BOOLEAN", f"label <=> {NEGATIVE}"),
}


def register_functions(spark: SparkSession, *names: str) -> None:
    """Register the named SQL functions in this session, or all of them if no names are given.

    * ``sanitize(body)``: a struct of parsed text, unigrams, bigrams and trigrams.
    * ``sanitize_unicode(body)``: the same struct, with Unicode word characters and untruncated trigrams.
    * ``join_ngrams(record)``: the struct's three n-gram strings, joined by spaces.
    * ``is_positive(label)``, ``is_negative(label)``: training labels, never null.

    The functions are defined in SQL, so the optimizer inlines them and they run entirely in the JVM.
    """
    for name in names or _FUNCTIONS:
        parameter, return_type, body = _FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameter}) RETURNS {return_type} RETURN {body}"
        )
