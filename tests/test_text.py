"""Tests for text cleaning and n-grams, using known examples and random texts checked against a Python reference."""

import random
import sys
from collections import Counter

import pytest
from pyspark.sql.functions import col, zeroifnull

from phrasemill.functions import ngrams, text
from phrasemill.functions.sql import register_functions
from phrasemill.operators.contractions import restore_contractions
from phrasemill.operators.counting import count_parsed_terms, count_terms
from phrasemill.operators.tokenize import (
    explode_ngrams,
    with_parsed,
    with_record,
    with_terms,
    with_tokens,
)
from phrasemill.storage.scratch import materialize
from tests import by_hand
from tests.support import collect_sorted, create_df

# Maps raw text to its expected parsed text, unigrams, bigrams and legacy trigrams.
TEXT_CASES = {
    "I can't explain myself, sir. You see?": (
        "i can't explain myself , sir . you see ?",
        "i can't explain myself sir you see",
        "i_can't can't_explain explain_myself you_see",
        "i_can't_explain can't_explai_myself",
    ),
    "See [this](https://a.example/c) now. The dogs' toys don't cost $5!": (
        "see this now . the dogs toys don t cost 5 !",
        "see this now the dogs toys don t cost 5",
        "see_this this_now the_dogs dogs_toys toys_don don_t t_cost cost_5",
        "see_thi_now the_dogs_toys dogs_toys_don toys_don_t don_t_cost t_cos_5",
    ),
    "v3.5 rocks! wow!!": ("v3.5 rocks ! wow ! !", "v3 5 rocks wow", "5_rocks", ""),
    "hello *bold* a+b c+": (
        "hello bold ab c",
        "hello bold ab c",
        "hello_bold bold_ab ab_c",
        "hello_bold_ab bold_a_c",
    ),
    "U.S. is 3.5\r\nok fine": (
        "u . s . is 3 . 5 ok fine",
        "u s is 3 5 ok fine",
        "is_3 5_ok ok_fine",
        "5_o_fine",
    ),
    "Café au lait": ("caf au lait", "caf au lait", "caf_au au_lait", "caf_a_lait"),
    "a b c": ("a b c", "a b c", "a_b b_c", "a__c"),
    "*hello": ("*hello", "*hello", "", ""),
    "?!": ("? !", "", "", ""),
    "": ("", "", "", ""),
    None: (None, None, None, None),
}

TEXT_FRAGMENTS = [
    *"abZ09     \n\t\r\xa0\x1c.!?,;:'-_*+|^$\\&()\"“éİΣß😂中",
    *("\N{ZERO WIDTH SPACE}", "\N{COMBINING ACUTE ACCENT}", "\N{LINE SEPARATOR}"),
    *("word ", "two words ", ". ", "http", "HTTP", "http://a.example "),
]
URL_FRAGMENTS = [
    "h",
    "t",
    "p",
    "ht",
    "htt",
    "tp",
    "ttp",
    "http",
    " ",
    " ",
    "\n",
    "\r",
    "x",
]


def generate_random_texts(fragments, count=4_000):
    rng = random.Random(11)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def bodies(spark, texts):
    return create_df(spark, [(body,) for body in texts], "body string").repartition(4)


def collect_by_key(df):
    return {key: tuple(values) for key, *values in collect_sorted(df)}


def test_records_match_known_examples(spark):
    assert collect_by_key(with_record(bodies(spark, TEXT_CASES))) == TEXT_CASES


def test_cleaning_stages_match_reference(spark):
    texts = generate_random_texts(TEXT_FRAGMENTS)
    normalized_df = bodies(spark, texts).withColumn(
        "normalized", text.normalized_text("body")
    )
    stages_df = normalized_df.select(
        "*", text.separate_punctuation("normalized"), text.parsed_text("body")
    )
    assert collect_by_key(stages_df) == {
        body: (by_hand.normalized(body), by_hand.separated(body), by_hand.parsed(body))
        for body in texts
    }


@pytest.mark.parametrize(
    ("alphabet", "is_letter", "legacy"),
    [
        (text.Alphabet.ASCII, by_hand.is_ascii_letter, True),
        (text.Alphabet.UNICODE, by_hand.is_any_letter, False),
    ],
)
def test_records_match_reference(spark, alphabet, is_letter, legacy):
    texts = generate_random_texts(TEXT_FRAGMENTS)
    records_df = with_record(bodies(spark, texts), alphabet=alphabet, legacy=legacy)
    assert collect_by_key(records_df) == {
        body: by_hand.record(body, is_letter, legacy) for body in texts
    }


def test_terms_tokens_and_term_count_match_reference(spark):
    texts = [None, *generate_random_texts(TEXT_FRAGMENTS)]
    tokenized_df = with_tokens(with_terms(bodies(spark, texts))).withColumn(
        "parsed", text.parsed_text("body")
    )
    result_df = tokenized_df.withColumn(
        "parsed", zeroifnull(ngrams.term_count("parsed"))
    )
    assert collect_by_key(result_df) == {
        body: (by_hand.terms(body), by_hand.tokens(body), len(by_hand.terms(body)))
        for body in texts
    }


def test_explode_ngrams_matches_reference(spark):
    texts = sorted(set(generate_random_texts(TEXT_FRAGMENTS)))
    ngrams_df = explode_ngrams(
        bodies(spark, [None, *texts]).withColumn("raw", col("body"))
    )
    sorted_rows = sorted(
        collect_sorted(ngrams_df.select("raw", "n", "sentence_no", "word_no", "ngram"))
    )
    assert [(row[0], row[-1]) for row in sorted_rows] == [
        (body, term) for body in texts for term in by_hand.terms(body)
    ]


def test_count_terms_and_count_parsed_terms_match_reference(spark):
    texts = [
        None,
        *generate_random_texts(TEXT_FRAGMENTS),
        *generate_random_texts(["a ", "a ", "b ", "b ", "c ", ". ", "a_b "]),
    ]
    term_frequencies = Counter(term for body in texts for term in by_hand.terms(body))
    document_frequencies = Counter(
        term for body in texts for term in set(by_hand.terms(body))
    )
    expected = {
        term: (count, document_frequencies[term])
        for term, count in term_frequencies.items()
    }
    assert (
        collect_by_key(count_parsed_terms(with_parsed(bodies(spark, texts))))
        == expected
    )
    assert collect_by_key(count_terms(with_terms(bodies(spark, texts)))) == expected


def test_removes_links_formed_by_earlier_removals(spark):
    texts = [
        "hthttp://a tp b",
        "ht" * 300 + "http " + "tp " * 300 + "end",
        *generate_random_texts(URL_FRAGMENTS),
    ]
    stripped_df = bodies(spark, texts).select(
        "body", text.remove_links("body"), text.link_count("body")
    )
    assert collect_by_key(stripped_df) == {
        body: by_hand.strip_links(body) for body in texts
    }
    assert by_hand.strip_links(texts[1]) == ("end", 301)


def test_normalization_collapses_only_whitespace(spark):
    whitespace_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    adjacent_chars = [
        chr(ord(char) + offset) for char in whitespace_chars for offset in (-1, 1)
    ]
    texts = [
        f"a{char}{char}b"
        for char in (*whitespace_chars, *adjacent_chars, "\N{BYTE ORDER MARK}")
    ]
    normalized_df = bodies(spark, texts).select("body", text.normalized_text("body"))
    assert collect_by_key(normalized_df) == {
        body: ("a b" if body[1].isspace() else body,) for body in texts
    }


def test_long_texts_are_cleaned_without_truncation(spark):
    texts = [
        "one long sentence " * 20_000 + "end",
        "".join(generate_random_texts(TEXT_FRAGMENTS)),
        "pp " * 10_000 + "hthttp tp x",
    ]
    assert collect_by_key(with_record(bodies(spark, texts))) == {
        body: by_hand.record(body) for body in texts
    }


def test_sql_functions_support_nested_calls_and_materialized_records(spark):
    register_functions(spark)
    raw_df = bodies(spark, TEXT_CASES)
    materialized_df = materialize(
        raw_df.selectExpr("body", "sanitize(body) AS cleaned"), "records"
    )
    expected_ngrams = {
        body: (None if body is None else " ".join(record[1:]),)
        for body, record in TEXT_CASES.items()
    }
    assert collect_by_key(materialized_df.select("body", "cleaned.*")) == TEXT_CASES
    assert (
        collect_by_key(materialized_df.selectExpr("body", "join_ngrams(cleaned)"))
        == expected_ngrams
    )
    assert (
        collect_by_key(raw_df.selectExpr("body", "join_ngrams(sanitize(body))"))
        == expected_ngrams
    )
    assert (
        spark.sql("SELECT sanitize_unicode('Café au lait').trigrams").first()[0]
        == "café_au_lait"
    )


def test_sql_labels_are_never_null(spark):
    register_functions(spark, "is_positive", "is_negative")
    flags_df = spark.sql(
        "SELECT x, is_positive(x), is_negative(x) FROM VALUES 1, -1, 0, -99, NULL AS labels(x)"
    )
    expected_unflagged = dict.fromkeys([0, -99, None], (False, False))
    assert collect_by_key(flags_df) == {
        1: (True, False),
        -1: (False, True),
        **expected_unflagged,
    }


@pytest.mark.parametrize("max_inline", [0, 10])
def test_restores_contractions_inline_and_by_join(spark, max_inline):
    lookup_df = create_df(
        spark, [("dont", "don't"), ("a", "dont")], "bare string, restored string"
    )
    rows = [
        (1, ["dont", "donts", "a", "dont"]),
        (2, ["b"]),
        (2, ["b"]),
        (3, []),
        (4, None),
    ]
    restored_df = restore_contractions(
        create_df(spark, rows, "id int, words array<string>"), lookup_df, max_inline
    )
    assert collect_sorted(restored_df) == [
        (1, ["don't", "donts", "dont", "don't"], 3),
        (2, ["b"], 0),
        (2, ["b"], 0),
        (3, [], 0),
        (4, None, None),
    ]
