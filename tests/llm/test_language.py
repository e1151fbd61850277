"""Test mixed-language identification on synthetic languages."""

import random

import numpy as np
import pytest

from phrasemill.llm.language import LanguageModel, estimate_shares
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support import collect_sorted, create_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sch", "ü", "ter", "ng"],
    "cc": ["да", "ро", "ви", "ка"],
}
EXAMPLES_SCHEMA = "text string, lang string"

rng = random.Random(11)


def generate_language_text(**word_counts):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=3))
        for lang, count in word_counts.items()
        for _ in range(count)
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(**{lang: 200}), lang)
        for lang in [*SYLLABLES, "aa", "aa"] * 3
    ]
    return LanguageModel.fit(
        create_df(
            spark,
            [*rows, ("words", None), (None, "aa"), ("123", "dd")],
            EXAMPLES_SCHEMA,
        )
    )


def predict_languages(spark, model, texts):
    return (
        model.identify(create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA))
        .sort("doc_id")
        .collect()
    )


def test_identifies_languages_and_their_shares(spark, model):
    texts = [
        generate_language_text(bb=1).upper(),
        generate_language_text(aa=70, cc=30),
        generate_language_text(aa=20, bb=50, cc=30),
        generate_language_text(aa=300, bb=1),
    ]
    rows = predict_languages(
        spark, model, [*texts, generate_language_text(aa=100_000, bb=400_000)]
    )
    assert [row.lang_pred for row in rows] == ["bb", "aa", "bb", "aa", "bb"]
    expected = [
        {"bb": 1},
        {"aa": 0.7, "cc": 0.3},
        {"aa": 0.2, "bb": 0.5, "cc": 0.3},
        {"aa": 1},
        {"aa": 0.2, "bb": 0.8},
    ]
    assert [dict(row.languages) for row in rows] == [
        pytest.approx(shares, abs=0.005) for shares in expected
    ]
    assert all(row.score == dict(row.languages)[row.lang_pred] for row in rows)


def test_expectation_maximization_converges_to_maximum_likelihood():
    likelihoods = np.random.default_rng(2).random((2, 400)).astype(
        np.float32
    ) ** np.array([[3], [4]])
    grid = np.linspace(0, 1, 1_001)
    grid_scores = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    shares, log_likelihood = estimate_shares(
        likelihoods, np.array([400]), np.ones((2, 1), bool)
    )
    assert (shares[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.01
    )


def test_handles_texts_without_letters_or_in_unknown_languages(spark, model):
    assert model.languages == tuple(SYLLABLES)
    *non_alphabetic, unknown = predict_languages(
        spark, model, [None, "", " \n", "12 ?! 😂 \u0301", "καλημέρα κόσμε"]
    )
    assert {row[2:5] for row in non_alphabetic} == {("und", 0, 1)}
    assert unknown.lang_pred in SYLLABLES
    assert (unknown.score, unknown.unknown_share, unknown.languages) == (0, 1, [])


def test_keep_known_filters_rows_and_preserves_input_columns(spark, model):
    known_rows = [
        (None, generate_language_text(aa=9), None, 1),
        *[(1, generate_language_text(aa=9, bb=9, cc=9), "x", 2)] * 2,
    ]
    unknown_rows = [
        (2, None, "x", 3),
        (3, "1 2 3", "x", 4),
        (4, "qzx wvq " * 9 + generate_language_text(aa=5), "x", 5),
    ]
    documents = create_df(
        spark, known_rows + unknown_rows, f"{DOCUMENTS_SCHEMA}, score string, row int"
    )
    assert collect_sorted(model.keep_known(documents)) == collect_sorted(
        create_df(spark, known_rows, f"{DOCUMENTS_SCHEMA}, score string, row int")
    )
    assert collect_sorted(model.identify(documents.limit(0))) == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = LanguageModel.fit(
        create_df(spark, [("same words", "zz"), ("same words", "yy")], EXAMPLES_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["same"])[0][2:4] == ("yy", 1)
    assert predict_languages(
        spark, LanguageModel.fit(create_df(spark, [], EXAMPLES_SCHEMA)), ["same"]
    )[0][2:4] == ("und", 0)
