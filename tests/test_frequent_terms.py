"""Tests that pruning rare terms before the shuffle does not change the vocabulary."""

import random

import pytest

from phrasemill.operators import counting, frequent_terms
from phrasemill.operators.counting import count_parsed_terms
from phrasemill.operators.frequent_terms import count_frequent_terms
from phrasemill.plans.catalog import all_queries
from phrasemill.storage.scratch import materialize
from tests.support import assert_same_rows, collect_sorted, create_df


@pytest.fixture(scope="module")
def corpus(spark):
    """Return synthetic parsed texts and their full term counts.

    One text inflates bucket counts with terms below every tested minimum document frequency.
    """
    rng = random.Random(5)
    words = [
        "a",
        "b",
        ".",
        "a_b",
        "_",
        "b_",
        "é😂",
        "x,y",
        *(f"w{i}" for i in range(200)),
    ]
    weights = [1 / (rank + 2) for rank in range(len(words))]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(25))) for _ in range(300)
    ]
    texts += [None, "", ". !", " ".join(["buy", "this", "now"] * 70_000)]
    texts_df = materialize(create_df(spark, zip(texts), "parsed string"), "texts")
    return texts_df, collect_sorted(count_parsed_terms(texts_df))


@pytest.mark.parametrize(
    ("floor", "cap", "bits"),
    [(3, 40, 24), (5, 10_000, 24), (2, 2, 24), (2, 2, 4)],
    ids=["cap reached", "floor only", "misleading buckets", "crowded buckets"],
)
def test_selected_terms_and_counts_are_exact(monkeypatch, corpus, floor, cap, bits):
    def select_vocabulary(counts):
        return sorted(
            (row for row in counts if row[2] >= floor),
            key=lambda row: (-row[1], row[0]),
        )[:cap]

    monkeypatch.setattr(frequent_terms, "MAX_DIRECT_COUNTING_BYTES", 0)
    monkeypatch.setattr(frequent_terms, "MAX_BUCKET_BITS", bits)
    texts_df, full_counts = corpus
    pruned_counts = collect_sorted(count_frequent_terms(texts_df, floor, cap))
    assert select_vocabulary(pruned_counts) == select_vocabulary(full_counts)
    assert set(pruned_counts) < set(full_counts)


@pytest.mark.parametrize(
    "name", ["approx_term_reach", "document_term_counts", "model_refresh"]
)
def test_large_input_path_returns_same_rows_without_counting_all_terms(
    spark, small_tables, monkeypatch, name
):
    query = all_queries()[name]
    expected = collect_sorted(query(spark, small_tables))
    monkeypatch.setattr(frequent_terms, "MAX_DIRECT_COUNTING_BYTES", 0)
    monkeypatch.setattr(
        counting, "_totals", lambda *_: pytest.fail("every term is shuffled")
    )
    assert_same_rows(query(spark, small_tables), expected)
