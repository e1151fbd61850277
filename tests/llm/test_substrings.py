"""Tests for substring deduplication against a brute-force reference that hashes every window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phrasemill.llm.arrays import mix64
from phrasemill.llm.recompression import compute_anchors
from phrasemill.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_sorted, create_df

RUNS = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from([1, 1, 1, 2, 30])), max_size=60
).map(lambda runs: [symbol for symbol, length in runs for _ in range(length)])


@settings(deadline=None, database=None, max_examples=300)
@given(RUNS, RUNS.filter(len), RUNS)
def test_anchor_is_independent_of_surrounding_tokens(prefix, window, suffix):
    token_hashes = mix64(np.array(prefix + window + suffix))
    anchors = compute_anchors(
        token_hashes, np.arange(len(token_hashes) - len(window) + 1), len(window)
    )
    assert (
        anchors[len(prefix)]
        == compute_anchors(mix64(np.array(window)), np.array([0]), len(window))[0]
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(50, 10**9), (50, 3), (13, 40)])
def test_sliding_window_anchors_match_isolated_window_anchors(width, vocabulary):
    hashes = mix64(np.random.default_rng(width).integers(vocabulary, size=20_000))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    starts = np.arange(len(windows))
    assert (
        np.count_nonzero(
            compute_anchors(hashes, starts, width)
            != compute_anchors(windows.ravel(), starts * width, width)
        )
        == 0
    )


def test_overlapping_windows_share_anchors():
    assert (
        len(set(compute_anchors(mix64(np.arange(10_049)), np.arange(10_000), 50)))
        < 1_500
    )


@pytest.mark.parametrize("width", [50, 3])
def test_removes_only_windows_seen_in_earlier_documents(spark, width):
    rng = random.Random(2)
    passages = [generate_text(rng, size) for size in (49, 50, 51, 130)] + [
        ["la"] * 70,
        ["tick", "tock"] * 45,
    ]

    def make_text():
        copied = (rng.choice(passages)[rng.choice([0, 0, 1, 20]) :] for _ in range(2))
        parts = (passage + generate_text(rng, rng.randrange(9)) for passage in copied)
        return "".join(
            word + rng.choice([" ", " ", "\n", " \t"])
            for part in parts
            for word in part
        )

    long_doc = generate_text(rng, 300_000)
    texts = (
        [make_text() for _ in range(120)]
        + EDGE_CASE_TEXTS * 2
        + [" ".join(long_doc), " ".join(long_doc[-60:]), " ".join(long_doc[-55:])]
    )
    documents = sorted(zip(rng.sample(range(-500, 500), len(texts)), texts))

    seen, expected = set(), []
    for doc_id, words in (
        (doc_id, split_on_whitespace(text)) for doc_id, text in documents
    ):
        windows = [
            hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)
        ]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(words),
                len(removed),
            )
        )
        seen.update(windows)

    result = sorted(
        collect_sorted(
            remove_duplicate_substrings(
                create_df(spark, documents, DOCUMENTS_SCHEMA), width
            )
        )
    )
    assert [
        (doc_id, split_on_whitespace(text), *counts) for doc_id, text, *counts in result
    ] == expected
    assert all(
        row[:2] == document for row, document in zip(result, documents) if row[3] == 0
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (1, "a b c"),
        (2, "x\na b\tc  y"),
        (2, "a c"),
        (3, None),
    ]
    schema = f"{DOCUMENTS_SCHEMA}, spans int, kept string, n_words string"
    documents_df = create_df(spark, [(*row, None, "k", "n") for row in rows], schema)
    deduplicated_df = remove_duplicate_substrings(documents_df, 2)
    assert deduplicated_df.columns == [*documents_df.columns, "n_removed"]
    unchanged = [
        (*row, None, "k", len(split_on_whitespace(row[1])), 0)
        for row in rows
        if row != rows[4]
    ]
    assert_same_rows(deduplicated_df, [*unchanged, (2, "x\ny", None, "k", 5, 3)])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            remove_duplicate_substrings(create_df(spark, [], DOCUMENTS_SCHEMA))
        )
        == []
    )
