"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from phrasemill.llm import jaccard
from phrasemill.llm.jaccard import (
    choose_prefix_match_counts,
    deduplicate_by_jaccard,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    reference_connected_components,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_sorted, create_df


def shingles(text, width):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            yield right_id, left_id, len(left & right), len(left | right)


@pytest.fixture(scope="module")
def documents():
    """Generate clusters of edited copies with similarities above and below the threshold.

    Includes one large cluster, a chain of overlapping windows, and a passage shared by a third of the copies.
    """
    rng = random.Random(1)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = generate_text(
                rng, rng.randrange(3), vocabulary=5
            )
        return words

    passage, texts = generate_text(rng, 30), []
    for size, num_copies in [(3, 4), (8, 5), (20, 8), (45, 12), (400, 6), (70, 150)]:
        original = generate_text(rng, size)
        texts += [
            apply_random_edits(original, rng.randrange(3)) + passage * (i % 3 == 0)
            for i in range(num_copies)
        ]
    chain_words = generate_text(rng, 200)
    texts += [chain_words[start : start + 60] for start in range(0, 140, 4)] + [
        chain_words[:23],
        chain_words[:20],
    ]
    texts += [generate_text(rng, rng.randrange(4, 30), vocabulary=2) for _ in range(60)]
    corpus = (
        [rng.choice([str, str.upper])(" ".join(words)) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["é", "É"]
    )
    return list(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_groups_match_brute_force(spark, documents, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "TILE", 8)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in documents}
    components = reference_connected_components(
        shingle_sets,
        (pair[:2] for pair in brute_force_similar_pairs(shingle_sets, percent)),
    )
    groups = near_duplicate_groups(
        create_df(spark, documents, DOCUMENTS_SCHEMA), width, percent / 100
    )
    assert_same_rows(
        groups,
        [
            (doc_id, len(shingle_sets[doc_id]), components[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, documents):
    first_ids, duplicate_pairs = {}, []
    for doc_id, text in sorted(documents):
        shingle_set = frozenset(shingles(text, 5))
        if shingle_set and first_ids.setdefault(shingle_set, doc_id) != doc_id:
            duplicate_pairs.append(
                (doc_id, first_ids[shingle_set], len(shingle_set), len(shingle_set))
            )
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in first_ids.items()}, 80
    )
    assert_same_rows(
        similar_pairs(create_df(spark, documents, DOCUMENTS_SCHEMA)),
        [*expected, *duplicate_pairs],
    )


def test_prefix_extends_only_while_next_shingle_is_rare():
    frequencies = np.concatenate(
        [[2] * num_rare + [9_000] * (40 - num_rare) for num_rare in (40, 5, 3)]
    )
    sizes = np.full(3, 40)
    assert choose_prefix_match_counts(
        frequencies, sizes, sizes, Fraction(9, 10)
    ).tolist() == [jaccard.MAX_MATCHES, 3, 1]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "c"),
        (3, "c"),
        (4, None),
        (5, None),
    ]
    documents = create_df(
        spark,
        [(*row, 7, None) for row in rows],
        f"{DOCUMENTS_SCHEMA}, dropped_id int, tokens string",
    )
    deduplicated = deduplicate_by_jaccard(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated,
        [(*row, 7, None) for row in [(None, "a b"), (1, "a b"), (4, None), (5, None)]],
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted(near_duplicate_groups(create_df(spark, [], DOCUMENTS_SCHEMA)))
        == []
    )
